"""Exact near-duplicate join on word shingles by partition signatures.

Documents link when the Jaccard similarity of their sets of five-word shingles is at
least 0.75. Two such sets differ in few shingles, so if the shingle domain is hashed
into many parts, most parts hold the same shingles in both sets:

* Sets are banded by size (factor four; sets near a band's upper edge are in the next
  band as well), so linked sets share a band and its partition.
* Each set emits the contents of ``d + 1 + t`` of its parts, where ``d`` bounds the
  differences to any linked set. By the pigeonhole principle linked sets then share
  ``t + 1`` emitted parts or more.
* Parts with the rarest shingles come first, so shared passages rarely emit a part. How
  rare a shingle is comes from a table of counts by hash, whose size is fixed. The order
  only affects speed. Shingles of 0.1% of a batch's documents count as common; the list
  is bounded by the mean set size, not by the number of documents.
* Sets that must emit common parts (mostly boilerplate, or members of a large family of
  near copies) are compared with each other in blocks of bounded size instead.

Families of near copies are joined first: sets that share one of their least shingle
hashes are compared with one set of those that share it, the one that meets most others
(in a family of edited copies, the original). This takes a few comparisons a set, however
large the family. The signatures then only have to find links between sets
that are not joined yet, so no family is compared pair by pair.

Equal sets are one class throughout. Candidates are verified on their whole texts, and
the links are joined into components.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import spans
from gaugeline.operators.graph import connected_components
from gaugeline.session import new_workspace

SHINGLE = 5
COMMON = 0.001
#: Sets per block of the comparison among boilerplate-like sets, and shingles in it.
BLOCK_SETS, BLOCK_SHINGLES = 4000, 4_000_000
#: Shingles behind one bucket of signatures, which a task holds in about 300 MB. A pair is
#: listed once per bucket in which it meets, so larger buckets list fewer.
SHINGLES_PER_BUCKET = 8_000_000
#: Least shingle hashes of a set by which its family is looked for.
HEADS = 16
#: Cells of the table of shingle counts (a power of two), and cells in one of its rows.
CELLS, CELLS_PER_ROW = 1 << 22, 1 << 16
_PART = 8  # bits of a shingle hash that do not choose its part


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their offsets, and a 64-bit key of each set."""
    found = spans.windows(*spans.words(column, spans.NOT_BLANK), SHINGLE)
    values, offsets = spans.distinct(*found)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(spans.mix(values + np.uint64(1)), out=total[1:])
    sizes = np.diff(offsets).astype(np.uint64)
    return values, offsets, spans.mix(total[offsets[1:]] - total[offsets[:-1]] + sizes).view(np.int64)


_DESCRIBED = ["doc_id", "text_key", "n", "set", "heads", "seen", "cells"]


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) & (CELLS - 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of three kinds: the set of each text, frequent shingles, and shingle counts by cell."""
    counts = np.zeros(CELLS, np.uint32)
    for batch in spans.slices(batches, "text"):
        values, offsets, keys = _sets(batch.column("text"))
        counts += np.bincount(_cell(values), minlength=CELLS).astype(np.uint32)
        n, sizes = batch.num_rows, np.diff(offsets)
        heads = np.minimum(sizes, HEADS)
        bounds = np.concatenate(([0], np.cumsum(heads)))
        at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], heads)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(keys),
             pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[at].view(np.int64))),
             pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], _DESCRIBED)
        common, seen = np.unique(values, return_counts=True)
        often = seen >= max(4, COMMON / 2 * n)
        none = pa.nulls(int(often.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(common[often].view(np.int64)),
             pa.nulls(len(none), pa.list_(pa.int64())),
             pa.array(seen[often]), pa.nulls(len(none), pa.binary())], _DESCRIBED)
    rows = [(i, x) for i, x in enumerate(counts.reshape(-1, CELLS_PER_ROW)) if x.any()]
    none = pa.nulls(len(rows), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [none, none, none, pa.array([i for i, _ in rows], pa.int64()), pa.nulls(len(rows), pa.list_(pa.int64())),
         none, pa.array([zlib.compress(x.tobytes(), 1) for _, x in rows], pa.binary())], _DESCRIBED)


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the rows of equal number (``set``) of a partition, one at a time."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, cells in zip(batch.column("set").to_pylist(), batch.column("cells"), strict=True):
            more = np.frombuffer(zlib.decompress(cells.as_py()), np.uint32)
            total[row] = total.get(row, 0) + more.astype(np.int64)
    # On a logarithmic scale two bytes hold any count.
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int64()), pa.array(
            [(1024 * np.log2(1 + x)).astype("<u2").tobytes() for x in total.values()], pa.binary())], ["set", "cells"])


def _allowed(a, b):
    """Most shingles in which linked sets of these sizes differ."""
    return (a + b) // 7


def _spare(n):
    """Parts emitted beyond need, so that chance meetings can be told by their number."""
    return n // 40


def _bands(n: int) -> list[int]:
    band = (n.bit_length() - 1) // 2
    return [band, band + 1] if 4 * n >= 3 * 4 ** (band + 1) else [band]


def _parts(values: np.ndarray, band: int, common: np.ndarray, seen: np.ndarray, counts: np.ndarray,
           ) -> tuple[np.ndarray, np.ndarray]:
    """Signature of every part that holds shingles, rarest first, and how common it is."""
    part = (values >> np.uint64(_PART)) % np.uint64(max(4096, 4 ** (band + 1)))
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.diff(part[order], prepend=np.uint64(2**63)))
    content = np.add.reduceat(spans.mix(values[order] + np.uint64(band)), first)
    often = np.zeros(len(values), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        often = np.where(common[at] == values, seen[at], 0)
    often = np.minimum.reduceat(often[order], first)
    count = np.minimum.reduceat(counts[_cell(values[order])], first)
    order = np.lexsort((content, count, often))
    return content[order], often[order]


class _Signatures:
    """Emit the signatures of distinct sets as packed blocks by signature range."""

    #: One set of a block: key, family, size, common parts emitted, signatures in the block.
    SET = np.dtype([("set", "<i8"), ("family", "<i8"), ("n", "<i8"), ("common", "<i4"), ("rows", "<i4")])
    SCHEMA = "bucket long, sets binary, signatures binary, ranks binary"

    def __init__(self, buckets: int, common: np.ndarray, seen: np.ndarray, counts: np.ndarray) -> None:
        self.buckets, self.common, self.seen, self.counts = buckets, common, seen, counts

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "text", 16 << 20):
            values, offsets, keys = _sets(batch.column("text"))
            _, rows = np.unique(keys, return_index=True)
            rows = rows[np.diff(offsets)[rows] > 0]
            sets = np.zeros(len(rows), self.SET)
            sets["set"], sets["n"] = keys[rows], np.diff(offsets)[rows]
            sets["family"] = pc.coalesce(batch.column("family"), pa.array(keys)).to_numpy()[rows]
            found, counts = [np.zeros(0, np.uint64)], []
            for i, row in enumerate(rows):
                mine = values[offsets[row]: offsets[row + 1]]
                n = len(mine)
                most = _allowed(n, 4 * n // 3) + 1 + _spare(n)
                for band in _bands(n):
                    content, often = _parts(mine, band, self.common, self.seen, self.counts)
                    rare = content[:most][often[:most] == 0]
                    sets["common"][i] = max(sets["common"][i], most - len(rare))
                    found.append(rare)
                    counts.append((i, len(rare)))
            signatures = np.concatenate(found)
            counts = np.array(counts, np.int64).reshape(-1, 2)
            owner = np.repeat(counts[:, 0], counts[:, 1])
            ranks = np.arange(len(owner)) - np.repeat(np.cumsum(counts[:, 1]) - counts[:, 1], counts[:, 1])
            ranks = np.minimum(ranks, 65535).astype("<u2")  # a lower rank only adds candidates
            yield self._packed(sets, signatures, ranks, owner)
            dense = sets[sets["common"] > _spare(3 * sets["n"] // 4)]
            yield self._batch([(-1 - int(x["set"]) % self.buckets, x.tobytes(), b"", b"") for x in dense])

    def _packed(self, sets: np.ndarray, signatures: np.ndarray, ranks: np.ndarray,
                owner: np.ndarray) -> pa.RecordBatch:
        bucket = (signatures >> np.uint64(32)) % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(self.buckets + 1, dtype=np.uint64))
        out = []
        for b in np.flatnonzero(np.diff(bounds)):
            rows = order[bounds[b]: bounds[b + 1]]
            used, count = np.unique(owner[rows], return_counts=True)
            header = sets[used]
            header["rows"] = count
            out.append((int(b), header.tobytes(), signatures[rows].tobytes(), ranks[rows].tobytes()))
        return self._batch(out)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(
                columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
            ["bucket", "sets", "signatures", "ranks"])


def _meet(table: pa.Table) -> pa.Table:
    """Pairs of sets of two families that share signatures of one bucket, and how many.

    A bucket below zero lists sets that emit common parts; they come back without partner.
    """
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    sets = read("sets", _Signatures.SET)
    if table["bucket"][0].as_py() < 0:
        keys = np.unique(sets["set"])
        return pa.table({"a": keys, "b": pa.nulls(len(keys), pa.int64()),
                         "need": np.zeros(len(keys), np.int64), "shared": np.zeros(len(keys), np.int64)})
    signature, rank = read("signatures", np.uint64), read("ranks", "<u2").astype(np.int64)
    _, first, place = np.unique(sets["set"], return_index=True, return_inverse=True)
    owner, sets = np.repeat(place, sets["rows"]), sets[first]
    n, family = sets["n"], sets["family"]
    order = np.lexsort((owner, family[owner], signature))
    signature, rank, owner = signature[order], rank[order], owner[order]
    fresh = np.ones(len(order), bool)  # the same set may come from several batches
    fresh[1:] = (signature[1:] != signature[:-1]) | (owner[1:] != owner[:-1])
    signature, rank, owner = signature[fresh], rank[fresh], owner[fresh]
    other = np.ones(len(owner), bool)
    other[1:] = (signature[1:] != signature[:-1]) | (family[owner[1:]] != family[owner[:-1]])
    runs = np.append(np.flatnonzero(other), len(owner))
    at, low, high = np.arange(len(owner)), [owner[:0]], [owner[:0]]
    to = runs[np.cumsum(other)]
    while len(at):  # the first row of the same signature and a later family, the second, ...
        at, to = at[to < len(owner)], to[to < len(owner)]
        same = signature[at] == signature[to]
        at, to = at[same], to[same]
        a, b = owner[at], owner[to]
        small, large = np.minimum(n[a], n[b]), np.maximum(n[a], n[b])
        near = (3 * large <= 4 * small) & (np.maximum(rank[at], rank[to])
                                           <= _allowed(small, large) + _spare(small))
        low.append(np.minimum(a, b)[near])
        high.append(np.maximum(a, b)[near])
        to = to + 1
    pair, shared = np.unique(np.concatenate(low) * len(sets) + np.concatenate(high), return_counts=True)
    a, b = sets[pair // max(len(sets), 1)], sets[pair % max(len(sets), 1)]
    # Common parts are not compared here: a pair may share as many more.
    need = _spare(np.minimum(a["n"], b["n"])) + 1 - np.minimum(a["common"], b["common"])
    return pa.table({"a": a["set"], "b": b["set"], "need": need, "shared": shared})


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * common >= 75 * (a + b - common)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in spans.slices(batches, "text_a", 4 << 20):
        (x, i, _), (y, j, _) = _sets(batch.column("text_a")), _sets(batch.column("text_b"))
        linked = [bool(_similar(len(np.intersect1d(
            x[i[r]: i[r + 1]], y[j[r]: j[r + 1]], assume_unique=True)),
            i[r + 1] - i[r], j[r + 1] - j[r])) for r in range(batch.num_rows)]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _dense_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in spans.slices(batches, "text"):
        values, offsets, keys = _sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array([values[a:b].tobytes() for a, b in zip(
                offsets[:-1], offsets[1:], strict=True)], pa.binary())], ["set", "shingles"])


class _Block:
    """Link every set to the sets of one block; the links of a task form a forest."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, values: np.ndarray,
                 owners: np.ndarray) -> None:
        self.keys, self.sizes, self.values, self.owners = keys, sizes, values, owners

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = np.arange(len(self.keys))
        for batch in batches:
            a, b = [], []
            for key, block in zip(batch.column("set").to_pylist(),
                                  batch.column("shingles").to_pylist(), strict=True):
                mine = np.frombuffer(block, np.uint64)
                low = np.searchsorted(self.values, mine)
                count = np.searchsorted(self.values, mine, "right") - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                common = np.bincount(self.owners[at], minlength=len(self.keys))
                met = np.flatnonzero(_similar(common, self.sizes, len(mine)) & (common > 0))
                if len(met):
                    parts = np.unique(root[met])
                    root[np.isin(root, parts)] = parts[0]
                    a += [key] * len(parts)
                    b += self.keys[parts].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _dense_links(dense: DataFrame, folder: str) -> DataFrame:
    """Links among the sets that emit common parts (``set``, ``shingles``).

    Blocks of them are compared with all of them, until all sets without a block lie in
    one component: they are joined already, and every other set met them in its own block.
    A large family of near copies so takes a block or two. Sets passed over as members of
    the largest component get a block after all if another one outgrows it.
    """
    spark = dense.sparkSession
    sizes = dense.select("set", (F.octet_length("shingles") / 8).alias("n"))
    done, links, todo = 0, spark.createDataFrame([], "a long, b long"), sizes
    while picked := todo.orderBy("set").limit(BLOCK_SETS).collect():
        total = np.cumsum([row.n for row in picked])
        last = picked[max(0, int(np.searchsorted(total, BLOCK_SHINGLES, "right")) - 1)]["set"]
        (dense.join(todo.where(F.col("set") <= last).select("set"), "set", "left_semi")
         .write.parquet(f"{folder}/block-{done}"))
        block = spark.read.parquet(f"{folder}/block-{done}").toArrow()
        sets = [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
        lengths, values = np.array([len(x) for x in sets]), np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        compare = _Block(block["set"].to_numpy(), lengths, values[order],
                         np.repeat(np.arange(len(sets)), lengths)[order])
        dense.mapInArrow(compare, "a long, b long").write.parquet(f"{folder}/dense-{done}")
        done += 1
        links = spark.read.parquet(*(f"{folder}/dense-{i}" for i in range(done)))
        blocked = spark.read.parquet(*(f"{folder}/block-{i}" for i in range(done))).select("set")
        todo = sizes.join(blocked, "set", "left_anti")
        if todo.isEmpty():
            break
        labels = connected_components(links)
        largest = labels.groupBy("label").count().orderBy(F.desc("count"), "label").first()
        if largest:
            todo = todo.join(labels.where(F.col("label") == largest.label)
                             .select(F.col("node").alias("set")), "set", "left_anti")
    return links


def similar_components(docs: DataFrame) -> DataFrame:
    """Near-duplicate components of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the least ``doc_id`` that it reaches by links, itself included. Rows
    with null or blank text have no shingles and no links. Repeated rows each get a row.
    Null ids name no component. No rows give no rows.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "ngram-join")
    docs = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .withColumn("text_key", F.xxhash64("text")))
    (docs.mapInArrow(_describe, "doc_id long, text_key long, n long, set long, heads array<long>, seen long, cells binary")
     .write.parquet(f"{folder}/sets"))
    described = spark.read.parquet(f"{folder}/sets")
    members = described.where("n is not null").drop("seen", "cells")
    total = members.agg(F.count("n").alias("rows"), F.coalesce(F.sum("n"), F.lit(0)).alias("shingles")).first()
    (described.where("seen is not null").groupBy("set").agg(F.sum("seen").alias("seen"))
     .where(F.col("seen") >= max(4, COMMON * total.rows)).write.parquet(f"{folder}/common"))
    common = spark.read.parquet(f"{folder}/common")

    _heads(members, common).write.parquet(f"{folder}/heads")
    _family_pairs(spark.read.parquet(f"{folder}/heads")).write.parquet(f"{folder}/family-pairs")
    close = _verified(docs, members, spark.read.parquet(f"{folder}/family-pairs"), f"{folder}/family")
    families = connected_components(close)
    family_of = (members.join(families.withColumnRenamed("node", "set"), "set")
                 .select("text_key", F.col("label").alias("family")).distinct())
    family_of.write.parquet(f"{folder}/family-of")

    found = common.toArrow()
    shingles = found["set"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    emit = _Signatures(1 + total.shingles // SHINGLES_PER_BUCKET, shingles[order],
                       found["seen"].to_numpy()[order], _counts(described))
    (docs.join(spark.read.parquet(f"{folder}/family-of"), "text_key", "left").select("text", "family")
     .mapInArrow(emit, emit.SCHEMA).groupBy("bucket")
     .applyInArrow(_meet, "a long, b long, need long, shared long").write.parquet(f"{folder}/met"))
    met = spark.read.parquet(f"{folder}/met")
    pairs = (met.where("b is not null").groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("need").alias("need"))
             .where("shared >= need").select("a", "b"))
    pairs.write.parquet(f"{folder}/pairs")
    links = _verified(docs, members, spark.read.parquet(f"{folder}/pairs"), f"{folder}/rest")

    dense = met.where("b is null").select(F.col("a").alias("set"))
    (_texts(docs, members, dense).mapInArrow(_dense_sets, "set long, shingles binary")
     .write.parquet(f"{folder}/dense"))
    links = links.union(families).union(_dense_links(spark.read.parquet(f"{folder}/dense"), folder))
    return _label(members, connected_components(links))


def _counts(described: DataFrame) -> np.ndarray:
    """The table of shingle counts over all documents, on a logarithmic scale."""
    table = np.zeros((CELLS // CELLS_PER_ROW, CELLS_PER_ROW), np.uint16)
    rows = (described.where("cells is not null").select("set", "cells").repartition("set")
            .mapInArrow(_add_cells, "set long, cells binary"))
    for row in rows.collect():
        table[row["set"]] = np.frombuffer(row.cells, "<u2")
    return table.reshape(-1)


def _heads(members: DataFrame, common: DataFrame) -> DataFrame:
    """Least hashes that several sets share (``head``, ``met``: how many), with each ``set``, its ``n`` and ``copies``.

    Common shingles tell no families apart and are left out.
    """
    heads = (members.select("set", "n", F.explode("heads").alias("head"))
             .groupBy("set", "n", "head").agg(F.count("n").alias("copies"))
             .join(common.select(F.col("set").alias("head")), "head", "left_anti"))
    return heads.join(heads.groupBy("head").agg(F.count("set").alias("met")).where("met > 1"), "head")


def _family_pairs(heads: DataFrame) -> DataFrame:
    """Each set with the set that meets most others, of those that share a hash (``a``, ``b``).

    Of equal ones, the set with most copies is taken. It is a maximum per hash, so no group
    of sets is held in memory.
    """
    heads = heads.join(heads.groupBy("set").agg(F.sum("met").alias("score")), "set")
    hubs = heads.groupBy("head").agg(F.max(F.struct("score", "copies", "set", "n")).alias("hub"))
    return (heads.join(hubs, "head").where("set != hub.set and 3 * greatest(n, hub.n) <= 4 * least(n, hub.n)")
            .select(F.col("set").alias("a"), F.col("hub.set").alias("b")).distinct())


def _texts(docs: DataFrame, members: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text for each of the ``wanted`` sets (``set``, ``text``)."""
    first = (members.where("doc_id is not null").groupBy("set")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("row")).join(wanted, "set", "left_semi")
             .select("set", "row.*"))
    return docs.join(first, ["doc_id", "text_key"]).select("set", "text")


def _verified(docs: DataFrame, members: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """The ``pairs`` that are similar by their whole texts; ``path`` begins the names of its tables."""
    spark = docs.sparkSession
    _texts(docs, members, pairs.select(F.explode(F.array("a", "b")).alias("set"))).write.parquet(f"{path}-texts")
    texts = spark.read.parquet(f"{path}-texts")
    (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
     .mapInArrow(_verify, "a long, b long").write.parquet(f"{path}-links"))
    return spark.read.parquet(f"{path}-links")


def _label(members: DataFrame, components: DataFrame) -> DataFrame:
    """Name each row's component by its least ``doc_id``."""
    sets = (members.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("least"))
            .join(components.withColumnRenamed("node", "set"), "set", "left")
            .withColumn("label", F.coalesce("label", "set")))
    names = sets.groupBy("label").agg(F.min("least").alias("component_id"))
    named = sets.join(names, "label").select("set", "component_id", F.lit(True).alias("linked"))
    return (members.withColumn("linked", F.col("n") > 0).join(named, ["set", "linked"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
