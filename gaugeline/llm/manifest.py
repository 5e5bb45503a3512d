"""Merkle manifests: one root digest that pins down a dataset, and proofs for each row.

Rows are leaves of one hash tree for each group; the groups' roots are the leaves of a last
tree, whose root stands for the whole dataset. A parent is the digest of its children's
digests in order. A task that builds a parent keeps a copy of the hash state before each
child. To check a changed child, hashing resumes from the copy before it: only the new digest
and the siblings to its right go in again.

Trees grow over any number of tasks: a task hashes blocks of a bounded number of nodes, and
the blocks' roots are the nodes of the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.numbering import running_total
from gaugeline.session import new_workspace

#: Most nodes that one task hashes together.
BLOCK = 4096


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: `-` for null, else the byte count, a colon and the value."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class _Parent:
    """A node over a run of children; ``before`` has the hash state ahead of each of them."""

    def __init__(self, children: list[bytes]) -> None:
        self.children, self.before = children, []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()


def _resume(state, child: bytes, right: bytes) -> bytes:
    """The parent's digest with another child after ``state`` and the same ones to its right."""
    state = state.copy()
    state.update(child)
    state.update(right)
    return state.hexdigest().encode()


class _Block:
    """The part of a tree over consecutive nodes, ``levels`` high."""

    def __init__(self, digests: list[str], levels: int, width: int) -> None:
        self.width, self.floors = width, []
        row = [d.encode() for d in digests]
        for _ in range(levels):
            self.floors.append([_Parent(row[i: i + width]) for i in range(0, len(row), width)])
            row = [parent.digest for parent in self.floors[-1]]
        self.root, = row

    def steps(self, at: int) -> Iterator[tuple]:
        """From node ``at`` up: the state before it, and the siblings left and right of it."""
        for floor in self.floors:
            at, slot = divmod(at, self.width)
            parent = floor[at]
            yield (parent.before[slot], b"".join(parent.children[:slot]), b"".join(parent.children[slot + 1:]))


_ROOTS = "tree string, place long, digest string, levels int"
_PATHS = "tree string, place long, lefts array<string>, rights array<string>, subroot string, root string"


class _Tree:
    """Functions for Spark to call on blocks of at most ``BLOCK`` nodes."""

    def __init__(self, width: int) -> None:
        if not 2 <= width <= BLOCK:
            raise ValueError(f"a parent needs 2 to {BLOCK} children")
        self.width, self.most = width, 1
        while width ** (self.most + 1) <= BLOCK:
            self.most += 1
        self.size = width ** self.most

    def levels(self, nodes: str) -> Column:
        """Levels above a row of that many nodes."""
        return F.size(F.filter(F.sequence(F.lit(0), F.lit(62)), lambda i: F.pow(F.lit(self.width), i) < F.col(nodes)))

    def _block(self, nodes: pa.Table) -> tuple[pa.Table, _Block, int]:
        nodes = nodes.sort_by("place")
        levels = nodes.column("levels")[0].as_py()
        used = min(levels, self.most)
        return nodes, _Block(nodes.column("digest").to_pylist(), used, self.width), levels - used

    def roots(self, nodes: pa.Table) -> pa.Table:
        """The block's root as a node of the next pass."""
        nodes, block, left = self._block(nodes)
        return pa.table({"tree": nodes.column("tree")[:1], "place": nodes.column("block")[:1],
                         "digest": [block.root.decode()], "levels": pa.array([left], pa.int32())})

    def paths(self, nodes: pa.Table, above: pa.Table) -> pa.Table:
        """Siblings of each node all the way up, from those of the block's root."""
        nodes, block, _ = self._block(nodes)
        top, = above.to_pylist()
        lefts, rights = [], []
        for i in range(len(nodes)):
            steps = [(a.decode(), b.decode()) for _, a, b in block.steps(i)]
            lefts.append([a for a, _ in steps] + top["lefts"])
            rights.append([b for _, b in steps] + top["rights"])
        kind, n = pa.list_(pa.string()), len(nodes)
        return pa.table({"tree": nodes.column("tree"), "place": nodes.column("place"),
                         "lefts": pa.array(lefts, kind), "rights": pa.array(rights, kind),
                         "subroot": pa.array([top["subroot"]] * n, pa.string()),
                         "root": pa.array([top["root"]] * n, pa.string())})

    def fold(self, nodes: pa.Table, above: pa.Table) -> pa.Table:
        """Proof and refolded root of each leaf."""
        nodes, block, _ = self._block(nodes)
        top, = above.to_pylist()
        higher = [(sha256(a.encode()), b.encode()) for a, b in zip(top["lefts"], top["rights"], strict=True)]
        rest = "".join(a + b for a, b in zip(top["lefts"], top["rights"], strict=True)).encode()
        proofs, folded = [], []
        for i, digest in enumerate(nodes.column("current").to_pylist()):
            digest, proof = digest.encode(), sha256()
            for state, left, right in block.steps(i):
                digest = _resume(state, digest, right)
                proof.update(left)
                proof.update(right)
            for state, right in higher:
                digest = _resume(state, digest, right)
            proof.update(rest)
            proofs.append(proof.hexdigest())
            folded.append(digest.decode())
        n = len(nodes)
        return pa.table({"key": nodes.column("key"), "leaf": nodes.column("digest"),
                         "subroot": pa.array([top["subroot"]] * n, pa.string()),
                         "root": pa.array([top["root"]] * n, pa.string()),
                         "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def _placed(spark: SparkSession, rows: DataFrame, order: list[str], within: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with their ``place`` in that order, from 0."""
    folder = new_workspace(spark, "manifest-order")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumns({"_part": F.spark_partition_id(), "_one": F.lit(1)}).write.parquet(folder))
    rows = spark.read.parquet(folder).withColumn("_order", F.struct(*order))
    return running_total(rows, "_part", "_order", "_one", "place", within).drop("_part", "_one", "_order")


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    folder = new_workspace(spark, "manifest")
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def _climb(tree: _Tree, nodes: DataFrame) -> list[DataFrame]:
    """The nodes of each pass, from the leaves to one root for each tree."""
    spark, block = nodes.sparkSession, F.floor(F.col("place") / tree.size).alias("block")
    passes = [_stored(spark, nodes.select("*", block))]
    highest = passes[0].agg(F.max("levels")).first()[0] or 0
    for _ in range(max(1, -(-highest // tree.most))):
        roots = passes[-1].groupBy("tree", "block").applyInArrow(lambda rows: tree.roots(rows), _ROOTS)
        passes.append(_stored(spark, roots.select("*", block)))
    return passes


def _descend(tree: _Tree, passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the first pass's nodes from those of the roots."""
    for nodes in reversed(passes):
        above = _stored(nodes.sparkSession, _beside(nodes, above).applyInArrow(lambda a, b: tree.paths(a, b), _PATHS))
    return above


def _beside(nodes: DataFrame, above: DataFrame):
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "place"))


def check_rows(rows: DataFrame, width: int = 2) -> DataFrame:
    """Build the manifest of ``rows`` and check their present digests against it.

    ``rows`` has a ``key``, its ``tree`` (a group's name or null), its ``digest`` when the
    manifest is made and its ``current`` one. Leaves of a tree ascend by key; trees ascend by
    name in UTF-8 order; nulls come first. Parents have ``width`` children; the last one may
    have fewer. Returned for each row: ``key``, ``leaf``, ``subroot`` (its tree's root),
    ``root``, ``proof_sha256`` (digest of all siblings from the leaf up, left to right) and
    ``folded_root``, which equals ``root`` only if the current digest is the leaf. Repeated
    rows are leaves of their own; no rows give no result.
    """
    spark, tree = rows.sparkSession, _Tree(width)
    # A tree's name gets a prefix, so that null can be a join key that sorts first.
    name = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    rows = _stored(spark, rows.select("key", name.alias("tree"), "digest", "current"))
    sizes = rows.groupBy("tree").agg(F.count("*").alias("_n")).select("tree", tree.levels("_n").alias("levels"))
    leaves = _climb(tree, _placed(spark, rows, ["tree", "key", "digest"], ("tree",)).join(sizes, "tree"))

    # The trees' roots are the leaves of one more tree.
    names = _placed(spark, leaves[-1].select(F.col("tree").alias("name"), "digest"), ["name"])
    count = names.agg(F.count("*").alias("_n")).select(F.lit("").alias("tree"), tree.levels("_n").alias("levels"))
    tops = _climb(tree, names.withColumn("tree", F.lit("")).join(count, "tree"))
    none = F.array().cast("array<string>")
    root = tops[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"),
                           F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    paths = _descend(tree, tops[:-1], root).select("place", "lefts", "rights", "root").join(names, "place")
    above = paths.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights",
                         F.col("digest").alias("subroot"), "root")
    above = _descend(tree, leaves[1:-1], above)
    key = rows.schema["key"].dataType.simpleString()
    return _beside(leaves[0], above).applyInArrow(
        lambda a, b: tree.fold(a, b), f"key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
