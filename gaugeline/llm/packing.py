"""Pack tokenised documents into training sequences of fixed length with little padding.

A document's full windows are sequences of their own. What is left, its tail, is combined
with other tails: non-negative least squares over pairs and triples of lengths that fill a
window exactly gives how often to use each combination, from the histogram of tail lengths
alone. Tails that no combination takes are laid end to end and cut at window borders, so
only the last sequence is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import spans
from gaugeline.llm.numbering import running_total
from gaugeline.llm.tokens import WordTokenizer
from gaugeline.session import new_workspace

_PIECE = "array<struct<start:long,length:long,ids_crc32:long,sequence_id:long,offset:long>>"


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


class _Cutter:
    """Tokenise documents and describe their full windows and tails."""

    SCHEMA = ("doc_id long, part long, place long, tokens long, windows long, "
              "sums array<long>, tail binary, tail_length int, tail_sum long")

    def __init__(self, tokenizer: WordTokenizer, end_id: int, window: int) -> None:
        self.tokenizer, self.end_id, self.window = tokenizer, end_id, window

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in spans.slices(batches, "text"):
            ids, offsets = self.tokenizer(batch.column("text"))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                own = np.append(ids[a:b], np.uint16(self.end_id))
                full = len(own) // self.window
                tail = own[full * self.window:]
                rows.append((doc_id, part, place, len(own), full,
                             [checksum(x) for x in own[: full * self.window].reshape(full, self.window)],
                             tail.astype("<u2").tobytes(), len(tail), checksum(tail)))
                place += 1
            kinds = (*[pa.int64()] * 5, pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", "part", "place", "tokens", "windows", "sums", "tail", "tail_length", "tail_sum"])


def combinations(window: int) -> list[tuple[int, ...]]:
    """Pairs and near-even triples of lengths that fill a window."""
    pairs = [(a, window - a) for a in range(window // 2, window)]
    triples = [tuple(sorted((a, (window - a) // 2, (window - a + 1) // 2), reverse=True)) for a in range(1, window - 1)]
    return sorted(set(pairs) | set(triples))


def non_negative_least_squares(ways: list[tuple[int, ...]], target: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each way so that the lengths used come close to ``target``.

    Accelerated projected gradient steps on the sparse matrix of lengths by ways.
    """
    lengths = np.concatenate(ways)
    owner = np.repeat(np.arange(len(ways)), [len(w) for w in ways])
    step = 1 / (np.bincount(lengths).max() * np.bincount(owner).max())
    x = y = np.zeros(len(ways))
    t = 1.0
    for _ in range(rounds):
        error = np.bincount(lengths, y[owner], len(target)) - target
        new = np.maximum(0, y - step * np.bincount(owner, error[lengths], len(ways)))
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / after * (new - x), after
    return x


def plan(histogram: dict[int, int], window: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Which tails go where: rows of (length, first rank, last rank, first sequence, offset).

    Tails of one length are numbered from 0. Also returns the number of sequences used.
    """
    ways = combinations(window)
    target = np.array([histogram.get(n, 0) for n in range(window)], float)
    repeats = non_negative_least_squares(ways, target)
    left, used = dict(histogram), dict.fromkeys(histogram, 0)
    rows, sequence = [], 0
    # Rounded down first; then greedily what rounding left.
    for rounded in (True, False):
        for i in np.argsort(-repeats, kind="stable"):
            way = ways[i]
            n = min(left.get(a, 0) // way.count(a) for a in way)
            if rounded:
                n = min(n, int(repeats[i]))
            if n:
                offset = 0
                for length in way:
                    rows.append((length, used[length], used[length] + n, sequence, offset))
                    used[length] += n
                    left[length] -= n
                    offset += length
                sequence += n
    return rows, sequence


def _pieces(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tail, start, at, base in zip(*(batch.column(c).to_pylist() for c in (
                    "tail", "start", "at", "base")), strict=True):
                ids, own = np.frombuffer(tail, "<u2"), []
                while len(ids):
                    n = min(len(ids), window - at % window)
                    own.append({"start": start, "length": n, "ids_crc32": checksum(ids[:n]),
                                "sequence_id": base + at // window, "offset": at % window})
                    ids, start, at = ids[n:], start + n, at + n
                out.append(own)
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in (
                "start", "length", "ids_crc32", "sequence_id", "offset")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("doc_tokens"), pa.array(out, kind)],
                ["doc_id", "doc_tokens", "pieces"])
    return cut


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into sequences of ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file; each document ends with ``end_id``.
    Returns one row for each piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Null texts are empty, so they have the end id alone.
    Repeated rows are packed each on its own.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "packing")
    cutter = _Cutter(WordTokenizer(tokenizer), end_id, window)
    docs.select("doc_id", "text").mapInArrow(cutter, cutter.SCHEMA).write.parquet(folder)
    docs = spark.read.parquet(folder)

    whole = running_total(docs.where("windows > 0").select("doc_id", "part", "place", "tokens", "windows", "sums"),
                          "part", "place", "windows", "before")
    whole = whole.select("doc_id", "tokens", "before", F.posexplode("sums").alias("i", "ids_crc32")).select(
        "doc_id", (F.col("i") * F.lit(window).cast("long")).alias("start"), F.lit(window).cast("long").alias("length"),
        "ids_crc32", F.col("tokens").alias("doc_tokens"), (F.col("before") + F.col("i")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))

    tails = docs.where("tail_length > 0").select(
        "doc_id", "part", "place", "tokens", "tail_length", "tail_sum", F.lit(1).alias("one"))
    histogram = {r.tail_length: r["count"] for r in tails.groupBy("tail_length").count().collect()}
    first = docs.agg(F.coalesce(F.sum("windows"), F.lit(0))).first()[0]
    rows, used = plan(histogram, window)
    # At most a few rows for each length below the window.
    slots = spark.createDataFrame(rows or [(0, 0, 0, 0, 0)], "tail_length int, low long, high long, sequence long, offset long")
    slots = slots.groupBy("tail_length").agg(F.collect_list(F.struct("low", "high", "sequence", "offset")).alias("slots"))
    ranked = running_total(tails, "part", "place", "one", "rank", ("tail_length",))
    ranked = ranked.join(F.broadcast(slots), "tail_length", "left").withColumn(
        "slot", F.get(F.filter("slots", lambda s: (s["low"] <= F.col("rank")) & (F.col("rank") < s["high"])), F.lit(0))).drop("slots")
    ranked.write.parquet(f"{folder}-tails")
    ranked = spark.read.parquet(f"{folder}-tails")
    placed = ranked.where("slot is not null").select(
        "doc_id", (F.col("tokens") - F.col("tail_length")).alias("start"), F.col("tail_length").cast("long").alias("length"),
        F.col("tail_sum").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"),
        (F.col("slot.sequence") + first).alias("sequence_id"), F.col("slot.offset").alias("offset"))
    rest = running_total(ranked.where("slot is null").select("part", "place", "tail_length"),
                         "part", "place", "tail_length", "at").select("part", "place", "at")
    rest = (docs.join(rest, ["part", "place"]).select(
        "doc_id", "tail", (F.col("tokens") - F.col("tail_length")).alias("start"), F.col("tokens").alias("doc_tokens"),
        F.col("at").cast("long").alias("at"), F.lit(first + used).cast("long").alias("base"))
        .mapInArrow(_pieces(window), f"doc_id long, doc_tokens long, pieces {_PIECE}")
        .select("doc_id", "doc_tokens", F.inline("pieces")))
    return whole.unionByName(placed).unionByName(rest)
