"""Find and remove benchmark passages in training documents.

Each benchmark item gives its windows of ten words, or one shorter window if it has fewer
words. The windows go to every task as a hash set; documents are scanned once and never
shuffled. A hash hit is verified on the hashes of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import spans
from gaugeline.llm.columns import add_columns, unused
from gaugeline.session import new_workspace

WINDOW = 10
#: Benchmark words that one pass over the documents looks for. Larger benchmarks take more passes.
WORDS_PER_PASS = 4_000_000
_HITS = "array<struct<first:long,last:long>>"
_FOUND = f"struct<n_words:long,hits:{_HITS},items:array<string>>"


class WindowSet:
    """The windows of some benchmark items, by length."""

    def __init__(self, ids: list[str | None], texts: list[str | None]) -> None:
        self.ids = np.array(ids, object)
        self.words, offsets = spans.words(pa.array(texts, pa.string()), spans.ALPHANUMERIC)
        sizes = np.minimum(np.diff(offsets), WINDOW)
        self.by_length = {}
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            counts = np.diff(offsets)[rows] - size + 1
            starts = np.concatenate([offsets[r] + np.arange(c) for r, c in zip(rows, counts, strict=True)])
            keys = _roll(self.words, int(size))[starts]
            order = np.argsort(keys, kind="stable")
            quick = np.zeros(1 << 20, bool)
            quick[keys >> np.uint64(44)] = True
            self.by_length[int(size)] = (quick, keys[order], starts[order], np.repeat(rows, counts)[order])

    def find(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mask of the hit words, and the pairs of row and item place with a hit."""
        edge = np.zeros(len(words) + 1, np.int64)
        pairs = [np.zeros(0, np.int64)]
        for size, (quick, keys, starts, items) in self.by_length.items():
            rolled = _roll(words, size)
            at = np.flatnonzero(quick[rolled >> np.uint64(44)])
            row = np.searchsorted(offsets, at, "right") - 1
            inside = at + size <= offsets[row + 1]
            at, row = at[inside], row[inside]
            low = np.searchsorted(keys, rolled[at])
            known = keys[np.minimum(low, len(keys) - 1)] == rolled[at]
            at, row, low = at[known], row[known], low[known]
            steps = np.arange(size)
            same = (words[at[:, None] + steps] == self.words[starts[low][:, None] + steps]).all(1)
            at, row, low = at[same], row[same], low[same]
            np.add.at(edge, at, 1)
            np.add.at(edge, at + size, -1)
            # One row and window once, then every item that has the window.
            met = np.unique(row * len(keys) + low)
            row, low = met // len(keys), met % len(keys)
            count = np.searchsorted(keys, keys[low], "right") - low
            place = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs.append(np.unique(np.repeat(row, count) * len(self.ids) + items[place]))
        pairs = np.unique(np.concatenate(pairs))
        return np.cumsum(edge[:-1]) > 0, pairs // len(self.ids), pairs % len(self.ids)

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        words, offsets = spans.words(column, spans.ALPHANUMERIC)
        hit, rows, places = self.find(words, offsets)
        hits, items = [[] for _ in range(len(column))], [[] for _ in range(len(column))]
        if len(rows):
            border = np.zeros(len(words) + 1, bool)
            border[offsets] = True
            hit = np.concatenate(([False], hit, [False]))
            first = np.flatnonzero(hit[1:-1] & (~hit[:-2] | border[:-1]))
            last = np.flatnonzero(hit[1:-1] & (~hit[2:] | border[1:]))
            owner = np.searchsorted(offsets, first, "right") - 1
            for r, a, b in zip(owner, first - offsets[owner], last - offsets[owner], strict=True):
                hits[r].append({"first": int(a), "last": int(b)})
            for r, i in zip(rows, places, strict=True):
                items[r].append(self.ids[i])
        return [pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)),
             pa.array(hits, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
             pa.array(items, pa.list_(pa.string()))], ["n_words", "hits", "items"])]


def _roll(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; the last places run over the end."""
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + padded[i: i + len(words)]
    return spans.mix(total)


def _passes(benchmark: DataFrame) -> Iterator[WindowSet]:
    ids, texts, size = [], [], 0
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    for row in items.where("text is not null").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text) // 2
        if size > WORDS_PER_PASS:
            yield WindowSet(ids, texts)
            ids, texts, size = [], [], 0
    yield WindowSet(ids, texts)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, column: str = "found") -> DataFrame:
    """Add to ``docs`` (with a ``text``) the benchmark passages that each row holds.

    ``benchmark`` has ``item_id`` and ``text``. The new ``column`` has ``n_words``,
    ``hits`` (ranges of hit words, first and last place, apart and ascending) and ``items``
    (distinct ids, as sorted strings, of the items with a window in the text). Null texts
    have no words; items without words match nothing; items without an id count as hits
    but are not named. A column of that name is replaced; all others stay.
    """
    spark, folder, found, before = docs.sparkSession, None, docs, unused(docs, f"{column}_before")
    for i, windows in enumerate(_passes(benchmark)):
        if i:
            folder = folder or new_workspace(spark, "decontamination")
            found.write.parquet(f"{folder}/{i}")
            found = spark.read.parquet(f"{folder}/{i}").withColumnRenamed(column, before)
        found = add_columns(found, windows, f"{column} {_FOUND}")
        if i:
            found = found.withColumn(column, F.struct(
                f"{column}.n_words", _merged(F.concat(f"{before}.hits", f"{column}.hits")).alias("hits"),
                F.concat(f"{before}.items", f"{column}.items").alias("items"))).drop(before)
    return found.withColumn(column, F.struct(
        f"{column}.n_words", f"{column}.hits",
        F.array_sort(F.array_distinct(F.array_compact(f"{column}.items"))).alias("items")))


def _merged(hits: Column) -> Column:
    """Sorted ranges without overlaps."""
    return F.aggregate(
        F.array_sort(hits), F.expr(f"cast(array() as {_HITS})"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["last"] >= x["first"] - 1),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.get(done, F.size(done) - 1)["first"].alias("first"),
                F.greatest(F.get(done, F.size(done) - 1)["last"], x["last"]).alias("last")))),
        ).otherwise(F.concat(done, F.array(x))))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of any benchmark item."""
    new = unused(docs, "found")
    return find_benchmark(docs, benchmark, new).where(F.size(f"{new}.hits") == 0).drop(new)
