"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word beginnings, so inflected forms share evidence. The machine adds
to the linear weight of each term a learned weight for each pair of terms, such as an
insult next to a group's name. All terms that occur in two rows or more take part; how far
a weight may move is a matter of regularisation, which is looser for terms whose rates under
the two labels differ. The machine is fitted on a bounded sample of labelled rows, both
labels weighing the same; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import spans
from gaugeline.llm.columns import add_columns

BUCKETS = 1 << 18
HEADS = (4, 6, 8)
#: Rows of one gradient step.
BATCH = 256
#: Spread of the weight of a term that is as common under both labels.
FLOOR = 0.05


def _terms(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of row and term bucket; only buckets in ``wanted`` if given."""
    first, offsets, *heads = spans.words(column, spans.ALPHANUMERIC, HEADS)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    pairs = []
    for i, hashes in enumerate((first, *heads)):
        term = (spans.mix(hashes + np.uint64(i)) % np.uint64(BUCKETS)).astype(np.int64)
        keep = slice(None) if wanted is None else wanted[term]
        pairs.append(rows[keep] * BUCKETS + term[keep])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // BUCKETS, pairs % BUCKETS


def _collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in spans.slices(batches, "text"):
        rows, terms = _terms(batch.column("text"))
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(offsets, terms.astype(np.int32))],
            ["label", "terms"])


class FactorizationMachine:
    """Weights of terms and of their pairs; calling it scores a column of texts."""

    def __init__(self, bias: float, terms: np.ndarray, linear: np.ndarray, factors: np.ndarray) -> None:
        self.bias, self.terms, self.linear, self.factors = bias, terms, linear, factors

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        wanted = np.zeros(BUCKETS, bool)
        wanted[self.terms] = True
        rows, terms = _terms(column, wanted)
        return [pa.array(_sigmoid(self._sum(rows, np.searchsorted(self.terms, terms), len(column))))]

    def _sum(self, rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        out = self.bias + np.bincount(rows, self.linear[at], n)
        for v in self.factors.T:
            out += (np.bincount(rows, v[at], n) ** 2 - np.bincount(rows, v[at] ** 2, n)) / 2
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, most: int = 4000) -> FactorizationMachine:
    """Fit on at most ``most`` rows of each label.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; other rows are ignored), ``docs`` has
    ``doc_id`` and ``text``. Without rows of both labels the model gives every text the same
    score.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = [labels.where(F.col("label") == x).orderBy(F.xxhash64("doc_id")).limit(most) for x in (0, 1)]
    # At most 2 * most rows of two numbers.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .select("text", "label").mapInArrow(_collected, "label int, terms array<int>").toArrow())
    y = sample["label"].to_numpy().astype(float)
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if not 0 < y.sum() < len(y):
        return FactorizationMachine(np.log(prior / (1 - prior)), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)))
    lists = sample["terms"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return learn(np.repeat(np.arange(len(y)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy(), y)


def learn(rows: np.ndarray, terms: np.ndarray, y: np.ndarray, factors: int = 4, steps: int = 200,
          seed: int = 7) -> FactorizationMachine:
    """Fit to the labels ``y`` (0 and 1, both present) of rows, given as pairs of row and term."""
    rng = np.random.default_rng(seed)
    n = [(y == x).sum() for x in (0, 1)]
    seen = [np.bincount(terms[y[rows] == x], minlength=BUCKETS) for x in (0, 1)]
    kept = np.flatnonzero(seen[0] + seen[1] >= 2)
    rate = ((seen[0] + seen[1] + 1) / (len(y) + 2))[kept]
    z = (seen[1] / n[1] - seen[0] / n[0])[kept] / np.sqrt(rate * (1 - rate) * (1 / n[0] + 1 / n[1]))
    place = np.full(BUCKETS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    at = place[terms]
    # Rows in random order, so that each run of them is a fair batch.
    order = rng.permutation(len(y))
    y, rows = y[order], np.argsort(order)[rows[at >= 0]]
    by_row = np.argsort(rows, kind="stable")
    rows, at = rows[by_row], at[at >= 0][by_row]
    # Weights are parameters times the spread that is expected of them.
    spread = np.full((1 + factors, len(kept)), np.sqrt(len(y) / max(len(at), 1)))
    spread[0] = np.minimum(FLOOR + (z / 4.5) ** 2, 3)
    theta = rng.normal(0, 0.01, spread.shape)
    theta[0] = 0
    bias, square, bias_square = 0.0, np.full(1 + factors, 1e-12), 1e-12
    batches = -(-len(y) // BATCH)
    bounds = np.linspace(0, len(y), batches + 1).astype(int)
    edges = np.searchsorted(rows, bounds)
    for step in range(steps):  # AdaGrad with one rate for the linear weights and one for each factor
        low, high = bounds[step % batches: step % batches + 2]
        part = slice(*edges[step % batches: step % batches + 2])
        r, t, m = rows[part] - low, at[part], high - low
        weights = theta * spread
        values = [w[t] for w in weights]
        totals = [np.bincount(r, v, m) for v in values]
        x = bias + totals[0] + sum(
            (total ** 2 - np.bincount(r, v ** 2, m)) / 2 for total, v in zip(totals[1:], values[1:], strict=True))
        error = (_sigmoid(x) - y[low:high]) / np.where(y[low:high] > 0, n[1], n[0]) * len(y) / m
        own = np.bincount(t, error[r], len(kept))
        gradient = np.stack([own] + [np.bincount(t, (error * total)[r], len(kept)) - own * weights[f]
                                     for f, total in enumerate(totals[1:], 1)])
        gradient = gradient * spread + 1e-3 * theta
        square += (gradient ** 2).sum(1)
        theta -= 0.01 * np.sqrt(len(kept)) * gradient / np.sqrt(square)[:, None]
        bias_square += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    weights = theta * spread
    return FactorizationMachine(bias, kept, weights[0], weights[1:].T)


def score(docs: DataFrame, model: FactorizationMachine, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score between 0 and 1 from ``text`` in ``column``; null texts are empty.

    A column of that name is replaced.
    """
    return add_columns(docs, model, f"{column} double", 1 << 20)
