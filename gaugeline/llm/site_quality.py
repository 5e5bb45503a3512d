"""Document quality from a classifier and from the site that a document comes from.

A logistic model of text shape (repetition, symbols, letter case, word length) gives each
document's own evidence. Two grouped aggregations turn the evidence into quality rates of
sites and of sections within sites. A site with few documents is drawn to the rate of the
whole corpus, and a section to its site's. How strongly is learned from the spread between
sites: the more they differ beyond chance, the more each one's own record counts. The
posterior adds what the section's rate says beyond the corpus rate to the document's own
log odds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import spans
from gaugeline.llm.columns import add_columns
from gaugeline.session import new_workspace

_SYMBOL = spans.byte_class({*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)})
_UPPER = spans.byte_class(set(range(65, 91)))


def shape(column: pa.Array) -> np.ndarray:
    """Features of each text that tell prose from junk, each of them between 0 and 1."""
    data, at = spans.text_bytes(column)
    words, offsets = spans.words(column, spans.NOT_BLANK)
    size, n = np.maximum(np.diff(at), 1), np.maximum(np.diff(offsets), 1)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    share = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[at]) / size
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    _, distinct = spans.distinct(words, offsets)
    pairs = spans.windows(words, offsets, 3)
    _, runs = spans.distinct(*pairs)
    symbol = _SYMBOL[data]
    doubled = np.zeros(len(data), bool)
    doubled[1:] = symbol[1:] & (data[1:] == data[:-1])
    return np.column_stack([
        np.bincount(rows[again], minlength=len(column)) / n,
        1 - np.diff(distinct) / n,
        1 - np.diff(runs) / np.maximum(np.diff(pairs[1]), 1),
        np.minimum(1, 4 * share(symbol)), np.minimum(1, 10 * share(doubled)), share(_UPPER[data]),
        np.minimum(1, 4 * share(data == 124)), np.minimum(1, size / n / 20), np.minimum(1, 10 / n)])


def _shaped(column: pa.Array) -> list[pa.Array]:
    return [pa.FixedSizeListArray.from_arrays(pa.array(shape(column).ravel()), 9).cast(pa.list_(pa.float64()))]


class ShapeModel:
    """Logistic model of squared and plain shape features; calling it gives log odds."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights

    @staticmethod
    def inputs(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), x, x ** 2, np.sqrt(x)])

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        return [pa.array(np.clip(self.inputs(shape(column)) @ self.weights, -12, 12))]


def fit(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> ShapeModel:
    """Fit on at most ``most`` labelled rows (``doc_id``, ``label`` 0 or 1).

    Only nine numbers of each row reach the driver. Without labels all log odds are 0.
    """
    chosen = (labels.select("doc_id", F.col("label").cast("double").alias("label")).where("label in (0, 1)")
              .orderBy(F.xxhash64("doc_id")).limit(most))
    rows = add_columns(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"),
                       _shaped, "shape array<double>").select("label", "shape").toArrow()
    y = rows["label"].to_numpy()
    if not len(y):
        return ShapeModel(np.zeros(28))
    x = ShapeModel.inputs(np.array(rows["shape"].to_pylist()))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps with a ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
    return ShapeModel(w)


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def prior_strength(groups: DataFrame) -> float:
    """How many documents the parent's rate counts for in the rates of its groups.

    ``groups`` has sums of each group (``n``, ``good``, ``square``) and of its parent
    (``of_n``, ``of_good``). The variance between groups is what their rates spread beyond
    the variance within them; the ratio of the two is the strength.
    """
    n, mean = F.col("n"), F.col("good") / F.col("n")
    own = 1 - n / F.col("of_n")
    row = groups.agg(
        F.sum(F.col("square") - F.col("good") * mean).alias("within"), F.sum(n - 1).alias("free"),
        F.sum(n * (mean - F.col("of_good") / F.col("of_n")) ** 2).alias("between"),
        F.sum(own).alias("groups"), F.sum(n * own).alias("weight")).first()
    within = max(row.within or 0.0, 0.0) / max(row.free or 0, 1)
    between = ((row.between or 0.0) - (row.groups or 0.0) * within) / max(row.weight or 0.0, 1e-9)
    return within / between if between > 1e-9 * within and between > 1e-12 else 1e9


def score(docs: DataFrame, model: ShapeModel, site: str = "source", section: str = "lang") -> DataFrame:
    """Quality of each row of ``docs``: its id, evidence, site and section rates, posterior.

    Null sites and sections are groups of their own; null texts are empty. Returns ``doc_id``, ``evidence`` (log odds),
    ``site_rate``, ``section_rate`` and ``quality`` (0 to 1).
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "site-quality")
    rows = docs.select("doc_id", F.col(site).cast("string").alias("site"),
                       F.col(section).cast("string").alias("section"), "text")
    add_columns(rows, model, "evidence double").drop("text").write.parquet(folder)
    rows = spark.read.parquet(folder)
    good = 1 / (1 + F.exp(-F.col("evidence")))
    # One row for each site and section; sites and the corpus are sums of those.
    sections = rows.groupBy("site", "section").agg(
        F.count("evidence").alias("n"), F.sum(good).alias("good"), F.sum(good * good).alias("square"))
    sections.write.parquet(f"{folder}-sections")
    sections = spark.read.parquet(f"{folder}-sections")
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "good", "square")])
    corpus = sites.agg(F.sum("good"), F.sum("n")).first()
    rate = ((corpus[0] or 0) + 1) / ((corpus[1] or 0) + 2)
    strength = prior_strength(sites.withColumns({"of_good": F.lit(corpus[0]), "of_n": F.lit(corpus[1])}))
    sites = sites.select(F.col("site").alias("of"), F.col("n").alias("of_n"), F.col("good").alias("of_good"), (
        (F.col("good") + strength * rate) / (F.col("n") + strength)).alias("site_rate"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of")))
    strength = prior_strength(sections)
    sections = sections.select(
        "of", F.col("section").alias("part"), "site_rate",
        ((F.col("good") + strength * F.col("site_rate")) / (F.col("n") + strength)).alias("section_rate"))
    posterior = F.col("evidence") + _logit(F.col("section_rate")) - _logit(F.lit(rate))
    return (rows.join(sections, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")))
            .select("doc_id", "evidence", "site_rate", "section_rate", (1 / (1 + F.exp(-posterior))).alias("quality")))
