"""Frequency sketches for cheap heavy-hitter reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Values of a text column with frequency near ``support`` or above, with estimated counts.

    Every value with at least ``support * N`` rows is returned, none with fewer than
    ``(support - 2 * error) * N``, and each estimate is off by at most ``error * N``.  Each
    task keeps one sketch of about ``4 / error`` values, so neither memory nor shuffle grows
    with the number of distinct values.  Null is a value like any other.
    """
    # The sketch passes over nulls, so they are counted beside it.
    top = f"approx_top_k(`{column}`, {int(2 / support)}, {int(4 / error)})"
    found = df.agg(F.expr(top).alias("top"), F.count(F.lit(1)).alias("n"), F.count_if(F.col(column).isNull()).alias("nulls"))
    null = F.struct(F.lit(None).cast("string").alias("item"), F.col("nulls").alias("count"))
    listed = F.filter("top", lambda x: x["item"].isNotNull())
    return (found.select("n", F.explode(F.concat(listed, F.array(null))).alias("top"))
            .where((F.col("top.count") > 0) & (F.col("top.count") >= (support - error) * F.col("n")))
            .select(F.col("top.item").alias(column), F.col("top.count").alias("est_clicks")))
