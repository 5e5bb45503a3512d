"""Running totals over a distributed order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, part: str, place: str, value: str, name: str,
                  within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before, by ``part``, then ``place``.

    Rows of one ``part`` are summed in one task, so parts should be bounded. Only one number
    for each part is summed across parts. ``within`` restarts the total for each group.
    """
    keys = [*within, part]
    before = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys).agg(F.sum(value).alias("_sum")).select(
        *keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(parts, keys).withColumn(name, F.col(name) + F.col("_before")).drop("_before"))
