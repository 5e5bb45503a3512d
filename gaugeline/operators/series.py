"""Dense meter series: grid, pivot of slice values, forward fill.

Only the key ``(container_id, timestamp)`` and the seven measures travel
through the pivot, join and windows; descriptive attributes are attached
last (:func:`with_attributes`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.time import SLICE, interval, ntz
from gaugeline.operators.joins import checked_broadcast
from gaugeline.operators.points import mapped
from gaugeline.schemas import ATTRIBUTES, MEASURES

KEY, TS = "container_id", "timestamp"


def meter_window() -> Window:
    """Rows of one meter in time order."""
    return Window.partitionBy(KEY).orderBy(TS)


def running(w: Window | None = None) -> Window:
    """Frame from the meter's first row to the current row."""
    return (w or meter_window()).rowsBetween(Window.unboundedPreceding, 0)


def by_meter(rows: DataFrame) -> DataFrame:
    """The rows dealt by meter over as many tasks as the session shuffles to, however few they are.

    One task more than that tells this exchange from those that Spark adds, which it
    may reuse here and join into a single task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1, KEY)


def grid_column(first: dt.datetime, last: dt.datetime, step: dt.timedelta = SLICE):
    """Array of grid timestamps from ``first`` to ``last`` inclusive."""
    return F.sequence(ntz(first), ntz(last), interval(step))


def time_grid(spark, first: dt.datetime, last: dt.datetime,
              step: dt.timedelta = SLICE) -> DataFrame:
    """One row per grid timestamp from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(grid_column(first, last, step)).alias(TS))


def scaffold(meter_keys: DataFrame, first: dt.datetime, last: dt.datetime,
             step: dt.timedelta = SLICE) -> DataFrame:
    """Every meter on every grid timestamp.

    The grid is generated per meter with ``explode(sequence(...))``: no join,
    and the row count is meters x slices however sparse the readings are.  The
    meters are dealt over all tasks first: their keys alone are so small that
    they would otherwise share one task, which then made every row.
    """
    return by_meter(meter_keys.select(KEY)).select(KEY, F.explode(grid_column(first, last, step)).alias(TS))


def resolve(slices: DataFrame, point_map_df: DataFrame,
            broadcast: bool | None = None) -> DataFrame:
    """Slice values onto the (meter, measure) pairs their point feeds.

    Slices are aggregated before this join, so a point's readings have already
    shrunk to one row per slice; a point feeding several meters fans out to
    each.  The point map is dimension-sized and broadcast after a size check.
    """
    pm = checked_broadcast(mapped(point_map_df).select(KEY, "operation", "point_id"),
                           decided=broadcast)
    return slices.join(pm, "point_id").select(
        KEY, F.col("slice_start").alias(TS), "operation", "value")


def wide_values(slices: DataFrame, point_map_df: DataFrame) -> DataFrame:
    """Pivot slice values onto meters: one row per meter and slice with data.

    A (meter, measure, slice) cell has at most one value, so one aggregate with a
    maximum per measure finds it; a pivot would group and shuffle the rows twice.
    """
    return resolve(slices, point_map_df).groupBy(KEY, TS).agg(
        *[F.max(F.when(F.col("operation") == m, F.col("value"))).alias(m) for m in MEASURES])


def densify(meter_keys: DataFrame, resolved: DataFrame, first: dt.datetime,
            last: dt.datetime, seeds: DataFrame | None = None,
            step: dt.timedelta = SLICE) -> DataFrame:
    """Every meter on every grid timestamp with its measures' slice values.

    Grid rows, long ``(meter, timestamp, operation, value)`` rows and optional
    seed rows (marked ``_seed``) are unioned and shuffled once by
    container_id.  A same-timestamp window (``RANGE`` frame of the current
    row's peers) lifts each measure's value onto the grid row; the value rows
    are then dropped.  The result stays partitioned by meter and sorted by
    time, so the fill and calculation windows that follow add no exchange.
    """
    grid = scaffold(meter_keys, first, last, step).withColumn("_slot", F.lit(True))
    vals = (resolved.where(F.col(TS).between(ntz(first), ntz(last)))
            .select(KEY, TS, *[F.when(F.col("operation") == m, F.col("value")).alias(m)
                               for m in MEASURES], F.lit(False).alias("_slot")))
    rows = grid.unionByName(vals, allowMissingColumns=True)
    if seeds is not None:
        rows = (rows.withColumn("_seed", F.lit(False))
                .unionByName(seeds.withColumns({"_slot": F.lit(True), "_seed": F.lit(True)}),
                             allowMissingColumns=True))
    return onto_slots(rows)


def onto_slots(rows: DataFrame) -> DataFrame:
    """Grid rows (marked ``_slot``) with the values of all rows of their meter and time."""
    peers = meter_window().rangeBetween(Window.currentRow, Window.currentRow)
    rows = rows.withColumns({m: F.max(m).over(peers) for m in MEASURES})
    return rows.where(F.col("_slot")).drop("_slot")


def forward_fill(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Each null takes the meter's latest earlier non-null value; leading nulls stay."""
    w = running()
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def with_attributes(series: DataFrame, dimension: DataFrame,
                    broadcast: bool | None = None) -> DataFrame:
    """Attach the ten descriptive attributes and order the columns.

    The attributes are dimension-sized and broadcast after a size check, so
    the meter-partitioned series is not shuffled again.
    """
    attrs = checked_broadcast(dimension.select(*ATTRIBUTES), decided=broadcast)
    rest = [c for c in series.columns if c not in (KEY, TS) and c not in MEASURES]
    return series.join(attrs, KEY).select(*ATTRIBUTES, *MEASURES, TS, *rest)
