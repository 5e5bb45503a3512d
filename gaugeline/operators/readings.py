"""Operators over raw sensor readings: slices, cut-off, quality profiles.

One pressure point may hold a large share of all rows.  Every aggregate here
groups by point *and* time (slice, day or capture time) or combines map-side,
and ordered scans per point run in day-sized chunks (:func:`previous_time`),
so a hot point never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.time import SLICE, minutes_between, slice_start, usable

#: Slice means at or above this are sensor spikes, not measurements.
SPIKE_LIMIT = 10_000.0


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings whose value is neither null nor NaN."""
    return readings.where(usable("value"))


def slice_stats(readings: DataFrame, length: dt.timedelta = SLICE) -> DataFrame:
    """Mean, count and max of usable values per point and slice.

    ``slice_start`` marks the slice; every usable row counts, repeats included.
    """
    return (usable_readings(readings)
            .groupBy("point_id", slice_start("capture_date", length).alias("slice_start"))
            .agg(F.avg("value").alias("value"),
                 F.count(F.lit(1)).alias("readings"),
                 F.max("value").alias("max_value")))


def slice_average(readings: DataFrame, length: dt.timedelta = SLICE) -> DataFrame:
    """One mean value per point and slice, with the number of readings."""
    return slice_stats(readings, length).drop("max_value")


def below_cutoff(slices: DataFrame, limit: float = SPIKE_LIMIT) -> DataFrame:
    """Slices whose mean is strictly below ``limit``; negatives stay.

    The cut-off runs after averaging on purpose: a spike removes its whole
    slice only when it lifts the mean to the limit.
    """
    return slices.where(F.col("value") < limit)


def spike_slices(readings: DataFrame, limit: float = SPIKE_LIMIT) -> DataFrame:
    """Slices the cut-off removes, with their largest raw value."""
    return slice_stats(readings).where(F.col("value") >= limit)


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Exact repeated rows removed; NaN equals NaN, null equals null."""
    return readings.distinct()


def conflicts(readings: DataFrame) -> DataFrame:
    """(point, capture time) pairs with two or more distinct usable values."""
    good = F.when(usable("value"), F.col("value"))
    return (readings.groupBy("point_id", "capture_date").agg(
        F.count_distinct(good).alias("distinct_values"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(good).alias("min_value"),
        F.max(good).alias("max_value"))
        .where(F.col("distinct_values") >= 2))


def coverage(readings: DataFrame, points: DataFrame,
             limit: float = SPIKE_LIMIT) -> DataFrame:
    """Data-quality profile per point of ``points``, including silent points.

    Readings are first counted per slice, so that a busy point is shared by many tasks.
    """
    ok = usable("value")
    slices = readings.groupBy("point_id", slice_start("capture_date").alias("_slice")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~ok).alias("unusable"),
        F.count_if(ok & (F.col("value") >= limit)).alias("spikes"),
        F.count_if(ok & (F.col("value") < 0)).alias("negatives"),
        F.min("capture_date").alias("first_capture"),
        F.max("capture_date").alias("last_capture"))
    stats = slices.groupBy("point_id").agg(
        *[F.sum(c).alias(c) for c in ("row_count", "unusable", "spikes", "negatives")],
        F.min("first_capture").alias("first_capture"),
        F.max("last_capture").alias("last_capture"),
        F.count_if(F.col("row_count") > F.col("unusable")).alias("slices"))
    zero = F.lit(0).cast("long")
    return points.join(stats, "point_id", "left").select(
        "point_id",
        *[F.coalesce(c, zero).alias(c) for c in ("row_count", "unusable", "spikes", "negatives")],
        "first_capture", "last_capture", F.coalesce("slices", zero).alias("slices"))


def previous_time(times: DataFrame, key: str, ts: str, chunk: str = "day") -> DataFrame:
    """Add ``prev``: the key's previous ``ts`` (rows distinct per key and ts).

    Rows are ordered within (key, ``chunk`` of time) windows; the first row of
    a chunk takes the last time of the key's previous non-empty chunk, found
    in a small per-chunk summary.  A point with a tenth of all readings is
    thus spread over as many tasks as it has days.
    """
    t = times.withColumn("_chunk", F.date_trunc(chunk, ts))
    t = t.withColumn("_prev", F.lag(ts).over(Window.partitionBy(key, "_chunk").orderBy(ts)))
    last = (t.groupBy(key, "_chunk").agg(F.max(ts).alias("_last"))
            .withColumn("_prev_last", F.lag("_last").over(
                Window.partitionBy(key).orderBy("_chunk")))
            .drop("_last"))
    return (t.join(last, [key, "_chunk"])
            .withColumn("prev", F.coalesce("_prev", "_prev_last"))
            .drop("_chunk", "_prev", "_prev_last"))


def sampling_intervals(readings: DataFrame) -> DataFrame:
    """Minutes between consecutive distinct usable capture times per point."""
    times = usable_readings(readings).select("point_id", "capture_date").distinct()
    return (previous_time(times, "point_id", "capture_date")
            .select("point_id", "capture_date",
                    minutes_between(F.col("prev"), F.col("capture_date"))
                    .alias("minutes_since_previous")))


def gap_runs(readings: DataFrame, points: DataFrame, minutes: float = 60.0) -> DataFrame:
    """Silent periods longer than ``minutes`` between usable readings of ``points``."""
    times = (usable_readings(readings).join(points, "point_id", "left_semi")
             .select("point_id", "capture_date").distinct())
    gaps = previous_time(times, "point_id", "capture_date").select(
        "point_id", F.col("prev").alias("gap_start"), F.col("capture_date").alias("gap_end"),
        minutes_between(F.col("prev"), F.col("capture_date")).alias("minutes"))
    return gaps.where(F.col("minutes") > minutes)


def stale_points(readings: DataFrame, point_map_df: DataFrame, as_of: dt.datetime,
                 quiet: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Mapped points with no usable reading in ``[as_of - quiet, as_of)``."""
    from gaugeline.functions.time import ntz
    pm = point_map_df.where(F.col("point_id").isNotNull())
    points = pm.groupBy("point_id").agg(F.count_distinct("container_id").alias("meters"))
    last = (usable_readings(readings).where(F.col("capture_date") < ntz(as_of))
            .groupBy("point_id").agg(F.max("capture_date").alias("last_usable")))
    joined = points.join(last, "point_id", "left")
    fresh = F.col("last_usable") >= ntz(as_of - quiet)
    return (joined.where(F.col("last_usable").isNull() | ~fresh)
            .select("point_id", "last_usable", "meters"))


def daily_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per point and day: n and sketched median and 95th percentile.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per group
    (rank error at most n / ``accuracy``) and returns actual values.
    """
    return (usable_readings(readings)
            .groupBy("point_id", F.to_date("capture_date").alias("day")).agg(
                F.count(F.lit(1)).alias("n"),
                F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"))
            .select("point_id", "day", "n", F.col("_q")[0].alias("approx_median"),
                    F.col("_q")[1].alias("approx_p95")))
