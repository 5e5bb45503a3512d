"""Meter dimension and point indirection.

In the meter table a measure column such as ``flow_today = 102`` does not hold
a value: it names sensor point 102, whose readings become the meter's daily
flow.  Five measures come from the meter itself and two from its well, so
meters sharing a well share its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.schemas import MEASURES, METER_MEASURES, WELL_MEASURES


def distinct_meters(meters: DataFrame) -> DataFrame:
    """One row per meter; rows with the same container_id are identical copies."""
    return meters.dropDuplicates(["container_id"])


def meter_dimension(meters: DataFrame, wells: DataFrame) -> DataFrame:
    """Meters left-joined to their wells, with prefixed names and 7 point ids."""
    m, w = distinct_meters(meters).alias("m"), wells.alias("w")
    return m.join(w, F.col("m.well_id") == F.col("w.container_id"), "left").select(
        F.col("m.container_id").alias("container_id"),
        F.col("m.container_name").alias("meter_name"),
        F.col("m.route").alias("route"),
        F.col("m.location").alias("location"),
        F.col("m.meter_function").alias("meter_function"),
        F.col("m.lat").alias("meters_lat"),
        F.col("m.long").alias("meters_long"),
        F.col("w.lat").alias("wells_lat"),
        F.col("w.long").alias("wells_long"),
        F.col("w.name").alias("wells_name"),
        *[F.col(f"m.{c}").alias(c) for c in METER_MEASURES],
        *[F.col(f"w.{c}").alias(c) for c in WELL_MEASURES])


def restore_ids(table: DataFrame, *columns: str) -> DataFrame:
    """Turn ids that arrive as floating-point numbers back into integers; NaN is null.

    Raises an error for a number that is not whole, or too large for a double to hold
    exactly (beyond 2^53).
    """
    def restored(name: str):
        value = F.col(name)
        exact = (value == F.floor(value)) & (F.abs(value) <= 2.0 ** 53)
        message = F.concat(F.lit(f"{name} holds no exact id: "), value.cast("string"))
        return (F.when(value.isNull() | F.isnan(value), F.lit(None).cast("long"))
                .when(exact, value.cast("long")).otherwise(F.raise_error(message).cast("long")))
    return table.withColumns({name: restored(name) for name in columns})


def point_map(dimension: DataFrame) -> DataFrame:
    """One row per meter and measure: (container_id, operation, point_id).

    ``unpivot`` keeps null ids, so every meter has all seven rows.
    """
    return dimension.unpivot(["container_id"], list(MEASURES), "operation", "point_id")


def mapped(point_map_df: DataFrame) -> DataFrame:
    """Only the (meter, measure) pairs that read a point."""
    return point_map_df.where(F.col("point_id").isNotNull())


def point_ids(point_map_df: DataFrame) -> DataFrame:
    """Distinct mapped points with the number of (meter, measure) pairs using them."""
    return mapped(point_map_df).groupBy("point_id").agg(F.count(F.lit(1)).alias("uses"))


def shared_points(point_map_df: DataFrame) -> DataFrame:
    """Points read by at least two distinct meters."""
    return (mapped(point_map_df).groupBy("point_id").agg(
        F.count_distinct("container_id").alias("meters"),
        F.count(F.lit(1)).alias("uses"))
        .where(F.col("meters") >= 2))


def orphan_meters(meters: DataFrame, wells: DataFrame) -> DataFrame:
    """Meters whose non-null well_id names no well."""
    m = distinct_meters(meters).where(F.col("well_id").isNotNull())
    ids = wells.select(F.col("container_id").alias("well_id"))
    return m.join(ids, "well_id", "left_anti").select("container_id", "well_id")


def mapped_readings(readings: DataFrame, point_map_df: DataFrame) -> DataFrame:
    """Readings of mapped points, unchanged and with their multiplicity.

    A semi-join, so a point feeding several meters still yields each reading
    once; the id list is small and AQE broadcasts it.
    """
    ids = mapped(point_map_df).select("point_id")
    return readings.join(ids, "point_id", "left_semi")


def unmapped_readings(readings: DataFrame, point_map_df: DataFrame) -> DataFrame:
    """Per point that no meter maps: rows and first/last capture."""
    ids = mapped(point_map_df).select("point_id")
    return (readings.join(ids, "point_id", "left_anti").groupBy("point_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("capture_date").alias("first_capture"),
        F.max("capture_date").alias("last_capture")))
