"""Long-range meter reports: the whole history by the hour, and checks of daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.time import ntz
from gaugeline.operators import calcs as C
from gaugeline.operators import history
from gaugeline.operators import readings as R
from gaugeline.operators import series as S
from gaugeline.operators.points import distinct_meters
from gaugeline.plans.inputs import MeterSources
from gaugeline.plans.loads import REFRESH_ORIGIN
from gaugeline.plans.meters import OUTLIER_CUTOFF_SQL, series_sql
from gaugeline.schemas import MEASURES
from gaugeline.sources.tables import read_readings, read_table

HOUR = dt.timedelta(hours=1)


def meter_hourly_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole reading history as one dense hourly series per meter."""
    src = MeterSources.from_root(spark, root)
    readings = R.usable_readings(src.readings).where(F.col("capture_date") >= ntz(REFRESH_ORIGIN))
    newest = readings.agg(F.max("capture_date").alias("at"))
    last = newest.select(F.date_trunc("hour", "at").cast("timestamp_ntz")).first()[0]
    calcs = C.meter_calcs(HOUR, ["prod_rate_4h_mean", "prod_rate_12h_mean"])
    slices = R.below_cutoff(R.slice_average(readings, HOUR))
    values = S.resolve(slices, src.point_map, src.broadcast)
    rows = history.series(src.dimension, values, REFRESH_ORIGIN, last or REFRESH_ORIGIN - HOUR, HOUR, calcs)
    return rows.select(S.KEY, S.TS, *MEASURES, *[c.target for c in calcs])


METER_HOURLY_HISTORY_SQL = (
    series_sql("TIMESTAMP '2025-02-01 00:00:00'", "capture_date >= a.s", "true", "a.s",
               "(SELECT date_trunc('hour', max(capture_date)) FROM usable)")
    .replace("INTERVAL 15 MINUTE", "INTERVAL 1 HOUR")
    .replace("ROWS 15 PRECEDING", "ROWS 3 PRECEDING").replace("ROWS 47 PRECEDING", "ROWS 11 PRECEDING")
    + """
SELECT container_id, ts AS "timestamp", differential_pressure, static_pressure, flow_rate, flow_today,
       flow_yesterday, casing_pressure, tubing_pressure, time_diff_minutes, prod_rate, prod_rate_4h_mean,
       prod_rate_12h_mean
FROM c3
""")


def flow_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's measured flow total of a day against the one it reports the day after."""
    slices = R.below_cutoff(R.slice_average(read_readings(spark, root)))
    days = slices.groupBy("point_id", F.to_date("slice_start").alias("day")).agg(
        F.max("value").alias("top"), F.max(F.struct("slice_start", "value"))["value"].alias("last"))
    meters = distinct_meters(read_table(spark, root, "meters"))
    measured = (meters.select(S.KEY, F.col("flow_today").alias("point_id")).join(days, "point_id")
                .select(S.KEY, "day", F.col("top").alias("measured_total")))
    reported = (meters.select(S.KEY, F.col("flow_yesterday").alias("point_id")).join(days, "point_id")
                .select(S.KEY, F.date_sub("day", 1).alias("day"), F.col("last").alias("reported_total")))
    return measured.join(reported, [S.KEY, "day"], "full").withColumn(
        "difference", F.col("measured_total") - F.col("reported_total"))


FLOW_TOTAL_CHECK_SQL = f"""
WITH s AS ({OUTLIER_CUTOFF_SQL}),
m AS (SELECT DISTINCT container_id, flow_today, flow_yesterday FROM meters),
a AS (SELECT container_id, slice_start::DATE AS day, max(value) AS measured_total
      FROM m JOIN s ON point_id = flow_today GROUP BY ALL),
b AS (SELECT container_id, slice_start::DATE - 1 AS day, arg_max(value, slice_start) AS reported_total
      FROM m JOIN s ON point_id = flow_yesterday GROUP BY ALL)
SELECT container_id, day, measured_total, reported_total, measured_total - reported_total AS difference
FROM a FULL JOIN b USING (container_id, day)
"""
