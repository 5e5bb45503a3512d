"""Jobs over the stored wide series (``series_target``) and its audit row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.operators import calcs as C
from gaugeline.operators.series import KEY, TS
from gaugeline.schemas import SERIES_TARGET
from gaugeline.session import new_workspace
from gaugeline.sources.tables import read_table, table_path
from gaugeline.sources.target import AuditTable, add_columns, schema_report, table_over

#: Origin of the hours axis of the pressure trend.
TREND_ORIGIN = dt.datetime(2025, 1, 1)


def _target(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_target")


def _calc_job(spark: SparkSession, root: str, calcs: list[C.Calc]) -> DataFrame:
    out = C.apply_calcs(_target(spark, root), calcs)
    return out.select(KEY, TS, *[c.target for c in calcs])


_WIN = "(PARTITION BY container_id ORDER BY \"timestamp\" {})"


def _w(frame: str = "") -> str:
    return _WIN.format(frame)


# --- latest rows ------------------------------------------------------------------------

def latest_row(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's most recent stored row (a top-1 per meter)."""
    w = Window.partitionBy(KEY).orderBy(F.col(TS).desc())
    return (_target(spark, root).withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


LATEST_ROW_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY container_id
  ORDER BY "timestamp" DESC) AS rn FROM series_target) WHERE rn = 1
"""


def latest_before(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's last stored row before the next load's start."""
    from gaugeline.functions.time import SLICE, ntz
    from gaugeline.plans.meters import checkpoint
    start = checkpoint(spark, root) + SLICE
    w = Window.partitionBy(KEY).orderBy(F.col(TS).desc())
    return (_target(spark, root).where(F.col(TS) < ntz(start))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


LATEST_BEFORE_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY container_id
  ORDER BY "timestamp" DESC) AS rn FROM series_target
  WHERE "timestamp" < (SELECT max(end_date) + INTERVAL 15 MINUTE FROM load_audit)) WHERE rn = 1
"""


# --- declared calculations over the stored rows ---------------------------------------------

def value_diff(spark: SparkSession, root: str) -> DataFrame:
    """Static pressure minus its previous known value, per meter."""
    return _calc_job(spark, root, [C.Diff("sp_diff", "static_pressure")])


VALUE_DIFF_SQL = f"""
SELECT container_id, "timestamp",
  static_pressure - last_value(static_pressure IGNORE NULLS) OVER
    {_w("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")} AS sp_diff
FROM series_target
"""


def diff_rate(spark: SparkSession, root: str) -> DataFrame:
    """Flow-rate change with only falls divided by elapsed minutes."""
    return _calc_job(spark, root, [C.Elapsed("minutes"),
                                   C.Diff("fr_rate", "flow_rate", rate_over="minutes")])


DIFF_RATE_SQL = f"""
WITH x AS (SELECT container_id, "timestamp",
  (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER {_w()})) / 60e6 AS minutes,
  flow_rate - last_value(flow_rate IGNORE NULLS) OVER
    {_w("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")} AS d
  FROM series_target)
SELECT container_id, "timestamp", minutes, CASE WHEN d < 0 THEN d / minutes ELSE d END AS fr_rate FROM x
"""


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Static pressure means over the last 2 and 16 rows."""
    return _calc_job(spark, root, [C.Rolling("sp_30m_mean", "static_pressure", 2),
                                   C.Rolling("sp_4h_mean", "static_pressure", 16)])


ROLLING_MEAN_SQL = f"""
SELECT container_id, "timestamp",
  avg(static_pressure) OVER {_w("ROWS 1 PRECEDING")} AS sp_30m_mean,
  avg(static_pressure) OVER {_w("ROWS 15 PRECEDING")} AS sp_4h_mean
FROM series_target
"""


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    """Static pressure sample deviations over the last 2 and 16 rows."""
    return _calc_job(spark, root, [C.Rolling("sp_30m_std", "static_pressure", 2, "std"),
                                   C.Rolling("sp_4h_std", "static_pressure", 16, "std")])


ROLLING_STD_SQL = f"""
SELECT container_id, "timestamp",
  stddev_samp(static_pressure) OVER {_w("ROWS 1 PRECEDING")} AS sp_30m_std,
  stddev_samp(static_pressure) OVER {_w("ROWS 15 PRECEDING")} AS sp_4h_std
FROM series_target
"""


def rolling_min_periods(spark: SparkSession, root: str) -> DataFrame:
    """A 16-row flow-rate mean reported only with 12 or more values."""
    return _calc_job(spark, root, [
        C.Rolling("fr_4h_mean", "flow_rate", 16, "mean", min_periods=12),
        C.Rolling("fr_4h_count", "flow_rate", 16, "count", min_periods=0)])


ROLLING_MIN_PERIODS_SQL = f"""
SELECT container_id, "timestamp",
  CASE WHEN count(flow_rate) OVER {_w("ROWS 15 PRECEDING")} >= 12
       THEN avg(flow_rate) OVER {_w("ROWS 15 PRECEDING")} END AS fr_4h_mean,
  count(flow_rate) OVER {_w("ROWS 15 PRECEDING")} AS fr_4h_count
FROM series_target
"""


def rolling_reducers(spark: SparkSession, root: str) -> DataFrame:
    """Sum, min, max, count, variance and median over a 16-row frame."""
    return _calc_job(spark, root, [
        C.Rolling(f"sp_{r}", "static_pressure", 16, r, min_periods=0 if r == "count" else 1)
        for r in ("sum", "min", "max", "count", "var", "median")])


ROLLING_REDUCERS_SQL = f"""
SELECT container_id, "timestamp",
  sum(static_pressure) OVER {_w("ROWS 15 PRECEDING")} AS sp_sum,
  min(static_pressure) OVER {_w("ROWS 15 PRECEDING")} AS sp_min,
  max(static_pressure) OVER {_w("ROWS 15 PRECEDING")} AS sp_max,
  count(static_pressure) OVER {_w("ROWS 15 PRECEDING")} AS sp_count,
  var_samp(static_pressure) OVER {_w("ROWS 15 PRECEDING")} AS sp_var,
  median(static_pressure) OVER {_w("ROWS 15 PRECEDING")} AS sp_median
FROM series_target
"""

#: An example calculation list where later entries read earlier outputs.
CUSTOM_CALCS: list[C.Calc] = [
    C.Diff("fr_diff", "flow_rate"),
    C.Rolling("fr_diff_1h_mean", "fr_diff", 4, "mean"),
    C.Rolling("cp_2h_max", "casing_pressure", 8, "max"),
    C.Rolling("tp_1h_std", "tubing_pressure", 4, "std"),
]


def custom_calcs(spark: SparkSession, root: str, calcs: list[C.Calc] | None = None) -> DataFrame:
    """Apply an ordered list of declared calculations to the stored series."""
    return _calc_job(spark, root, calcs or CUSTOM_CALCS)


CUSTOM_CALCS_SQL = f"""
WITH x AS (SELECT *, flow_rate - last_value(flow_rate IGNORE NULLS) OVER
    {_w("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")} AS fr_diff FROM series_target)
SELECT container_id, "timestamp", fr_diff,
  avg(fr_diff) OVER {_w("ROWS 3 PRECEDING")} AS fr_diff_1h_mean,
  max(casing_pressure) OVER {_w("ROWS 7 PRECEDING")} AS cp_2h_max,
  stddev_samp(tubing_pressure) OVER {_w("ROWS 3 PRECEDING")} AS tp_1h_std
FROM x
"""


# --- summaries ------------------------------------------------------------------------------

def meter_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily pressure and flow summary per meter."""
    return _target(spark, root).groupBy(KEY, F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("differential_pressure").alias("dp_avg"),
        F.min("differential_pressure").alias("dp_min"),
        F.max("differential_pressure").alias("dp_max"),
        F.avg("static_pressure").alias("sp_avg"),
        F.max("flow_today").alias("flow_today_max"))


METER_DAILY_SUMMARY_SQL = """
SELECT container_id, CAST("timestamp" AS DATE) AS day, count(*) AS row_count,
  avg(differential_pressure) AS dp_avg, min(differential_pressure) AS dp_min,
  max(differential_pressure) AS dp_max, avg(static_pressure) AS sp_avg,
  max(flow_today) AS flow_today_max
FROM series_target GROUP BY ALL
"""


def route_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """Daily flow volume per route: sum of each meter's highest flow-today."""
    per_meter = (_target(spark, root)
                 .groupBy(KEY, "route", F.to_date(TS).alias("day"))
                 .agg(F.max("flow_today").alias("_vol"))
                 .where(F.col("_vol").isNotNull()))
    return per_meter.groupBy("route", "day").agg(
        F.count(F.lit(1)).alias("meters"), F.sum("_vol").alias("volume"))


ROUTE_DAILY_FLOW_SQL = """
WITH v AS (SELECT container_id, route, CAST("timestamp" AS DATE) AS day, max(flow_today) AS vol
           FROM series_target GROUP BY ALL HAVING max(flow_today) IS NOT NULL)
SELECT route, day, count(*) AS meters, sum(vol) AS volume FROM v GROUP BY ALL
"""


def flow_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of differential pressure per meter, per hour."""
    from gaugeline.functions.time import ntz
    x = F.timestamp_diff("MICROSECOND", ntz(TREND_ORIGIN), F.col(TS)) / F.lit(3.6e9)
    pts = (_target(spark, root).where(F.col("differential_pressure").isNotNull())
           .select(KEY, x.alias("x"), F.col("differential_pressure").alias("y")))
    return pts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope_per_hour"),
        F.regr_intercept("y", "x").alias("intercept"))


FLOW_TREND_SQL = """
WITH p AS (SELECT container_id, (epoch_us("timestamp") - epoch_us(TIMESTAMP '2025-01-01')) / 3.6e9 AS x,
                  differential_pressure AS y
           FROM series_target WHERE differential_pressure IS NOT NULL)
SELECT container_id, count(*) AS n,
  CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope_per_hour,
  CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM p GROUP BY container_id
"""


# --- audit and schema -------------------------------------------------------------------------

def audit_refresh(spark: SparkSession, root: str, audit_path: str | None = None) -> DataFrame:
    """Recompute the audit row from the target and replace the audit table."""
    audit = AuditTable(spark, audit_path or f"{new_workspace(spark, 'audit')}/load_audit")
    audit.write_coverage(_target(spark, root))
    return audit.read()


AUDIT_REFRESH_SQL = """
SELECT min("timestamp") AS start_date, max("timestamp") AS end_date FROM series_target
"""


def target_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored columns and types against the schema a load writes.

    A target that does not exist yet is created empty.  This report shows every
    difference; a load itself stops with an error on missing or mismatched columns
    (:func:`gaugeline.sources.target.check_schema`).
    """
    table = table_over(spark, table_path(root, "series_target"), SERIES_TARGET)
    return schema_report(spark, spark.table(table).schema, SERIES_TARGET)


def target_schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Add ``prod_rate_24h_mean`` to the stored target without rewriting rows.

    The column is added to a table definition over the stored files.
    """
    table = table_over(spark, table_path(root, "series_target"))
    add_columns(spark, table, {"prod_rate_24h_mean": "decimal(38,2)"})
    return spark.table(table)
