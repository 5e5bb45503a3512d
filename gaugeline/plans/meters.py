"""Batch jobs over meters, wells and raw readings (``<root>/<name>.parquet``).

Each public function takes ``(spark, root)`` and returns a lazy DataFrame;
``*_SQL`` constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.operators import graph
from gaugeline.operators import points as P
from gaugeline.operators import readings as R
from gaugeline.operators import series as S
from gaugeline.operators import spans
from gaugeline.schemas import MEASURES, WELL_MEASURES
from gaugeline.plans.inputs import MeterSources
from gaugeline.sources.tables import read_table

#: Reference time of the staleness report.
STALE_AS_OF = dt.datetime(2025, 4, 2)


def dimension(spark: SparkSession, root: str) -> DataFrame:
    return P.meter_dimension(read_table(spark, root, "meters"), read_table(spark, root, "wells"))


def point_map_of(spark: SparkSession, root: str) -> DataFrame:
    return P.point_map(dimension(spark, root))


def checkpoint(spark: SparkSession, root: str) -> dt.datetime:
    """``end_date`` of the audit row: the last timestamp the previous load wrote.

    The only value that reaches the driver; everything else stays lazy.
    """
    return read_table(spark, root, "load_audit").agg(F.max("end_date")).first()[0]


# DuckDB building blocks.
_DIM_SQL = """
WITH m AS (SELECT DISTINCT * FROM meters),
dim AS (
  SELECT m.container_id, m.container_name AS meter_name, m.route, m.location, m.meter_function,
         m.lat AS meters_lat, m.long AS meters_long, w.lat AS wells_lat, w.long AS wells_long,
         w.name AS wells_name, m.differential_pressure, m.static_pressure, m.flow_rate,
         m.flow_today, m.flow_yesterday, w.casing_pressure, w.tubing_pressure
  FROM m LEFT JOIN wells w ON m.well_id = w.container_id),
pm AS (
  UNPIVOT dim ON differential_pressure, static_pressure, flow_rate, flow_today,
     flow_yesterday, casing_pressure, tubing_pressure
  INTO NAME operation VALUE point_id),
pmap AS (SELECT container_id, operation, point_id FROM pm),
usable AS (SELECT * FROM readings WHERE value IS NOT NULL AND NOT isnan(value))
"""


# --- dimension and points -------------------------------------------------------------

def meter_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Meters joined to their wells with prefixed names and seven point ids."""
    return dimension(spark, root)


METER_DIMENSION_SQL = _DIM_SQL + "SELECT * FROM dim"


def point_map(spark: SparkSession, root: str) -> DataFrame:
    """One row per meter and measure naming the point that feeds it."""
    return point_map_of(spark, root)


POINT_MAP_SQL = """
WITH m AS (SELECT DISTINCT * FROM meters),
dim AS (SELECT m.*, w.casing_pressure, w.tubing_pressure FROM m LEFT JOIN wells w ON m.well_id = w.container_id),
ops(operation) AS (VALUES ('differential_pressure'), ('static_pressure'), ('flow_rate'),
   ('flow_today'), ('flow_yesterday'), ('casing_pressure'), ('tubing_pressure'))
SELECT container_id, operation,
  CASE operation WHEN 'differential_pressure' THEN differential_pressure
    WHEN 'static_pressure' THEN static_pressure WHEN 'flow_rate' THEN flow_rate
    WHEN 'flow_today' THEN flow_today WHEN 'flow_yesterday' THEN flow_yesterday
    WHEN 'casing_pressure' THEN casing_pressure ELSE tubing_pressure END AS point_id
FROM dim CROSS JOIN ops
"""


def point_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct points read by some meter measure, with their number of uses."""
    return P.point_ids(point_map_of(spark, root))


POINT_IDS_SQL = _DIM_SQL + "SELECT point_id, count(*) AS uses FROM pmap GROUP BY point_id"


def shared_points(spark: SparkSession, root: str) -> DataFrame:
    """Points feeding more than one meter."""
    return P.shared_points(point_map_of(spark, root))


SHARED_POINTS_SQL = _DIM_SQL + """
SELECT point_id, count(DISTINCT container_id) AS meters, count(*) AS uses
FROM pmap GROUP BY point_id HAVING count(DISTINCT container_id) >= 2
"""


def orphan_meters(spark: SparkSession, root: str) -> DataFrame:
    """Meters whose well id names no existing well."""
    return P.orphan_meters(read_table(spark, root, "meters"), read_table(spark, root, "wells"))


ORPHAN_METERS_SQL = """
SELECT DISTINCT container_id, well_id FROM meters
WHERE well_id IS NOT NULL AND well_id NOT IN (SELECT container_id FROM wells)
"""


def mapped_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of mapped points, unchanged, repeats kept."""
    return P.mapped_readings(read_table(spark, root, "readings"), point_map_of(spark, root))


MAPPED_READINGS_SQL = _DIM_SQL + """
SELECT * FROM readings WHERE point_id IN (SELECT point_id FROM pmap)
"""


def unmapped_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings per point that no meter or well maps."""
    return P.unmapped_readings(read_table(spark, root, "readings"), point_map_of(spark, root))


UNMAPPED_READINGS_SQL = _DIM_SQL + """
SELECT point_id, count(*) AS readings, min(capture_date) AS first_capture,
       max(capture_date) AS last_capture
FROM readings WHERE point_id NOT IN (SELECT point_id FROM pmap) GROUP BY point_id
"""


def meter_share_groups(spark: SparkSession, root: str) -> DataFrame:
    """Meters linked through shared points or a shared well id, as groups."""
    meters = read_table(spark, root, "meters")
    pm = P.mapped(point_map_of(spark, root))
    links = (pm.select("container_id", F.concat(F.lit("p"), F.col("point_id").cast("string")).alias("node"))
             .unionByName(meters.where(F.col("well_id").isNotNull()).select(
                 "container_id", F.concat(F.lit("w"), F.col("well_id").cast("string")).alias("node"))))
    ids = P.distinct_meters(meters).select("container_id")
    return graph.connected_groups(ids, links)


# --- readings -------------------------------------------------------------------------

def reading_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The reading history without exact repeated rows."""
    return R.dedup_readings(read_table(spark, root, "readings"))


READING_DEDUP_SQL = "SELECT DISTINCT point_id, capture_date, value FROM readings"


def slice_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of usable readings per point and 15-minute slice."""
    return R.slice_average(read_table(spark, root, "readings"))


_SLICE_SQL = """
WITH usable AS (SELECT * FROM readings WHERE value IS NOT NULL AND NOT isnan(value)),
sl AS (SELECT point_id, time_bucket(INTERVAL 15 MINUTE, capture_date, TIMESTAMP '1970-01-01') AS slice_start,
              avg(value) AS value, count(*) AS readings, max(value) AS max_value
       FROM usable GROUP BY ALL)
"""

SLICE_AVERAGE_SQL = _SLICE_SQL + "SELECT point_id, slice_start, value, readings FROM sl"


def outlier_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Slice means strictly below 10,000; implausible slices dropped."""
    return R.below_cutoff(R.slice_average(read_table(spark, root, "readings")))


OUTLIER_CUTOFF_SQL = _SLICE_SQL + "SELECT point_id, slice_start, value, readings FROM sl WHERE value < 10000"


def spike_slices(spark: SparkSession, root: str) -> DataFrame:
    """Slices the cut-off removes, with their raw maximum."""
    return R.spike_slices(read_table(spark, root, "readings"))


SPIKE_SLICES_SQL = _SLICE_SQL + "SELECT * FROM sl WHERE value >= 10000"


def reading_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Points reporting different values for the same capture time."""
    return R.conflicts(read_table(spark, root, "readings"))


READING_CONFLICTS_SQL = """
SELECT point_id, capture_date,
  count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS distinct_values,
  count(*) AS row_count,
  min(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS min_value,
  max(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS max_value
FROM readings GROUP BY ALL
HAVING count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) >= 2
"""


def point_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality profile of every mapped point's readings."""
    pts = P.mapped(point_map_of(spark, root)).select("point_id").distinct()
    return R.coverage(read_table(spark, root, "readings"), pts)


POINT_COVERAGE_SQL = _DIM_SQL + """,
pts AS (SELECT DISTINCT point_id FROM pmap WHERE point_id IS NOT NULL),
ok AS (SELECT *, value IS NOT NULL AND NOT isnan(value) AS good FROM readings)
SELECT p.point_id, count(r.point_id) AS row_count,
  count(*) FILTER (WHERE r.point_id IS NOT NULL AND NOT good) AS unusable,
  count(*) FILTER (WHERE good AND value >= 10000) AS spikes,
  count(*) FILTER (WHERE good AND value < 0) AS negatives,
  min(capture_date) AS first_capture, max(capture_date) AS last_capture,
  count(DISTINCT CASE WHEN good THEN time_bucket(INTERVAL 15 MINUTE, capture_date, TIMESTAMP '1970-01-01') END) AS slices
FROM pts p LEFT JOIN ok r ON r.point_id = p.point_id GROUP BY p.point_id
"""


def stale_points(spark: SparkSession, root: str, as_of: dt.datetime = STALE_AS_OF) -> DataFrame:
    """Mapped points silent in the 24 hours before ``as_of``."""
    return R.stale_points(read_table(spark, root, "readings"), point_map_of(spark, root), as_of)


STALE_POINTS_SQL = _DIM_SQL + """,
pts AS (SELECT point_id, count(DISTINCT container_id) AS meters FROM pmap WHERE point_id IS NOT NULL GROUP BY point_id),
last AS (SELECT point_id, max(capture_date) AS last_usable FROM usable
         WHERE capture_date < TIMESTAMP '2025-04-02 00:00:00' GROUP BY point_id)
SELECT p.point_id, l.last_usable, p.meters FROM pts p LEFT JOIN last l USING (point_id)
WHERE l.last_usable IS NULL OR l.last_usable < TIMESTAMP '2025-04-01 00:00:00'
"""


def elapsed_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes between consecutive distinct usable capture times of each point."""
    return R.sampling_intervals(read_table(spark, root, "readings"))


ELAPSED_MINUTES_SQL = """
WITH t AS (SELECT DISTINCT point_id, capture_date FROM readings WHERE value IS NOT NULL AND NOT isnan(value))
SELECT point_id, capture_date,
  (epoch_us(capture_date) - epoch_us(lag(capture_date) OVER (PARTITION BY point_id ORDER BY capture_date))) / 60e6
    AS minutes_since_previous
FROM t
"""


def gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Silent periods over an hour between usable readings of mapped points."""
    pts = P.mapped(point_map_of(spark, root)).select("point_id").distinct()
    return R.gap_runs(read_table(spark, root, "readings"), pts)


GAP_RUNS_SQL = _DIM_SQL + """,
t AS (SELECT DISTINCT point_id, capture_date FROM usable WHERE point_id IN (SELECT point_id FROM pmap)),
g AS (SELECT point_id, lag(capture_date) OVER (PARTITION BY point_id ORDER BY capture_date) AS gap_start,
             capture_date AS gap_end FROM t)
SELECT point_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS minutes
FROM g WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 60
"""


def well_pressure_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily casing and tubing pressure per well from cleaned slice values."""
    wells = read_table(spark, root, "wells")
    wp = wells.unpivot(["container_id"], list(WELL_MEASURES), "operation", "point_id").where(
        F.col("point_id").isNotNull())
    slices = R.below_cutoff(R.slice_average(read_table(spark, root, "readings")))
    j = slices.join(wp, "point_id").withColumn("day", F.to_date("slice_start"))
    return j.groupBy("container_id", "day").agg(
        F.avg(F.when(F.col("operation") == "casing_pressure", F.col("value"))).alias("casing_avg"),
        F.avg(F.when(F.col("operation") == "tubing_pressure", F.col("value"))).alias("tubing_avg"),
        F.count(F.lit(1)).alias("slices"))


WELL_PRESSURE_DAILY_SQL = _SLICE_SQL + """,
wp AS (SELECT container_id, 'casing' AS op, casing_pressure AS point_id FROM wells WHERE casing_pressure IS NOT NULL
       UNION ALL SELECT container_id, 'tubing', tubing_pressure FROM wells WHERE tubing_pressure IS NOT NULL)
SELECT container_id, CAST(slice_start AS DATE) AS day,
  avg(value) FILTER (WHERE op = 'casing') AS casing_avg,
  avg(value) FILTER (WHERE op = 'tubing') AS tubing_avg, count(*) AS slices
FROM sl JOIN wp USING (point_id) WHERE value < 10000 GROUP BY ALL
"""


def approx_slice_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched daily median and 95th percentile per point."""
    return R.daily_quantiles(read_table(spark, root, "readings"))


def wide_readings(spark: SparkSession, root: str) -> DataFrame:
    """Slice values resolved to meters: one sparse row per meter and slice."""
    pm = point_map_of(spark, root)
    slices = R.below_cutoff(R.slice_average(read_table(spark, root, "readings")))
    return S.wide_values(slices, pm).select(S.KEY, S.TS, *MEASURES)


WIDE_READINGS_SQL = _DIM_SQL + """,
sl AS (SELECT point_id, time_bucket(INTERVAL 15 MINUTE, capture_date, TIMESTAMP '1970-01-01') AS ts,
              avg(value) AS value FROM usable GROUP BY ALL HAVING avg(value) < 10000),
r AS (SELECT container_id, operation, ts, value FROM sl JOIN pmap USING (point_id))
SELECT container_id, ts AS "timestamp",
  max(value) FILTER (WHERE operation = 'differential_pressure') AS differential_pressure,
  max(value) FILTER (WHERE operation = 'static_pressure') AS static_pressure,
  max(value) FILTER (WHERE operation = 'flow_rate') AS flow_rate,
  max(value) FILTER (WHERE operation = 'flow_today') AS flow_today,
  max(value) FILTER (WHERE operation = 'flow_yesterday') AS flow_yesterday,
  max(value) FILTER (WHERE operation = 'casing_pressure') AS casing_pressure,
  max(value) FILTER (WHERE operation = 'tubing_pressure') AS tubing_pressure
FROM r GROUP BY container_id, ts
"""


# --- one span of the dense series ---------------------------------------------------------

def _span(spark: SparkSession, root: str) -> spans.Span:
    return spans.Span.after_checkpoint(checkpoint(spark, root))


def time_grid(spark: SparkSession, root: str) -> DataFrame:
    """The 15-minute timestamps of the span after the checkpoint."""
    span = _span(spark, root)
    return S.time_grid(spark, span.first, span.last)


def _dense(spark: SparkSession, root: str) -> tuple[MeterSources, DataFrame]:
    src = MeterSources.from_root(spark, root)
    rows = spans.dense(src.dimension, src.point_map, src.readings, _span(spark, root),
                       broadcast=src.broadcast)
    return src, rows


def dense_series(spark: SparkSession, root: str) -> DataFrame:
    """Every meter on every slice of the span, with slice values or nulls."""
    src, rows = _dense(spark, root)
    return S.with_attributes(rows, src.dimension, src.broadcast)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """The dense series with gaps carrying the last known value."""
    src, rows = _dense(spark, root)
    return S.with_attributes(S.forward_fill(rows), src.dimension, src.broadcast)


def meter_series(spark: SparkSession, root: str) -> DataFrame:
    """Filled dense rows of the span with the six derived columns, started cold."""
    src, rows = _dense(spark, root)
    return S.with_attributes(spans.series(rows), src.dimension, src.broadcast)


def flow_counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Times in the span where a meter's flow-today counter falls back."""
    _, rows = _dense(spark, root)
    filled = S.forward_fill(rows)
    prev = F.last("flow_today", ignorenulls=True).over(
        S.meter_window().rowsBetween(Window.unboundedPreceding, -1))
    out = filled.select(S.KEY, S.TS, prev.alias("previous_value"), F.col("flow_today").alias("value"))
    return (out.where(F.col("value").isNotNull() & (F.col("value") < F.col("previous_value")))
            .withColumn("fall", F.col("previous_value") - F.col("value")))


def series_sql(start: str, read_from: str, read_to: str, grid_first: str, grid_last: str,
               seeded: bool = False) -> str:
    """DuckDB statement prefix computing one span's dense, filled series (CTE ``c3``).

    Arguments are SQL expressions over CTE ``a`` (which holds ``s``, the
    checkpoint-derived start); ``read_from``/``read_to`` are full predicates
    on ``capture_date``.  With ``seeded``, stored rows before the span take
    part in every window and are dropped afterwards.
    """
    seeds = """,
seed AS (SELECT container_id, "timestamp" AS ts, differential_pressure, static_pressure, flow_rate,
                flow_today, flow_yesterday, casing_pressure, tubing_pressure, TRUE AS is_seed
         FROM series_target, a WHERE "timestamp" < (""" + grid_first + """)),
rows_all AS (SELECT *, FALSE AS is_seed FROM dense UNION ALL SELECT * FROM seed)""" if seeded else """,
rows_all AS (SELECT *, FALSE AS is_seed FROM dense)"""
    return _DIM_SQL + f""",
a AS (SELECT {start} AS s FROM load_audit),
grid AS (SELECT unnest(generate_series({grid_first}, {grid_last}, INTERVAL 15 MINUTE)) AS ts FROM a),
sl AS (SELECT point_id, time_bucket(INTERVAL 15 MINUTE, capture_date, TIMESTAMP '1970-01-01') AS ts,
              avg(value) AS v
       FROM usable, a
       WHERE {read_from} AND {read_to} AND point_id IN (SELECT point_id FROM pmap)
       GROUP BY ALL HAVING avg(value) < 10000),
wv AS (SELECT container_id, ts,
  max(v) FILTER (WHERE operation = 'differential_pressure') AS differential_pressure,
  max(v) FILTER (WHERE operation = 'static_pressure') AS static_pressure,
  max(v) FILTER (WHERE operation = 'flow_rate') AS flow_rate,
  max(v) FILTER (WHERE operation = 'flow_today') AS flow_today,
  max(v) FILTER (WHERE operation = 'flow_yesterday') AS flow_yesterday,
  max(v) FILTER (WHERE operation = 'casing_pressure') AS casing_pressure,
  max(v) FILTER (WHERE operation = 'tubing_pressure') AS tubing_pressure
  FROM sl JOIN pmap USING (point_id) GROUP BY ALL),
dense AS (SELECT d.container_id, g.ts, wv.differential_pressure, wv.static_pressure, wv.flow_rate,
                 wv.flow_today, wv.flow_yesterday, wv.casing_pressure, wv.tubing_pressure
          FROM dim d CROSS JOIN grid g LEFT JOIN wv ON wv.container_id = d.container_id AND wv.ts = g.ts)
{seeds},
filled AS (SELECT container_id, ts, is_seed,
  last_value(differential_pressure IGNORE NULLS) OVER w AS differential_pressure,
  last_value(static_pressure IGNORE NULLS) OVER w AS static_pressure,
  last_value(flow_rate IGNORE NULLS) OVER w AS flow_rate,
  last_value(flow_today IGNORE NULLS) OVER w AS flow_today,
  last_value(flow_yesterday IGNORE NULLS) OVER w AS flow_yesterday,
  last_value(casing_pressure IGNORE NULLS) OVER w AS casing_pressure,
  last_value(tubing_pressure IGNORE NULLS) OVER w AS tubing_pressure
  FROM rows_all WINDOW w AS (PARTITION BY container_id ORDER BY ts ROWS UNBOUNDED PRECEDING)),
c1 AS (SELECT *,
  (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY container_id ORDER BY ts))) / 60e6 AS time_diff_minutes,
  flow_today - last_value(flow_today IGNORE NULLS) OVER (PARTITION BY container_id ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS d
  FROM filled),
c2 AS (SELECT * EXCLUDE (d), CASE WHEN d < 0 THEN d / time_diff_minutes ELSE d END AS prod_rate FROM c1),
c3_all AS (SELECT *,
  avg(differential_pressure) OVER (PARTITION BY container_id ORDER BY ts ROWS 1 PRECEDING) AS diff_pres_30mean,
  stddev_samp(differential_pressure) OVER (PARTITION BY container_id ORDER BY ts ROWS 1 PRECEDING) AS diff_pres_30std,
  avg(prod_rate) OVER (PARTITION BY container_id ORDER BY ts ROWS 15 PRECEDING) AS prod_rate_4h_mean,
  avg(prod_rate) OVER (PARTITION BY container_id ORDER BY ts ROWS 47 PRECEDING) AS prod_rate_12h_mean
  FROM c2),
c3 AS (SELECT * FROM c3_all WHERE NOT is_seed)
"""


_CHECKPOINT_START = "max(end_date) + INTERVAL 15 MINUTE"
_SPAN_SQL = series_sql(_CHECKPOINT_START, "capture_date >= a.s",
                       "capture_date < a.s + INTERVAL 30 DAY",
                       "a.s", "a.s + INTERVAL 30 DAY - INTERVAL 15 MINUTE")

_ATTRS_SQL = """d.container_id, d.meter_name, d.route, d.location, d.meter_function, d.meters_lat,
  d.meters_long, d.wells_lat, d.wells_long, d.wells_name"""
_MEASURES_SQL = """x.differential_pressure, x.static_pressure, x.flow_rate, x.flow_today,
  x.flow_yesterday, x.casing_pressure, x.tubing_pressure, x.ts AS "timestamp\""""

TIME_GRID_SQL = _SPAN_SQL + 'SELECT ts AS "timestamp" FROM grid'

DENSE_SERIES_SQL = _SPAN_SQL + f"""
SELECT {_ATTRS_SQL}, {_MEASURES_SQL} FROM dense x JOIN dim d USING (container_id)
"""

FORWARD_FILL_SQL = _SPAN_SQL + f"""
SELECT {_ATTRS_SQL}, {_MEASURES_SQL} FROM filled x JOIN dim d USING (container_id) WHERE NOT x.is_seed
"""

METER_SERIES_SQL = _SPAN_SQL + f"""
SELECT {_ATTRS_SQL}, {_MEASURES_SQL}, x.time_diff_minutes, x.prod_rate, x.diff_pres_30mean,
  x.diff_pres_30std, x.prod_rate_4h_mean, x.prod_rate_12h_mean
FROM c3 x JOIN dim d USING (container_id)
"""

FLOW_COUNTER_RESETS_SQL = _SPAN_SQL + """,
r AS (SELECT container_id, ts, last_value(flow_today IGNORE NULLS) OVER (PARTITION BY container_id ORDER BY ts
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_value, flow_today AS value FROM filled)
SELECT container_id, ts AS "timestamp", previous_value, value, previous_value - value AS fall
FROM r WHERE value IS NOT NULL AND value < previous_value
"""
