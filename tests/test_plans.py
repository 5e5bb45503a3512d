"""Physical plans have the shape the jobs are designed for."""

import datetime as dt
import re

from pyspark.sql import functions as F

from gaugeline.operators import readings, series
from gaugeline.plans import clicks, meters


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_meter_series_plan(spark, sf001):
    plan = _plan(meters.meter_series(spark, sf001))
    # Native expressions only: no Python evaluation anywhere in the transform.
    assert "Python" not in plan
    # Every window is partitioned by meter.
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(w.startswith("container_id") for w in windows)
    # Densify, fill and all calculations share one sort over one shuffle on
    # container_id, taken directly on the union of grid, slice and seed rows.
    # (Other container_id exchanges only deduplicate the small meter table.)
    lines = plan.splitlines()
    window_rows = [i for i, l in enumerate(lines) if l.lstrip(" :+-").startswith("Window [")]
    below = lines[max(window_rows) + 1:max(window_rows) + 4]
    assert "Sort [container_id" in below[0]
    assert re.search(r"Exchange hashpartitioning\(container_id#\d+L, \d+\)", below[1])
    assert "Union" in below[2]
    assert len(window_rows) >= 4
    # The span's time range reaches the readings scan.
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(capture_date", plan)


def test_top_urls_limits_before_the_shuffle(spark, sf001):
    plan = _plan(clicks.top_urls_by_country(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rollup_prunes_columns(spark, sf001):
    plan = _plan(clicks.click_rollup(spark, sf001))
    scan = [l for l in plan.splitlines() if "click_store.parquet" in l][0]
    assert "user_agent_data" not in scan.split("ReadSchema:")[1]


def test_latest_click_shuffles_the_topic_once(spark, sf001):
    assert len(re.findall(r"Exchange ", _plan(clicks.click_latest(spark, sf001)))) == 1


def test_the_grid_of_many_meters_is_spread_over_tasks_without_any_reading(spark):
    meters = spark.createDataFrame([(i,) for i in range(100)], "container_id bigint").distinct()
    none = spark.createDataFrame([], "container_id bigint, timestamp timestamp_ntz, operation string, value double")
    day = dt.datetime(2006, 1, 1)
    rows = series.densify(meters, none, day, day + dt.timedelta(hours=1))
    tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(t.n for t in tasks) == 500
    assert len(tasks) > 4


def test_sketches_of_unique_users_grow_with_their_users(spark, sf001):
    plan = _plan(clicks.approx_unique_users(spark, sf001))
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan  # the latter takes 13 KB a group


def test_wide_values_shuffles_the_resolved_slices_once(spark):
    slices = spark.createDataFrame([], "point_id bigint, slice_start timestamp_ntz, value double")
    points = spark.createDataFrame([(1, "flow_rate", 2)], "container_id bigint, operation string, point_id bigint")
    assert _plan(series.wide_values(slices, points)).count("Exchange hashpartitioning") == 1


def test_coverage_spreads_a_busy_point_by_time(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2025, 2, 1), 1.0)], "point_id bigint, capture_date timestamp_ntz, value double")
    points = spark.createDataFrame([(1,)], "point_id bigint").hint("merge")
    assert re.search(r"Exchange hashpartitioning\(point_id#\d+L, [^,]*[a-z]", _plan(readings.coverage(rows, points)))
