"""Meter and reading jobs agree with their DuckDB statements."""

import pytest

from gaugeline.plans import meters as M
from tests.oracle import assert_same_rows

CASES = [
    (M.meter_dimension, M.METER_DIMENSION_SQL),
    (M.point_map, M.POINT_MAP_SQL),
    (M.point_ids, M.POINT_IDS_SQL),
    (M.shared_points, M.SHARED_POINTS_SQL),
    (M.orphan_meters, M.ORPHAN_METERS_SQL),
    (M.mapped_readings, M.MAPPED_READINGS_SQL),
    (M.unmapped_readings, M.UNMAPPED_READINGS_SQL),
    (M.slice_average, M.SLICE_AVERAGE_SQL),
    (M.outlier_cutoff, M.OUTLIER_CUTOFF_SQL),
    (M.spike_slices, M.SPIKE_SLICES_SQL),
    (M.reading_conflicts, M.READING_CONFLICTS_SQL),
    (M.point_coverage, M.POINT_COVERAGE_SQL),
    (M.stale_points, M.STALE_POINTS_SQL),
    (M.elapsed_minutes, M.ELAPSED_MINUTES_SQL),
    (M.gap_runs, M.GAP_RUNS_SQL),
    (M.well_pressure_daily, M.WELL_PRESSURE_DAILY_SQL),
    (M.wide_readings, M.WIDE_READINGS_SQL),
    (M.time_grid, M.TIME_GRID_SQL),
    (M.dense_series, M.DENSE_SERIES_SQL),
    (M.forward_fill, M.FORWARD_FILL_SQL),
    (M.meter_series, M.METER_SERIES_SQL),
    (M.flow_counter_resets, M.FLOW_COUNTER_RESETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), sql, root, rel=1e-7, abs_=1e-7)
