"""Long-range meter reports against their SQL, and restored ids."""

import datetime as dt

import pytest

from gaugeline.operators import calcs as C
from gaugeline.operators import history
from gaugeline.operators.points import restore_ids
from gaugeline.plans import history as H
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [(H.meter_hourly_history, H.METER_HOURLY_HISTORY_SQL),
                                     (H.flow_total_check, H.FLOW_TOTAL_CHECK_SQL)])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), sql, root, rel=1e-7, abs_=1e-7)


def test_chunks_do_not_change_the_series(spark):
    start, hour = dt.datetime(2025, 2, 1), dt.timedelta(hours=1)
    kind = "container_id long, timestamp timestamp_ntz, operation string, value double"
    values = spark.createDataFrame([(1, start + i * hour, name, float(i * i % 23)) for i in (0, 3, 4, 29, 31, 95)
                                    for name in ("flow_today", "static_pressure")], kind)
    meters = spark.range(1, 3).withColumnRenamed("id", "container_id")
    calcs = C.meter_calcs(hour, ["prod_rate_4h_mean", "prod_rate_12h_mean"])
    last = start + 99 * hour
    whole, cut = (history.series(meters, values, start, last, hour, calcs, rows).collect() for rows in (1000, 12))
    assert len(whole) == 200 and sorted(whole) == sorted(cut)


def test_a_calculation_shorter_than_a_slice_is_rejected():
    with pytest.raises(ValueError, match="shorter than one slice"):
        C.meter_calcs(dt.timedelta(hours=1))


def test_restored_ids_are_exact_or_an_error(spark):
    ids = spark.createDataFrame([(7.0,), (float("nan"),), (None,), (2.0 ** 53,)], "point double")
    assert [r.point for r in restore_ids(ids, "point").collect()] == [7, None, None, 2 ** 53]
    for bad in (1.5, 2.0 ** 54, float("inf")):
        with pytest.raises(Exception, match="no exact id"):
            restore_ids(spark.createDataFrame([(bad,)], "point double"), "point").collect()
