"""Jobs over the stored series agree with their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from gaugeline.plans import target as T
from tests.oracle import assert_same_rows

CASES = [
    (T.latest_row, T.LATEST_ROW_SQL),
    (T.latest_before, T.LATEST_BEFORE_SQL),
    (T.value_diff, T.VALUE_DIFF_SQL),
    (T.diff_rate, T.DIFF_RATE_SQL),
    (T.rolling_mean, T.ROLLING_MEAN_SQL),
    (T.rolling_std, T.ROLLING_STD_SQL),
    (T.rolling_min_periods, T.ROLLING_MIN_PERIODS_SQL),
    (T.rolling_reducers, T.ROLLING_REDUCERS_SQL),
    (T.custom_calcs, T.CUSTOM_CALCS_SQL),
    (T.meter_daily_summary, T.METER_DAILY_SUMMARY_SQL),
    (T.route_daily_flow, T.ROUTE_DAILY_FLOW_SQL),
    (T.flow_trend, T.FLOW_TREND_SQL),
    (T.audit_refresh, T.AUDIT_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(spark, root), sql, root, rel=1e-7, abs_=1e-7)


def test_schema_check_reports_every_column(spark, sf001):
    rows = {r["column"]: r for r in T.target_schema_check(spark, sf001).collect()}
    assert len(rows) == 24
    assert all(r["status"] == "ok" for r in rows.values())
    assert rows["timestamp"]["actual_type"] == "timestamp_ntz"


def test_schema_check_shows_differences_and_creates_a_missing_target(spark, sf001, tmp_path):
    stored = T._target(spark, sf001).withColumnRenamed("route", "way").withColumn("flow_rate", F.lit(1))
    stored.limit(5).write.parquet(f"{tmp_path}/a/series_target.parquet")
    status = {r["column"]: r["status"] for r in T.target_schema_check(spark, f"{tmp_path}/a").collect()}
    assert {c: s for c, s in status.items() if s != "ok"} == {
        "route": "missing", "way": "extra", "flow_rate": "mismatch"}
    assert {r["status"] for r in T.target_schema_check(spark, f"{tmp_path}/b").collect()} == {"ok"}


def test_schema_evolution_adds_null_column(spark, sf001):
    out = T.target_schema_evolution(spark, sf001)
    # The stored files themselves are read; nothing is copied.
    assert [f.split("/")[-1] for f in out.inputFiles()] == ["series_target.parquet"]
    old = T._target(spark, sf001)
    assert out.columns[:-1] == old.columns and out.drop("prod_rate_24h_mean").exceptAll(old).isEmpty()
    assert out.columns[-1] == "prod_rate_24h_mean"
    assert dict(out.dtypes)["prod_rate_24h_mean"] == "decimal(38,2)"
    assert out.where(F.col("prod_rate_24h_mean").isNotNull()).count() == 0
    assert out.count() == T._target(spark, sf001).count()


def test_pandas_reducer_matches_pandas_rolling(spark):
    # Made-up series for the test, with nulls, for a reducer Spark lacks natively.
    import pandas as pd
    from gaugeline.operators import calcs as C
    vals = [1.0, None, 4.0, 2.0, 8.0, None, None, 3.0, 5.0, 13.0]
    pdf = pd.DataFrame({"container_id": [1] * 10, "timestamp": pd.date_range("2025-03-01", periods=10, freq="15min"),
                        "x": vals})
    df = spark.createDataFrame(pdf, "container_id long, timestamp timestamp_ntz, x double")
    got = [r["x_skew"] for r in C.apply_calcs(df, [C.Rolling("x_skew", "x", 4, "skew")])
           .orderBy("timestamp").collect()]
    want = pdf["x"].rolling(4, min_periods=1).apply(lambda s: s.skew()).tolist()
    for g, w in zip(got, want):
        assert (g is None and pd.isna(w)) or abs(g - w) < 1e-9, (got, want)


def test_diff_over_two_periods_matches_pandas(spark):
    # Made-up series for the test: differences over the non-null values only.
    import pandas as pd
    from gaugeline.operators import calcs as C
    vals = [5.0, None, 7.0, 10.0, None, 4.0, 9.0]
    pdf = pd.DataFrame({"container_id": [1] * 7, "timestamp": pd.date_range("2025-03-01", periods=7, freq="15min"),
                        "x": vals})
    df = spark.createDataFrame(pdf, "container_id long, timestamp timestamp_ntz, x double")
    got = [r["d"] for r in C.apply_calcs(df, [C.Diff("d", "x", periods=2)]).orderBy("timestamp").collect()]
    nonnull = pdf["x"].dropna()
    want = pd.Series(index=pdf.index, dtype=float)
    want[nonnull.index] = nonnull.diff(2)
    assert [None if pd.isna(w) else w for w in want] == got
