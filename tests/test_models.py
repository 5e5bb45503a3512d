"""Model jobs recover structure planted in made-up data and run on real tables."""

import datetime as dt

from pyspark.sql import functions as F

from gaugeline.operators import models
from gaugeline.plans import models as PM


def test_anomalies_flag_planted_outliers(spark):
    # Made-up slices for the test: two points with steady noise, a planted high
    # value, a planted drop and a spike over the fixed cut-off.
    t0 = dt.datetime(2025, 3, 1)
    rows = []
    for p in (1, 2):
        for i in range(200):
            rows.append((p, t0 + dt.timedelta(minutes=15 * i), 100.0 + (i % 7) - 3))
    rows += [(1, t0 + dt.timedelta(days=5), 400.0), (2, t0 + dt.timedelta(days=5), 5.0),
             (2, t0 + dt.timedelta(days=6), 65535.0)]
    df = spark.createDataFrame(rows, "point_id long, slice_start timestamp_ntz, value double")
    got = {(r["point_id"], r["value"]): r["reason"] for r in models.flag_anomalies(df).collect()}
    assert got == {(1, 400.0): "high", (2, 5.0): "low", (2, 65535.0): "spike"}


def test_trend_forecast_extrapolates_a_line(spark):
    # Made-up daily production rising by 2 per day; the held-out next day is 2 * 20 + 10.
    t0 = dt.datetime(2025, 3, 1)
    rows = [(7, t0 + dt.timedelta(days=d, hours=h), 2.0 * d + 10) for d in range(20) for h in (0, 12)]
    rows += [(8, t0, 5.0)]
    df = spark.createDataFrame(rows, "container_id long, timestamp timestamp_ntz, prod_rate double")
    got = {r["container_id"]: r for r in models.daily_trend_forecast(df, "prod_rate").collect()}
    assert abs(got[7]["predicted"] - 50.0) < 1e-9 and got[7]["method"] == "trend"
    assert got[7]["forecast_day"] == dt.date(2025, 3, 21)
    assert got[8]["predicted"] == 5.0 and got[8]["method"] == "mean"


def test_clusters_separate_two_profiles(spark):
    # Made-up meters for the test: day-peaking and night-peaking pressure profiles.
    t0 = dt.datetime(2025, 3, 1)
    rows = []
    for m in range(10):
        night = m >= 5
        for h in range(48):
            peak = (h % 24 < 12) == night
            rows.append((m, t0 + dt.timedelta(hours=h), 100.0 + (50 if peak else 0) + m * 0.1))
    df = spark.createDataFrame(rows, "container_id long, timestamp timestamp_ntz, p double")
    out = models.cluster_profiles(models.hourly_profiles(df, ["p"]), k=2)
    c = {r["container_id"]: r["cluster"] for r in out.collect()}
    assert len({c[m] for m in range(5)}) == 1 and len({c[m] for m in range(5, 10)}) == 1
    assert c[0] != c[9]


def test_a_missing_sensor_is_no_measured_zero(spark):
    # Made-up profiles: five meters measure 0, five about 10, and five have no sensor.
    rows = [(m, [0.0, 10.0 + m / 100, None][m // 5]) for m in range(15)]
    out = models.cluster_profiles(spark.createDataFrame(rows, "container_id long, p double"), k=3)
    c = [r["cluster"] for r in out.orderBy("container_id").collect()]
    assert [len({*c[i:i + 5]}) for i in (0, 5, 10)] == [1, 1, 1] and len({*c}) == 3


def test_profiles_use_readings_of_any_time(spark, sf001, tmp_path):
    # Made-up history: all readings lie a year before the loaded span.
    for name in ("meters", "wells", "load_audit"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    (spark.read.parquet(f"{sf001}/readings.parquet")
     .withColumn("capture_date", F.expr("capture_date - interval 364 days"))
     .write.parquet(str(tmp_path / "readings.parquet")))
    assert PM.meter_profile_clusters(spark, str(tmp_path)).select("cluster").distinct().count() > 1


def test_hours_without_values_take_the_hour_before(spark):
    rows = [(1, dt.datetime(2025, 3, 1, 5), 2.0), (1, dt.datetime(2025, 3, 9, 20), 4.0), (2, None, None)]
    df = spark.createDataFrame(rows, "container_id long, timestamp timestamp_ntz, p double")
    got = {r[0]: r[1:] for r in models.hourly_profiles(df, ["p"]).collect()}
    assert got == {1: (4.0,) * 5 + (2.0,) * 15 + (4.0,) * 4, 2: (None,) * 24}


def test_model_jobs_run_on_tables(spark, sf001):
    assert PM.reading_anomaly_model(spark, sf001).where(F.col("reason") == "spike").count() > 0
    fc = PM.flow_forecast(spark, sf001)
    assert fc.count() == fc.select("container_id").distinct().count() > 0
    cl = PM.meter_profile_clusters(spark, sf001)
    assert cl.count() == cl.select("container_id").distinct().count()
