"""Learned views of the meter data: anomaly scores, forecasts, profile clusters.

Everything is fitted with distributed aggregates (sketched quantiles,
regression aggregates) or MLlib, per point or per meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.readings import SPIKE_LIMIT
from gaugeline.session import new_workspace

#: Scale factor that turns a median absolute deviation into a normal sigma.
MAD_TO_SIGMA = 1.4826


def robust_profile(slices: DataFrame, key: str = "point_id", value: str = "value",
                   accuracy: int = 10_000) -> DataFrame:
    """Per key: sketched median and median absolute deviation of ``value``."""
    med = slices.groupBy(key).agg(
        F.percentile_approx(value, 0.5, accuracy).alias("median"),
        F.count(F.lit(1)).alias("n"))
    dev = (slices.join(med.select(key, "median"), key)
           .withColumn("_dev", F.abs(F.col(value) - F.col("median")))
           .groupBy(key).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("mad")))
    return med.join(dev, key)


def flag_anomalies(slices: DataFrame, threshold: float = 5.0, min_slices: int = 8,
                   limit: float = SPIKE_LIMIT) -> DataFrame:
    """Slices far from their point's usual values, and spikes over ``limit``.

    The point's normal behaviour is learned from its slices under ``limit``
    (median and MAD, robust to the spikes themselves).  A slice is anomalous
    when its robust z-score ``|value - median| / (1.4826 * MAD)`` exceeds
    ``threshold``; points with fewer than ``min_slices`` clean slices or no
    spread are judged by the cut-off only.
    """
    clean = slices.where(F.col("value") < limit)
    prof = robust_profile(clean)
    scored = slices.join(prof, "point_id", "left").withColumn(
        "robust_z", F.try_divide(F.abs(F.col("value") - F.col("median")),
                                 F.col("mad") * MAD_TO_SIGMA))
    trusted = (F.col("n") >= min_slices) & (F.col("mad") > 0)
    reason = (F.when(F.col("value") >= limit, F.lit("spike"))
              .when(trusted & (F.col("robust_z") > threshold) & (F.col("value") > F.col("median")),
                    F.lit("high"))
              .when(trusted & (F.col("robust_z") > threshold), F.lit("low")))
    return (scored.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("point_id", "slice_start", "value", "median", "mad", "robust_z", "reason"))


def daily_trend_forecast(series: DataFrame, value: str,
                         key: str = "container_id", ts: str = "timestamp") -> DataFrame:
    """Forecast the day after each key's last day by a least-squares trend.

    Daily means of ``value`` over the key's whole history are fitted with
    ``regr_slope``/``regr_intercept`` (distributed aggregates); with fewer
    than three days the forecast is their mean.  Days with fewer rows than the
    key's fullest day are incomplete and left out.
    """
    daily = series.groupBy(key, F.to_date(ts).alias("day")).agg(
        F.count(ts).alias("_rows"), F.avg(value).alias("y"))
    daily = (daily.withColumn("_full", F.max("_rows").over(Window.partitionBy(key)))
             .where((F.col("_rows") == F.col("_full")) & F.col("y").isNotNull()))
    last = daily.groupBy(key).agg(F.max("day").alias("_last"))
    recent = (daily.join(last, key)
              .withColumn("x", F.datediff("day", "_last").cast("double")))
    fit = recent.groupBy(key).agg(
        F.max("_last").alias("_last"), F.count(F.lit(1)).alias("days_used"),
        F.avg("y").alias("_mean"), F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_icpt"))
    use_trend = (F.col("days_used") >= 3) & F.col("_slope").isNotNull()
    return fit.select(
        key, F.date_add("_last", 1).alias("forecast_day"),
        F.when(use_trend, F.col("_icpt") + F.col("_slope")).otherwise(F.col("_mean"))
        .alias("predicted"),
        F.when(use_trend, F.lit("trend")).otherwise(F.lit("mean")).alias("method"),
        "days_used")


def hourly_profiles(series: DataFrame, measures: list[str], key: str = "container_id",
                    ts: str = "timestamp") -> DataFrame:
    """One row per key: mean of each measure per hour of day, 24 x len(measures).

    An hour without values takes the mean of the nearest earlier hour that has some,
    around midnight if need be.
    """
    hourly = series.groupBy(key, F.hour(ts).alias("_h")).agg(
        *[F.avg(m).alias(m) for m in measures])
    # Two aggregates at least, so that the pivot names each column by hour and measure.
    wide = hourly.groupBy(key).pivot("_h", list(range(24))).agg(
        *[F.first(m).alias(m) for m in measures], F.count("_h").alias("_n"))
    return wide.select(key, *[
        F.coalesce(*[f"{(h - back) % 24}_{m}" for back in range(24)]).alias(f"{h}_{m}")
        for h in range(24) for m in measures])


def cluster_profiles(profiles: DataFrame, k: int = 4, key: str = "container_id",
                     seed: int = 7) -> DataFrame:
    """k-means over standardised profile vectors (MLlib, distributed).

    A value that a key lacks takes the mean of the others, and a feature of its own tells
    that it is missing, so "no sensor" is not taken for a measured 0.  ``profiles`` are
    written once, since fitting reads them many times.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    spark, path = profiles.sparkSession, new_workspace(profiles.sparkSession, "profiles")
    profiles.write.parquet(path)
    profiles = spark.read.parquet(path)
    values = [c for c in profiles.columns if c != key]
    means = profiles.agg(*[F.avg(c).alias(c) for c in values]).first()
    filled = profiles.select(
        key, *[F.coalesce(c, F.lit(means[c] or 0.0)).alias(c) for c in values],
        *[F.col(c).isNull().cast("double").alias(f"no_{c}") for c in values])
    feats = [c for c in filled.columns if c != key]
    vec = VectorAssembler(inputCols=feats, outputCol="_raw").transform(filled)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    n = scaled.select(key).distinct().count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)

    from pyspark.ml.functions import vector_to_array
    # At most k rows.
    centers = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, center array<double>")
    square = F.zip_with(vector_to_array("features"), "center", lambda x, y: (x - y) * (x - y))
    return (model.transform(scaled).join(F.broadcast(centers), "cluster")
            .select(key, "cluster", F.sqrt(F.aggregate(square, F.lit(0.0), lambda a, x: a + x)).alias("distance")))
