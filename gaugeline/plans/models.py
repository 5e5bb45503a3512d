"""Model jobs: reading anomalies, production forecasts, meter profile clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.time import ntz
from gaugeline.operators import calcs as C
from gaugeline.operators import models
from gaugeline.operators import points as P
from gaugeline.operators import readings as R
from gaugeline.operators import series as S
from gaugeline.operators import spans
from gaugeline.plans.inputs import MeterSources
from gaugeline.plans.meters import checkpoint
from gaugeline.schemas import MEASURES
from gaugeline.sources.tables import read_table

#: Measures whose hour-of-day shape describes how a meter operates.
PROFILE_MEASURES = ["differential_pressure", "static_pressure", "flow_rate", "flow_today"]


def reading_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Slices of mapped points far from the point's learned normal range.

    Complements the fixed 10,000 cut-off: spikes are still reported, and so
    are slices whose robust z-score against the point's own history is high
    (a stuck-high sensor at 9,000 or a sudden drop the cut-off cannot see).
    """
    src = MeterSources.from_root(spark, root)
    pts = P.mapped(src.point_map).select("point_id").distinct()
    slices = R.slice_average(src.readings.join(pts, "point_id", "left_semi"))
    return models.flag_anomalies(slices)


def span_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows plus the span after the checkpoint, as doubles."""
    src = MeterSources.from_root(spark, root)
    target = read_table(spark, root, "series_target")
    span = spans.Span.after_checkpoint(checkpoint(spark, root))
    seeds = spans.seed_rows(target, span.first, C.lookback_rows(C.METER_CALCS))
    rows = spans.dense(src.dimension, src.point_map, src.readings, span, seeds, src.broadcast)
    new = spans.series(rows, C.METER_CALCS)
    stored = target.where(F.col(S.TS) < ntz(span.first)).select(
        S.KEY, S.TS, *MEASURES, *[F.col(c).cast("double").alias(c) for c in
                                  [c.target for c in C.METER_CALCS]])
    return stored.unionByName(new.select(*stored.columns))


def flow_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's production rate forecast for the day after the loaded span."""
    return models.daily_trend_forecast(span_history(spark, root), "prod_rate").withColumnRenamed(
        "predicted", "predicted_prod_rate")


def meter_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Cluster meters by their hour-of-day pressure and flow profiles over all readings."""
    src = MeterSources.from_root(spark, root)
    values = S.wide_values(R.below_cutoff(R.slice_average(src.readings)), src.point_map)
    series = src.dimension.select(S.KEY).join(values, S.KEY, "left")
    return models.cluster_profiles(models.hourly_profiles(series, PROFILE_MEASURES), k)
