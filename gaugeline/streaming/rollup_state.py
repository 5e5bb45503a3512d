"""The URL-by-country click rollup, maintained from each batch's changes.

Re-aggregating the whole click store after every micro-batch costs a full
scan per batch.  Instead, every changed click contributes a signed delta --
its stored version out, its new version in -- to per-(url, country, user)
counts, and only the groups a batch touches are recomputed.  Unique users stay
exact (a user counts while their click count in the group is positive) and a
replaced click counts only with its latest fields.

Replays are exact: a batch's delta is staged before the store changes and
reused on retry, and each per-user row records the last batch applied to it,
so applying the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources.keyed_store import BUCKET, KeyedStore, remove_own_folder
from gaugeline.sources.target import path_exists

GROUP = ["url", "country"]
PAIR = ["url", "country", "user_id"]
#: Dwell sums are kept as decimals so that adding and removing clicks never drifts.
SUM_TYPE = "decimal(38,9)"


def contributions(clicks: DataFrame, sign: int) -> DataFrame:
    """Signed per-click contributions of flat clicks carrying ``time_spent``."""
    t = F.col("time_spent").cast(SUM_TYPE)
    return clicks.select(*PAIR, F.lit(sign).cast("long").alias("d_clicks"),
                         (F.coalesce(t, F.lit(0).cast(SUM_TYPE)) * sign).alias("d_sum"),
                         F.when(t.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long")
                         .alias("d_cnt"))


def _summed(contrib: DataFrame) -> DataFrame:
    return contrib.groupBy(*PAIR).agg(F.sum("d_clicks").alias("d_clicks"),
                                      F.sum("d_sum").cast(SUM_TYPE).alias("d_sum"),
                                      F.sum("d_cnt").alias("d_cnt"))


def group_metrics(pairs: DataFrame) -> DataFrame:
    """Rollup columns of the groups present in ``pairs``."""
    return pairs.groupBy(*GROUP).agg(
        F.sum("clicks").alias("num_clicks"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("clicks") > 0)).alias("num_unique_users"),
        F.try_divide(F.sum("time_sum"), F.sum("time_cnt")).cast("double").alias("avg_time_spent"))


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return cond


class RollupState:
    """Per-user counts and group metrics under ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path.rstrip("/")
        self.pairs = KeyedStore(spark, f"{path}/pairs", PAIR, ["_last_batch"], buckets,
                                bucket_keys=GROUP)
        self.groups = KeyedStore(spark, f"{path}/groups", GROUP, ["_last_batch"], buckets)
        self._made: set[str] = set()

    def build(self, clicks_with_dwell: DataFrame) -> None:
        """Initial state from the clicks already in the store."""
        pairs = (_summed(contributions(clicks_with_dwell, 1))
                 .select(*PAIR, F.col("d_clicks").alias("clicks"),
                         F.col("d_sum").alias("time_sum"), F.col("d_cnt").alias("time_cnt"),
                         F.lit(-1).cast("long").alias("_last_batch")))
        self.pairs.create(pairs)
        self.groups.create(group_metrics(self.pairs.rows())
                           .withColumn("_last_batch", F.lit(-1).cast("long")))

    def stage_delta(self, old: DataFrame, new: DataFrame, batch_id: int) -> DataFrame:
        """The batch's per-user delta, computed once and reused on replay."""
        path = f"{self.path}/deltas/batch={batch_id}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            delta = _summed(contributions(new, 1).unionByName(contributions(old, -1)))
            nonzero = (F.col("d_clicks") != 0) | (F.col("d_sum") != 0) | (F.col("d_cnt") != 0)
            delta.where(nonzero).write.mode("overwrite").parquet(path)
            self._made.add(path)
        return self.spark.read.parquet(path)

    def release(self, batch_id: int) -> None:
        """Drop the batch's staged delta once applied, if this process made it.

        A replay after that finds the store already updated, so the delta it
        recomputes is empty and changes nothing.
        """
        path = f"{self.path}/deltas/batch={batch_id}"
        if path in self._made:
            remove_own_folder(self.spark, path)
            self._made.discard(path)

    def apply(self, delta: DataFrame, batch_id: int) -> None:
        """Add the delta to the per-user rows it touches, then refresh their groups."""
        b = F.lit(batch_id).cast("long")
        touched = self.pairs.with_bucket(delta.select(*GROUP)).select(BUCKET).distinct()
        cur = self.pairs.read().join(touched, BUCKET, "left_semi")
        cur = cur.select(*[F.col(k).alias(f"_r_{k}") for k in PAIR], "clicks", "time_sum",
                         "time_cnt", "_last_batch")
        j = delta.join(cur, _null_safe(delta, cur, PAIR), "left")
        fresh = F.coalesce(F.col("_last_batch"), F.lit(-1)) < b

        def add(stored: str, change: str, zero):
            return F.when(fresh, F.coalesce(F.col(stored), zero) + F.col(change)) \
                .otherwise(F.col(stored))

        updated = j.select(*[delta[k] for k in PAIR],
                           add("clicks", "d_clicks", F.lit(0)).alias("clicks"),
                           add("time_sum", "d_sum", F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE)
                           .alias("time_sum"),
                           add("time_cnt", "d_cnt", F.lit(0)).alias("time_cnt"),
                           b.alias("_last_batch"))
        self.pairs.upsert(updated)

        groups = delta.select(*[F.col(k).alias(f"_r_{k}") for k in GROUP]).distinct()
        buckets = self.pairs.with_bucket(delta.select(*GROUP)).select(BUCKET).distinct()
        in_buckets = self.pairs.read().join(buckets, BUCKET, "left_semi")
        rows = in_buckets.join(groups, _null_safe(in_buckets, groups, GROUP), "left_semi")
        self.groups.upsert(group_metrics(rows).withColumn("_last_batch", b))

    def result(self) -> DataFrame:
        """The current rollup: groups that still have clicks."""
        return (self.groups.rows().where(F.col("num_clicks") > 0)
                .select(*GROUP, "num_clicks", "num_unique_users", "avg_time_spent"))
