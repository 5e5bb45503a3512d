"""Skew-safe statistics that Spark has no single bounded-memory aggregate for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.session import ensure_rdd_checkpoint_dir


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition that treats two null keys as equal."""
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[k]) for k in keys], F.lit(True))


def exact_median(df: DataFrame, keys: list[str], value: str,
                 alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group: the middle value or the mean of two.

    Nulls in ``value`` are skipped.  A group is never gathered into one task:
    rows are range-partitioned on ``(keys, value)``, so a hot group spans many
    partitions; per-partition counts then give each chunk its global rank
    offset, and only the chunks holding a middle rank are ranked locally.  The
    ranged rows are checkpointed, because both uses must see the same chunks.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    data = df.where(F.col(value).isNotNull()).select(*keys, value)
    ranged = (data.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys],
                                      F.col(value))
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    chunks = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*keys)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks
              .withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_c").over(by_group))
              .withColumn("_k1", F.floor((F.col("_n") + 1) / 2))
              .withColumn("_k2", F.ceil((F.col("_n") + 1) / 2)))
    holds = lambda k: (F.col(k) > F.col("_off")) & (F.col(k) <= F.col("_off") + F.col("_c"))
    renamed = {k: f"_need_{i}" for i, k in enumerate(["_pid", *keys])}
    needed = (chunks.where(holds("_k1") | holds("_k2"))
              .select(*[F.col(k).alias(n) for k, n in renamed.items()],
                      (F.col("_k1") - F.col("_off")).alias("_l1"),
                      (F.col("_k2") - F.col("_off")).alias("_l2")))
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(n)) for k, n in renamed.items()])
    picked = ranged.join(needed, cond, "inner").select(
        "_pid", *keys, value, "_l1", "_l2")
    local = Window.partitionBy("_pid", *keys).orderBy(value)
    picked = picked.withColumn("_r", F.row_number().over(local))
    hit1 = F.when(F.col("_r") == F.col("_l1"), F.col(value))
    hit2 = F.when(F.col("_r") == F.col("_l2"), F.col(value))
    return (picked.where((F.col("_r") == F.col("_l1")) | (F.col("_r") == F.col("_l2")))
            .groupBy(*keys)
            .agg(((F.max(hit1) + F.max(hit2)) / 2).alias(alias)))
