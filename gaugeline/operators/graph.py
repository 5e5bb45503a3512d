"""Connected components and groups of entities linked through shared nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.session import ensure_rdd_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the least id it reaches.

    Returns ``node``, ``label``. Large-star and small-star steps alternate: each hangs
    nodes on the least id in sight, so a long chain shrinks by a constant factor per
    round instead of one hop. Both steps are a minimum per node (combined before the
    shuffle) and a join back, so a node with very many links is no hot spot. Each round
    is cut with ``checkpoint()``; only a count and a checksum reach the driver.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        edges = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).distinct().checkpoint())
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select("b", "b").distinct())


def connected_groups(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Label each id with the least id of its connected group, and count the group.

    ``ids`` has ``container_id``; ``links`` has (``container_id``, ``node``), two ids
    being linked when they share a node. Every id of a node is linked to the node's
    least id, which keeps the number of edges linear.
    """
    links = links.select("container_id", "node").distinct()
    least = links.groupBy("node").agg(F.min("container_id").alias("b"))
    found = connected_components(
        links.join(least, "node").select(F.col("container_id").alias("a"), "b"))
    labels = (ids.select("container_id").distinct()
              .join(found.withColumnRenamed("node", "container_id"), "container_id", "left")
              .select("container_id", F.coalesce("label", "container_id").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("container_id", "group_id", "group_size")
