"""Operators over raw topic messages: dedup, decode, reject, latest per click.

Messages arrive at least once, so the same ``(topic, partition, offset)`` may
land twice; every operator here starts from :func:`dedup_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import payload
from gaugeline.schemas import CLICK_FAMILIES, CLICK_FIELDS, CLICK_LEAVES

MESSAGE_KEY = ["topic", "partition", "offset"]


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message; landed copies are identical."""
    return messages.dropDuplicates(MESSAGE_KEY)


def with_status(messages: DataFrame) -> DataFrame:
    """Add ``_parts`` (the split payload) and ``status`` to each message."""
    parts = payload.payload_parts(F.col("value"))
    return (messages.withColumn("_parts", parts)
            .withColumn("status", payload.status(F.col("value"), F.col("_parts"))))


def decode(messages: DataFrame) -> DataFrame:
    """Valid messages as partition, offset, broker_time and the nine fields.

    ``messages`` should already be deduplicated.
    """
    return (with_status(messages)
            .where(F.col("status") == payload.VALID)
            .select("partition", "offset",
                    F.col("timestamp").alias("broker_time"),
                    *payload.fields(F.col("_parts"))))


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the reason and field count."""
    return (with_status(messages)
            .where(F.col("status") != payload.VALID)
            .select("partition", "offset", "value",
                    F.col("status").alias("reason"),
                    payload.field_count(F.col("_parts")).alias("field_count")))


def to_families(clicks: DataFrame) -> DataFrame:
    """Shape flat click fields into the stored layout of three families."""
    families = [F.struct(*[F.col(f) for f in leaves]).alias(fam)
                for fam, leaves in CLICK_FAMILIES.items()]
    passthrough = [c for c in clicks.columns if c not in CLICK_FIELDS]
    return clicks.select(*passthrough, "click_id", *families)


def latest_per_click(decoded: DataFrame, with_versions: bool = False) -> DataFrame:
    """The latest decoded message of each click id.

    Latest means greatest broker time, then partition, then offset.  The
    ``max(struct)`` aggregate combines map-side, so a click id replayed many
    times never has to sit whole in one task.
    """
    order = ["broker_time", "partition", "offset"]
    aggs = [F.max(F.struct(*order, *CLICK_LEAVES)).alias("_m")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    latest = decoded.groupBy("click_id").agg(*aggs)
    extra = ["versions"] if with_versions else []
    shown = ["partition", "offset", "broker_time"]
    return latest.select("click_id", *[F.col(f"_m.{c}").alias(c) for c in shown],
                         *[F.col(f"_m.{c}").alias(c) for c in CLICK_LEAVES], *extra)
