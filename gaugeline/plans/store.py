"""Jobs that maintain the keyed click store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.schemas import CLICK_FAMILIES
from gaugeline.session import new_workspace
from gaugeline.sources.tables import read_table
from gaugeline.streaming.clicks import CLICK_STREAM_INGEST_SQL, ORDER, click_store, seed_store, store_changes


def click_store_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Take the topic in week by week, then rewrite the store's many files as few.

    Rows keep the order of the message that set them, so an older message still
    cannot replace a newer one afterwards.
    """
    store = click_store(spark, f"{new_workspace(spark, 'click-compaction')}/store")
    seed_store(store, read_table(spark, root, "click_store"))
    messages = read_table(spark, root, "click_messages")
    week = F.date_trunc("week", "timestamp")
    for row in messages.select(week.alias("week")).distinct().orderBy("week").collect():
        store.upsert(store_changes(messages.where(week == F.lit(row.week))))
    store.compact()
    return store.read().select("click_id", *CLICK_FAMILIES, *[
        F.col(c).alias(f"message_{name}") for c, name in zip(ORDER, ("timestamp", "partition", "offset"), strict=True)])


CLICK_STORE_COMPACTION_SQL = f"""
WITH st AS ({CLICK_STREAM_INGEST_SQL}),
m AS (SELECT DISTINCT ON (topic, "partition", "offset") *, string_split(decode(value), ',') AS parts
      FROM click_messages),
latest AS (SELECT * FROM (SELECT parts[1] AS click_id, "timestamp" AS message_timestamp,
             "partition" AS message_partition, "offset" AS message_offset,
             row_number() OVER (PARTITION BY parts[1]
               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
           FROM m WHERE value IS NOT NULL AND len(parts) >= 9) WHERE rn = 1)
SELECT st.*, message_timestamp, message_partition, message_offset FROM st LEFT JOIN latest USING (click_id)
"""
