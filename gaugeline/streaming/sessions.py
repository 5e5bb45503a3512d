"""User sessions kept current while clicks arrive on the topic.

Each micro-batch finds the clicks that it adds, changes or moves to another user.
Only the sessions around these are cut anew: they grow, join or split, and the
result replaces them in a table.  How far back a batch has to read follows from
its own earliest change.  Messages in time touch open sessions only, so closed
ones stay on storage unread until a late message reaches them; nothing is dropped
as late, and no state is held in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import clicks as ck
from gaugeline.operators import messages as msg
from gaugeline.plans.clicks import SESSION_GAP_SECONDS
from gaugeline.session import new_workspace
from gaugeline.sources.keyed_store import KeyedStore
from gaugeline.sources.tables import stream_path
from gaugeline.sources.target import path_exists
from gaugeline.streaming.clicks import ORDER, read_topic

_AT = ORDER[0]
_SESSION = ["user_id", "session_start", "session_end", "clicks", "distinct_urls"]


def cut_sessions(clicks: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per session of clicks (user_id, broker time, url)."""
    return (ck.sessionize(clicks, "user_id", _AT, gap_seconds).groupBy("user_id", "session_start").agg(
        F.max(_AT).alias("session_end"), F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("url").alias("distinct_urls")).select(*_SESSION))


class SessionTable:
    """Clicks and their sessions under ``path``, updated batch by batch."""

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS):
        self.spark, self.path, self.gap = spark, path.rstrip("/"), gap_seconds
        self.clicks = KeyedStore(spark, f"{path}/clicks", "click_id", ORDER)
        self.sessions = KeyedStore(spark, f"{path}/sessions", ["user_id", "session_start"], ["_batch"],
                                   bucket_keys=["user_id"])

    def rows(self) -> DataFrame:
        """The current sessions."""
        return self.sessions.rows().where(~F.col("gone")).select(*_SESSION)

    def _changed_spans(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """First and last time of each user's clicks that the batch adds, changes or takes away.

        Found once and written before the clicks are stored: a batch that runs again after
        a crash would no longer see any difference.
        """
        folder = f"{self.path}/changed/batch={batch_id}"
        if not path_exists(self.spark, f"{folder}/_SUCCESS"):
            both = changes
            if self.clicks.exists():
                old, new = (rows.select(*changes.columns) for rows in self.clicks.preview(changes))
                both = old.exceptAll(new).unionByName(new.exceptAll(old))
            (both.where("user_id != ''").groupBy("user_id").agg(F.min(_AT).alias("lo"), F.max(_AT).alias("hi"))
             .write.mode("overwrite").parquet(folder))
        return self.spark.read.parquet(folder)

    def update(self, messages: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of topic messages; repeating a batch changes nothing."""
        latest = msg.latest_per_click(msg.decode(messages))
        changes = latest.select("click_id", "user_id", "url", F.col("broker_time").alias(_AT),
                                F.col("partition").alias(ORDER[1]), F.col("offset").alias(ORDER[2])).persist()
        spans = self._changed_spans(changes, batch_id)
        self.clicks.upsert(changes)
        changes.unpersist()

        near = F.make_dt_interval(secs=F.lit(self.gap))
        held = None
        if self.sessions.exists():
            # Sessions within a gap of a change may join it or fall apart.
            held = (self.rows().join(spans, "user_id")
                    .where((F.col("session_end") >= F.col("lo") - near) & (F.col("session_start") <= F.col("hi") + near)))
            edges = held.groupBy("user_id").agg(F.min("session_start").alias("_a"), F.max("session_end").alias("_b"))
            spans = spans.join(edges, "user_id", "left").select(
                "user_id", F.least("lo", "_a").alias("lo"), F.greatest("hi", "_b").alias("hi"))
        since = spans.agg(F.min("lo")).first()[0]
        if since is None:
            return
        clicks = (self.clicks.read(since).join(spans, "user_id").where(F.col(_AT).between(F.col("lo"), F.col("hi")))
                  .select("user_id", _AT, "url"))
        new = cut_sessions(clicks, self.gap).withColumn("gone", F.lit(False))
        if held is not None:
            lost = held.select(*_SESSION).join(new, ["user_id", "session_start"], "left_anti")
            new = new.unionByName(lost.withColumn("gone", F.lit(True)))
        self.sessions.upsert(new.withColumn("_batch", F.lit(batch_id).cast("long")))


def keep_sessions(messages: DataFrame, table: SessionTable, checkpoint: str) -> None:
    """Bring ``table`` up to date with all messages that have arrived, and stop."""
    (messages.writeStream.foreachBatch(table.update).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def stream_click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """User sessions kept current as a stream; ends as the sessions of all clicks."""
    ws = new_workspace(spark, "click-sessions")
    table = SessionTable(spark, f"{ws}/table")
    keep_sessions(read_topic(spark, stream_path(root, "click_messages")), table, f"{ws}/checkpoint")
    return table.rows()
