"""Structured Streaming click jobs: ingest into the keyed store, live rollups.

The topic is read with the message schema -- from a broker with
``format="kafka"``, or from a folder of message-layout files.  Offsets (or
processed files) live in the checkpoint, and every sink write is idempotent
per micro-batch, so a restart or a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import clicks as ck
from gaugeline.operators import messages as msg
from gaugeline.schemas import CLICK_FAMILIES, CLICK_LEAVES, MESSAGES
from gaugeline.session import new_workspace
from gaugeline.sources.keyed_store import KeyedStore
from gaugeline.sources.tables import read_table, stream_path
from gaugeline.streaming.rollup_state import RollupState

#: Columns recording which message last set a stored click.
ORDER = ["_broker_time", "_partition", "_offset"]


def read_topic(spark: SparkSession, location: str, fmt: str = "parquet",
               options: dict[str, str] | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of topic messages with the message schema.

    For ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options`` (``startingOffsets`` defaults to earliest); otherwise
    ``location`` is a folder (or file) of message-layout files.
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        return reader.format("kafka").option("startingOffsets", "earliest").load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(MESSAGES).format(fmt).load(location)


def click_store(spark: SparkSession, path: str, buckets: int = 64) -> KeyedStore:
    return KeyedStore(spark, path, "click_id", ORDER, buckets)


def seed_store(store: KeyedStore, stored_clicks: DataFrame) -> None:
    """Initialise the store from existing clicks (they rank below any message)."""
    none = {c: F.lit(None).cast(t) for c, t in
            (("_broker_time", "timestamp"), ("_partition", "int"), ("_offset", "bigint"))}
    store.create(stored_clicks.withColumns(none))


def store_changes(batch: DataFrame) -> DataFrame:
    """The batch's latest valid message per click, in the stored layout."""
    latest = msg.latest_per_click(msg.decode(msg.dedup_messages(batch)))
    return msg.to_families(latest.select(
        "click_id", *CLICK_LEAVES,
        F.col("broker_time").alias("_broker_time"), F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset")))


class RollupHooks:
    """Keeps a :class:`RollupState` in step with the store, batch by batch."""

    def __init__(self, state: RollupState, dwell_times: DataFrame):
        self.state, self.dwell = state, dwell_times

    def _flat(self, rows: DataFrame) -> DataFrame:
        clicks = ck.flatten_store(rows.select("click_id", *CLICK_FAMILIES))
        # Only the dwell rows of the batch's clicks are read and deduplicated.
        dwell = self.dwell.join(clicks.select("click_id"), "click_id", "left_semi")
        return ck.with_dwell(clicks, dwell)

    def before(self, store: KeyedStore, changes: DataFrame, batch_id: int) -> DataFrame:
        old, merged = store.preview(changes)
        return self.state.stage_delta(self._flat(old), self._flat(merged), batch_id)

    def after(self, store: KeyedStore, delta: DataFrame, batch_id: int) -> None:
        self.state.apply(delta, batch_id)
        self.state.release(batch_id)


def ingest_batch(store: KeyedStore, quarantine: str, hooks: RollupHooks | None = None):
    """foreachBatch body: quarantine rejects, upsert the latest clicks.

    ``hooks.before`` sees the changes before the upsert and ``hooks.after``
    runs once the store holds them.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = msg.dedup_messages(batch).persist()
        # One folder per batch, overwritten on replay: idempotent.
        (msg.rejects(batch).write.mode("overwrite")
         .parquet(f"{quarantine}/batch={batch_id}"))
        changes = store_changes(batch).persist()
        staged = hooks.before(store, changes, batch_id) if hooks else None
        store.upsert(changes)
        if hooks:
            hooks.after(store, staged, batch_id)
        changes.unpersist()
        batch.unpersist()
    return run


def start_ingest(messages: DataFrame, store: KeyedStore, quarantine: str, checkpoint: str,
                 hooks: RollupHooks | None = None, available_now: bool = True,
                 processing_time: str | None = None):
    """Start the ingest stream (optionally maintaining a rollup through ``hooks``)."""
    run = ingest_batch(store, quarantine, hooks)
    writer = (messages.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stored_clicks(store: KeyedStore) -> DataFrame:
    """The store in its public layout."""
    return store.rows().select("click_id", *CLICK_FAMILIES)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined messages, each once even if it landed in several batches."""
    return (spark.read.parquet(quarantine).drop("batch")
            .dropDuplicates(["partition", "offset"]))


def _ingest_topic(spark: SparkSession, root: str, ws: str,
                  hooks_for=None) -> KeyedStore:
    store = click_store(spark, f"{ws}/store")
    seed_store(store, read_table(spark, root, "click_store"))
    hooks = hooks_for(store) if hooks_for else None
    q = start_ingest(read_topic(spark, stream_path(root, "click_messages")), store,
                     f"{ws}/quarantine", f"{ws}/checkpoint", hooks)
    q.awaitTermination()
    return store


def click_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into a copy of the click store; returns the final store."""
    ws = new_workspace(spark, "click-ingest")
    return stored_clicks(_ingest_topic(spark, root, ws))


CLICK_STREAM_INGEST_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_messages),
s AS (SELECT *, string_split(decode(value), ',') AS parts FROM m),
d AS (SELECT "timestamp" AS broker_time, "partition", "offset", parts FROM s
      WHERE value IS NOT NULL AND len(parts) >= 9),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parts[1]
             ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn FROM d) WHERE rn = 1)
SELECT * FROM click_store WHERE click_id NOT IN (SELECT parts[1] FROM latest)
UNION ALL
SELECT parts[1] AS click_id,
       {'user_id': parts[2], 'timestamp': parts[3], 'url': parts[4]} AS click_data,
       {'country': parts[5], 'city': parts[6]} AS geo_data,
       {'browser': parts[7], 'os': parts[8], 'device': parts[9]} AS user_agent_data
FROM latest
"""


def _rollup_of(store: KeyedStore, dwell: DataFrame) -> DataFrame:
    clicks = ck.with_dwell(ck.flatten_store(stored_clicks(store)), dwell)
    return ck.rollup(clicks, ["url", "country"])


def start_rollup_state(spark: SparkSession, store: KeyedStore, dwell: DataFrame,
                       path: str) -> RollupHooks:
    """Open the rollup state under ``path``, or build it from the store as it is.

    After a crash the state must not be rebuilt: the store may already hold a batch whose
    staged changes the stream is about to apply again.
    """
    state = RollupState(spark, path)
    if state.pairs.exists() and state.groups.exists():
        return RollupHooks(state, dwell)
    state.build(ck.with_dwell(ck.flatten_store(stored_clicks(store)), dwell))
    return RollupHooks(state, dwell)


def click_stream_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Keep the URL-by-country rollup current while the topic streams in.

    A streaming aggregate could neither count distinct users exactly nor
    retract a replaced click, so each micro-batch applies its changed clicks
    to the rollup state incrementally (see ``rollup_state``): work per batch
    follows the batch and the groups it touches, not the size of the store.
    """
    ws = new_workspace(spark, "click-rollup")
    dwell = read_table(spark, root, "dwell_times")
    holder = {}

    def hooks_for(store: KeyedStore) -> RollupHooks:
        holder["hooks"] = start_rollup_state(spark, store, dwell, f"{ws}/rollup")
        return holder["hooks"]

    _ingest_topic(spark, root, ws, hooks_for)
    return holder["hooks"].state.result()


CLICK_STREAM_ROLLUP_SQL = f"""
WITH st AS ({CLICK_STREAM_INGEST_SQL}),
dwell AS (SELECT DISTINCT click_id, time_spent FROM dwell_times)
SELECT st.click_data.url AS url, st.geo_data.country AS country, count(*) AS num_clicks,
       count(DISTINCT st.click_data.user_id) AS num_unique_users, avg(time_spent) AS avg_time_spent
FROM st LEFT JOIN dwell USING (click_id) GROUP BY ALL
"""


def write_index(rollup: DataFrame, location: str, fmt: str = "json",
                options: dict[str, str] | None = None) -> None:
    """Write one document per group, keyed by ``doc_id``.

    With a search-index connector (for example ``es.mapping.id=doc_id``) a
    rerun overwrites the documents of the same groups; the folder sink is
    replaced as a whole, which has the same effect.
    """
    (rollup.write.mode("overwrite").format(fmt).options(**(options or {}))
     .save(location))


def click_rollup_index(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the topic, then refresh the search index of rollup documents."""
    ws = new_workspace(spark, "click-index")
    store = _ingest_topic(spark, root, ws)
    rollup = _rollup_of(store, read_table(spark, root, "dwell_times"))
    docs = rollup.select(ck.group_doc_id("url", "country").alias("doc_id"), *rollup.columns)
    write_index(docs, f"{ws}/index")
    return spark.read.schema(docs.schema).json(f"{ws}/index")



def count_click_windows(spark: SparkSession, messages: DataFrame, workspace: str,
                        available_now: bool = True) -> KeyedStore:
    """Count valid messages per URL in 5-minute broker-time windows, streaming.

    Landed copies are dropped with a streaming dedup on the message key; no
    watermark is set, so no message is ever dropped as late.  Updated counts
    are upserted into a keyed table per micro-batch; offsets and state live in
    the checkpoint, so a restart neither loses nor double-counts messages.
    """
    decoded = msg.decode(messages.dropDuplicates(msg.MESSAGE_KEY))
    counts = (decoded.groupBy(F.window("broker_time", "5 minutes").start.alias("window_start"), "url")
              .agg(F.count(F.lit(1)).alias("messages")))
    store = KeyedStore(spark, f"{workspace}/windows", ["window_start", "url"], ["_batch"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.withColumn("_batch", F.lit(batch_id)))

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{workspace}/checkpoint"))
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return store


def stream_click_windows(spark: SparkSession, root: str) -> DataFrame:
    """Count arriving clicks per URL in five-minute windows of broker time."""
    ws = new_workspace(spark, "click-windows")
    store = count_click_windows(spark, read_topic(spark, stream_path(root, "click_messages")), ws)
    return store.rows().select("window_start", "url", "messages")


STREAM_CLICK_WINDOWS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_messages),
s AS (SELECT *, string_split(decode(value), ',') AS parts FROM m)
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, parts[4] AS url,
       count(*) AS messages
FROM s WHERE value IS NOT NULL AND len(parts) >= 9 GROUP BY ALL
"""
