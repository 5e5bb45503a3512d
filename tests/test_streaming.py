"""Streaming jobs end in the same state as the batch definition of their result."""

import os
import tempfile

import pytest
from gaugeline.streaming import clicks as SC
from gaugeline.sources.tables import read_table
from tests.oracle import assert_same_rows


def test_index_doc_ids_are_unique_and_stable(spark, sf001):
    a = SC.click_rollup_index(spark, sf001)
    b = SC.click_rollup_index(spark, sf001)
    assert a.select("doc_id").distinct().count() == a.count()
    assert a.select("doc_id", "url", "country").exceptAll(
        b.select("doc_id", "url", "country")).count() == 0


def _split_topic(spark, root, parts):
    """Write the message table as several files, one micro-batch each."""
    folder = tempfile.mkdtemp(prefix="run-topic-")
    msgs = read_table(spark, root, "click_messages").orderBy("timestamp", "partition", "offset")
    for i, chunk in enumerate(msgs.randomSplit([1.0] * parts, seed=7)):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def test_ingest_restart_and_replay_give_same_store(spark, sf001):
    topic = _split_topic(spark, sf001, 4)
    ws = tempfile.mkdtemp(prefix="run-ingest-")
    store = SC.click_store(spark, f"{ws}/store", buckets=8)
    SC.seed_store(store, read_table(spark, sf001, "click_store"))
    src = spark.readStream.schema(SC.MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{topic}/*")
    q = SC.start_ingest(src, store, f"{ws}/q", f"{ws}/ckpt")
    q.awaitTermination()
    # Snapshot the result: later upserts replace the files it was read from.
    first = SC.stored_clicks(store).checkpoint()
    # Restart on the same checkpoint: nothing new to read, store unchanged.
    q = SC.start_ingest(src, store, f"{ws}/q", f"{ws}/ckpt")
    q.awaitTermination()
    assert SC.stored_clicks(store).exceptAll(first).count() == 0
    # Replaying every batch again on a fresh checkpoint changes nothing either.
    q = SC.start_ingest(src, store, f"{ws}/q", f"{ws}/ckpt2")
    q.awaitTermination()
    again = SC.stored_clicks(store)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    assert_same_rows(again, SC.CLICK_STREAM_INGEST_SQL, sf001)


def _split_readings(spark, root, parts):
    """The readings table as several files in shuffled order: late rows included."""
    folder = tempfile.mkdtemp(prefix="run-readings-")
    rows = read_table(spark, root, "readings")
    for i, chunk in enumerate(rows.randomSplit([1.0] * parts, seed=11)):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def test_incremental_rollup_over_batches_and_replay(spark, sf001):
    topic = _split_topic(spark, sf001, 4)
    ws = tempfile.mkdtemp(prefix="run-rollup-")
    store = SC.click_store(spark, f"{ws}/store", buckets=8)
    SC.seed_store(store, read_table(spark, sf001, "click_store"))
    hooks = SC.start_rollup_state(spark, store, read_table(spark, sf001, "dwell_times"),
                                  f"{ws}/rollup")
    src = spark.readStream.schema(SC.MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{topic}/*")
    SC.start_ingest(src, store, f"{ws}/q", f"{ws}/ckpt", hooks).awaitTermination()
    assert_same_rows(hooks.state.result(), SC.CLICK_STREAM_ROLLUP_SQL, sf001)
    # Every batch again, same ids: staged deltas are reused and skipped per key.
    SC.start_ingest(src, store, f"{ws}/q", f"{ws}/ckpt-replay", hooks).awaitTermination()
    assert_same_rows(hooks.state.result(), SC.CLICK_STREAM_ROLLUP_SQL, sf001)


def test_window_counts_survive_a_restart(spark, sf001):
    # The topic arrives in two installments; the second comes after a restart
    # and holds landed copies of messages already counted.
    topic = tempfile.mkdtemp(prefix="run-topic-")
    msgs = read_table(spark, sf001, "click_messages")
    parts = msgs.randomSplit([1.0] * 4, seed=3)
    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(os.path.join(topic, f"part{i}"))
    ws = tempfile.mkdtemp(prefix="run-windows-")
    src = spark.readStream.schema(SC.MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{topic}/*")
    SC.count_click_windows(spark, src, ws)
    for i in (2, 3):
        parts[i].coalesce(1).write.parquet(os.path.join(topic, f"part{i}"))
    store = SC.count_click_windows(spark, src, ws)
    got = store.rows().select("window_start", "url", "messages")
    assert_same_rows(got, SC.STREAM_CLICK_WINDOWS_SQL, sf001)
