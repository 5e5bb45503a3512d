"""Sessions from a stream equal those of all clicks, in whatever order these arrive."""

import datetime as dt
import os
import tempfile

import pytest

from gaugeline.plans.clicks import USER_SESSIONS_SQL
from gaugeline.schemas import MESSAGES
from gaugeline.sources.tables import read_table
from gaugeline.streaming.clicks import read_topic
from gaugeline.streaming.sessions import SessionTable, keep_sessions, stream_click_sessions
from tests.oracle import assert_same_rows


def _message(click, user, minute, offset):
    """A made-up click on a page named after it."""
    at = dt.datetime(2025, 2, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return None, f"{click},{user},t,/{click},c,c,b,o,d".encode(), "topic", 0, offset, at


def test_late_messages_join_and_split_sessions(spark):
    table = SessionTable(spark, tempfile.mkdtemp(prefix="run-sessions-"))

    def take(batch, *messages):
        table.update(spark.createDataFrame(messages, MESSAGES), batch)
        return sorted((r.user_id, r.session_start.minute + 60 * (r.session_start.hour - 12), r.clicks)
                      for r in table.rows().collect())

    assert take(0, _message("a", "u", 0, 1), _message("b", "u", 50, 2)) == [("u", 0, 1), ("u", 50, 1)]
    late = _message("c", "u", 25, 3)
    assert take(1, late) == [("u", 0, 3)]
    assert take(1, late) == [("u", 0, 3)]  # the same batch again
    assert take(2, _message("c", "v", 26, 4)) == [("u", 0, 1), ("u", 50, 1), ("v", 26, 1)]
    assert take(3, _message("a", "", 90, 5)) == [("u", 50, 1), ("v", 26, 1)]


def test_shuffled_files_and_a_crash_give_all_sessions(spark, sf001, monkeypatch):
    topic, ws = tempfile.mkdtemp(prefix="run-topic-"), tempfile.mkdtemp(prefix="run-sessions-")
    for i, part in enumerate(read_table(spark, sf001, "click_messages").randomSplit([1.0] * 3, seed=9)):
        part.coalesce(1).write.parquet(os.path.join(topic, f"part{i}"))
    table = SessionTable(spark, f"{ws}/table")
    stream = read_topic(spark, f"{topic}/*", max_files_per_trigger=1)
    real, calls = table.sessions.upsert, []

    def crash_once(rows):
        calls.append(rows)
        if len(calls) == 2:  # the second batch has stored its clicks, but not their sessions
            raise OSError("lost")
        real(rows)

    monkeypatch.setattr(table.sessions, "upsert", crash_once)
    with pytest.raises(Exception, match="lost"):
        keep_sessions(stream, table, f"{ws}/checkpoint")
    keep_sessions(stream, table, f"{ws}/checkpoint")
    assert len(calls) == 4
    assert_same_rows(table.rows(), USER_SESSIONS_SQL, sf001)


def test_one_batch_over_odd_tables(spark, odd):
    assert_same_rows(stream_click_sessions(spark, odd), USER_SESSIONS_SQL, odd)
