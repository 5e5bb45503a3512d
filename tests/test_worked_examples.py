"""Hand-worked cases on small tables built here (all values are made up)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.plans import clicks as P

D = dt.datetime(2024, 1, 1)


def at(h, m):
    return D + dt.timedelta(hours=h, minutes=m)


def write_tables(spark, tables):
    root = tempfile.mkdtemp(prefix="run-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def meter_root(spark):
    # Meter 1 reads differential pressure from 101 and flow-today from 102, and
    # its well 3 reads casing pressure from 301; meter 2 has no well and no
    # readings.  Point 999 belongs to nothing.
    meters = [(1, "M1", "R", "L", "F", 1.0, 2.0, 3, 101, None, None, 102, None),
              (2, "M2", "R", "L", "F", None, None, None, None, None, None, None, None)]
    wells = [(3, "W3", 5.0, 6.0, 301, None)]
    readings = [(101, at(0, 0), 99.0), (101, at(0, 5), 10.0), (101, at(0, 10), 20.0),
                (101, at(0, 35), 25.0), (101, at(0, 50), 10000.0), (101, at(1, 0), 45.0),
                (101, at(1, 5), 55.0), (102, at(0, 20), 100.0), (102, at(0, 31), 130.0),
                (102, at(0, 46), 10.0), (301, at(0, 16), 7.0), (999, at(0, 5), 1.0)]
    return write_tables(spark, {"meters": meters, "wells": wells, "readings": readings})


def _rows(df, meter):
    return [r.asDict() for r in df.where(F.col("container_id") == meter).orderBy("timestamp").collect()]


def _message(value, partition, offset, minute):
    ts = dt.datetime(2025, 2, 1, 0, minute, tzinfo=dt.timezone.utc)
    return (None, None if value is None else value.encode(), "site-clicks", partition, offset, ts)


@pytest.fixture(scope="module")
def click_root(spark):
    # Made-up messages. Two visitors read the lamp page in Sweden, one of them without a
    # dwell time. The third click first lands on the help page and is corrected later, on
    # another partition. The rest is dirt: too few fields, a tenth field, an empty country,
    # a quoted comma, a null payload that landed twice, and bytes that are not UTF-8.
    msgs = [_message("lamp-a,rosa,2025-02-01T00:01:00Z,/lamps,SE,Umeå,Otter 5,Pine,tablet", 2, 10, 1),
            _message("lamp-b,igor,2025-02-01T00:02:00Z,/lamps,SE,Lund,Heron 2,Moss,desktop", 0, 20, 2),
            _message("moved,rosa,2025-02-01T00:03:00Z,/help,PT,Porto,Otter 5,Pine,watch", 2, 11, 3),
            _message("moved,rosa,2025-02-01T00:03:00Z,/search,PT,Braga,Otter 5,Pine,watch", 0, 21, 4),
            _message("short,mei,x,/cart,FI,Oulu,Heron 2,Moss", 0, 22, 5),
            _message("long,mei,x,/cart,FI,Oulu,Heron 2,Moss,phone,more", 2, 12, 6),
            _message("blank,mei,x,/cart,,Oulu,Heron 2,Moss,phone", 2, 13, 7),
            _message('quoted,mei,x,/cart,FI,Oulu,"Edge, Legacy",Moss,phone', 2, 14, 8),
            _message(None, 2, 15, 9),
            _message(None, 2, 15, 9)]
    broken = list(_message("?,sam,x,/about,IE,Cork,Heron 2,Moss,phone", 0, 23, 10))
    broken[1] = b"\xff" + broken[1]
    msgs.append(tuple(broken))
    store = [("old", ("igor", None, "/terms"), None, ("Heron 1", "Moss", "desktop"))]
    dwell = [("lamp-a", 12.5), ("lamp-a", 12.5), ("lamp-b", None), ("moved", 4.0)]
    return write_tables(spark, {"click_messages": msgs, "click_store": store,
                                "dwell_times": dwell})


def test_decode_and_reject_cases(spark, click_root):
    dec = {r["click_id"]: r for r in P.click_decode(spark, click_root).collect()}
    assert set(dec) == {"lamp-a", "lamp-b", "moved", "long", "blank", "quoted", "\ufffd?"}
    assert dec["long"]["device"] == "phone"
    assert dec["blank"]["country"] == ""
    assert (dec["quoted"]["browser"], dec["quoted"]["os"], dec["quoted"]["device"]) == \
        ('"Edge', ' Legacy"', "Moss")
    rej = {(r["partition"], r["offset"]): (r["reason"], r["field_count"])
           for r in P.click_rejects(spark, click_root).collect()}
    assert rej == {(0, 22): ("too_few_fields", 8), (2, 15): ("null_payload", None)}


def test_latest_version_wins_in_the_rollup(spark, click_root):
    from gaugeline.operators import clicks as ck
    from gaugeline.sources.tables import read_table
    final = ck.final_clicks(read_table(spark, click_root, "click_store"),
                            read_table(spark, click_root, "click_messages"))
    moved = final.where("click_id = 'moved'").first()
    assert (moved["url"], moved["country"]) == ("/search", "PT")
    clicks = ck.with_dwell(final, read_table(spark, click_root, "dwell_times"))
    rows = {(r["url"], r["country"]): (r["num_clicks"], r["num_unique_users"], r["avg_time_spent"])
            for r in ck.rollup(clicks, ["url", "country"]).collect()}
    assert ("/help", "PT") not in rows
    assert rows[("/lamps", "SE")] == (2, 2, 12.5)
    assert rows[("/search", "PT")] == (1, 1, 4.0)
    assert rows[("/terms", None)] == (1, 1, None)


def test_publish_round_trips_through_decode(spark, click_root):
    from gaugeline.operators import messages as msg
    published = P.click_publish(spark, click_root)
    back = msg.decode(published.withColumns({"partition": F.lit(0), "offset": F.lit(0),
                                             "timestamp": F.current_timestamp()}))
    row = back.first()
    assert (row["click_id"], row["user_id"], row["timestamp"], row["country"]) == \
        ("old", "igor", "", "")
    assert bytes(published.first()["key"]) == b"old"
