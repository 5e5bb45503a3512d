"""Batch click jobs over a folder of tables (``<root>/<name>.parquet``).

Each public function takes ``(spark, root)`` and returns a lazy DataFrame.
Constants ending in ``_SQL`` state the same result in DuckDB SQL over views
named like the tables; the test suite compares both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions import payload
from gaugeline.operators import clicks as ck
from gaugeline.operators import messages as msg
from gaugeline.operators import traffic
from gaugeline.operators.sketches import heavy_hitters
from gaugeline.schemas import CLICK_FIELDS
from gaugeline.session import new_workspace
from gaugeline.sources.tables import read_table

#: Topic that stored clicks are published to.
CLICK_TOPIC = "site-clicks"
#: Inactivity that ends a user session.
SESSION_GAP_SECONDS = 30 * 60
#: Lag beyond which a click event counts as late.
LATE_SECONDS = 3600


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.dedup_messages(read_table(spark, root, "click_messages"))


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return msg.decode(_messages(spark, root))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid message of each click; landed copies cannot change a maximum."""
    return msg.latest_per_click(msg.decode(read_table(spark, root, "click_messages")))


def _final_clicks(spark: SparkSession, root: str) -> DataFrame:
    return ck.final_clicks(read_table(spark, root, "click_store"),
                           read_table(spark, root, "click_messages"))


# DuckDB building blocks shared by the statements below.
_VALID_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_messages),
s AS (SELECT *, string_split(decode(value), ',') AS parts FROM m),
d AS (
  SELECT "partition", "offset", "timestamp" AS broker_time,
         parts[1] AS click_id, parts[2] AS user_id, parts[3] AS "timestamp",
         parts[4] AS url, parts[5] AS country, parts[6] AS city,
         parts[7] AS browser, parts[8] AS os, parts[9] AS device
  FROM s WHERE value IS NOT NULL AND len(parts) >= 9)
"""

_LATEST_SQL = _VALID_SQL + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY click_id
                                 ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM d) WHERE rn = 1)
"""

_FINAL_SQL = _LATEST_SQL + """,
store AS (
  SELECT click_id, click_data.user_id AS user_id, click_data."timestamp" AS "timestamp",
         click_data.url AS url, geo_data.country AS country, geo_data.city AS city,
         user_agent_data.browser AS browser, user_agent_data.os AS os,
         user_agent_data.device AS device FROM click_store),
clicks AS (
  SELECT * FROM store WHERE click_id NOT IN (SELECT click_id FROM latest)
  UNION ALL
  SELECT click_id, user_id, "timestamp", url, country, city, browser, os, device FROM latest),
dwell AS (SELECT DISTINCT click_id, time_spent FROM dwell_times)
"""


# --- decoding ----------------------------------------------------------------------

def message_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop the repeated rows that at-least-once landing leaves behind."""
    return _messages(spark, root)


MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM click_messages
"""


def click_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every valid click message as its nine named text fields."""
    return _decoded(spark, root)


CLICK_DECODE_SQL = _VALID_SQL + "SELECT * FROM d"


def click_rejects(spark: SparkSession, root: str,
                  quarantine: str | None = None) -> DataFrame:
    """Quarantine undecodable messages with the reason; returns what was written.

    Each run writes a new ``run=...`` folder inside ``quarantine`` and never
    replaces earlier runs.
    """
    out = f"{quarantine or new_workspace(spark, 'click-quarantine')}/run={uuid.uuid4().hex}"
    msg.rejects(_messages(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


CLICK_REJECTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_messages),
s AS (SELECT *, string_split(decode(value), ',') AS parts FROM m)
SELECT "partition", "offset", value,
       CASE WHEN value IS NULL THEN 'null_payload' ELSE 'too_few_fields' END AS reason,
       CAST(len(parts) AS INTEGER) AS field_count
FROM s WHERE value IS NULL OR len(parts) < 9
"""


def click_families(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages in the stored layout: key plus three column families."""
    return msg.to_families(_decoded(spark, root).drop("broker_time"))


CLICK_FAMILIES_SQL = _VALID_SQL + """
SELECT "partition", "offset", click_id,
       {'user_id': user_id, 'timestamp': "timestamp", 'url': url} AS click_data,
       {'country': country, 'city': city} AS geo_data,
       {'browser': browser, 'os': os, 'device': device} AS user_agent_data
FROM d
"""


def click_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid message per click id, as one batch's upsert keeps it."""
    return _latest(spark, root)


CLICK_LATEST_SQL = _LATEST_SQL + """
SELECT click_id, "partition", "offset", broker_time, user_id, "timestamp", url,
       country, city, browser, os, device FROM latest
"""


def click_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid and rejected message counts per partition and status."""
    return ck.reject_summary(read_table(spark, root, "click_messages"))


CLICK_REJECT_SUMMARY_SQL = """
WITH s AS (SELECT *, string_split(decode(value), ',') AS parts FROM click_messages),
t AS (SELECT *, CASE WHEN value IS NULL THEN 'null_payload'
                     WHEN len(parts) < 9 THEN 'too_few_fields' ELSE 'valid' END AS status FROM s)
SELECT "partition", status,
       count(DISTINCT (topic, "offset")) AS messages, count(*) AS landed_rows,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM t GROUP BY "partition", status
"""


def click_replay_versions(spark: SparkSession, root: str) -> DataFrame:
    """Click ids sent more than once: versions, distinct payloads, time span."""
    return ck.replay_versions(_decoded(spark, root))


CLICK_REPLAY_VERSIONS_SQL = _VALID_SQL + """
SELECT click_id, count(*) AS messages,
       count(DISTINCT (click_id, user_id, "timestamp", url, country, city, browser, os, device)) AS distinct_payloads,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time,
       count(DISTINCT "partition") AS partitions
FROM d GROUP BY click_id HAVING count(*) >= 2
"""


def click_event_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late click events reach the topic, per broker hour."""
    return ck.event_lag(_decoded(spark, root))


_EVENT_TIME_SQL = r"""CASE
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
        THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMP
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')::TIMESTAMP
      WHEN regexp_full_match("timestamp", '\d+') AND try_cast("timestamp" AS BIGINT) IS NOT NULL
        THEN make_timestamp(try_cast("timestamp" AS BIGINT) * 1000)
    END"""

CLICK_EVENT_LAG_SQL = _VALID_SQL + r""",
e AS (
  SELECT date_trunc('hour', broker_time) AS hour, broker_time,
""" + _EVENT_TIME_SQL + r""" AS ev
  FROM d)
SELECT hour, count(*) AS messages, count(*) FILTER (WHERE ev IS NULL) AS unparsed,
       count(*) FILTER (WHERE epoch_us(broker_time::TIMESTAMP) - epoch_us(ev) > 3600000000) AS late,
       max((epoch_us(broker_time::TIMESTAMP) - epoch_us(ev)) / 1e6) AS max_lag_seconds
FROM e GROUP BY hour
"""


def click_publish(spark: SparkSession, root: str, topic_dir: str | None = None,
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Publish every stored click as a keyed message in the payload format.

    With ``fmt="kafka"`` and broker options the messages go to a live topic;
    by default they are written in the message layout to ``topic_dir``.
    Returns the published messages read back from a folder sink.
    """
    store = ck.flatten_store(read_table(spark, root, "click_store"))
    from gaugeline.functions.payload import encode
    out = store.select(
        F.col("click_id").cast("binary").alias("key"),
        encode([F.col(c) for c in CLICK_FIELDS]).alias("value"),
        F.lit(CLICK_TOPIC).alias("topic"))
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
        return out
    # A topic only grows: publishing appends to the folder.
    path = f"{topic_dir or new_workspace(spark, 'click-topic')}/batch={uuid.uuid4().hex}"
    out.write.mode("errorifexists").format(fmt).options(**(options or {})).save(path)
    return spark.read.format(fmt).load(path)


CLICK_PUBLISH_SQL = """
SELECT encode(click_id) AS key,
       encode(concat_ws(',', coalesce(click_id, ''), coalesce(click_data.user_id, ''),
              coalesce(click_data."timestamp", ''), coalesce(click_data.url, ''),
              coalesce(geo_data.country, ''), coalesce(geo_data.city, ''),
              coalesce(user_agent_data.browser, ''), coalesce(user_agent_data.os, ''),
              coalesce(user_agent_data.device, ''))) AS value,
       'site-clicks' AS topic
FROM click_store
"""


# --- the store ---------------------------------------------------------------------

def click_store_flat(spark: SparkSession, root: str) -> DataFrame:
    """The keyed click store as a flat relation."""
    return ck.flatten_store(read_table(spark, root, "click_store"))


CLICK_STORE_FLAT_SQL = """
SELECT click_id, click_data.user_id AS user_id, click_data."timestamp" AS "timestamp",
       click_data.url AS url, geo_data.country AS country, geo_data.city AS city,
       user_agent_data.browser AS browser, user_agent_data.os AS os,
       user_agent_data.device AS device FROM click_store
"""


def click_store_changes(spark: SparkSession, root: str) -> DataFrame:
    """What one ingest does to each click: insert, update or unchanged."""
    latest = msg.latest_per_click(_decoded(spark, root), with_versions=True)
    return ck.store_changes(read_table(spark, root, "click_store"), latest)


CLICK_STORE_CHANGES_SQL = _LATEST_SQL + """,
v AS (SELECT click_id, count(*) AS versions FROM d GROUP BY click_id)
SELECT l.click_id,
  CASE WHEN s.click_id IS NULL THEN 'insert'
       WHEN coalesce(s.click_data.user_id, '') = l.user_id
        AND coalesce(s.click_data."timestamp", '') = l."timestamp"
        AND coalesce(s.click_data.url, '') = l.url
        AND coalesce(s.geo_data.country, '') = l.country
        AND coalesce(s.geo_data.city, '') = l.city
        AND coalesce(s.user_agent_data.browser, '') = l.browser
        AND coalesce(s.user_agent_data.os, '') = l.os
        AND coalesce(s.user_agent_data.device, '') = l.device THEN 'unchanged'
       ELSE 'update' END AS action,
  v.versions
FROM latest l JOIN v USING (click_id) LEFT JOIN click_store s ON s.click_id = l.click_id
"""


# --- rollups -----------------------------------------------------------------------

def click_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stored clicks by URL and country: clicks, unique users, mean dwell."""
    store = ck.flatten_store(read_table(spark, root, "click_store"))
    clicks = ck.with_dwell(store, read_table(spark, root, "dwell_times"))
    return ck.rollup(clicks, ["url", "country"])


CLICK_ROLLUP_SQL = """
WITH dwell AS (SELECT DISTINCT click_id, time_spent FROM dwell_times),
c AS (SELECT click_data.url AS url, geo_data.country AS country,
             click_data.user_id AS user_id, dwell.time_spent
      FROM click_store LEFT JOIN dwell USING (click_id))
SELECT url, country, count(*) AS num_clicks, count(DISTINCT user_id) AS num_unique_users,
       avg(time_spent) AS avg_time_spent
FROM c GROUP BY url, country
"""


def click_rollup_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily URL-by-country metrics of clicks that arrived on the topic."""
    latest = _latest(spark, root)
    clicks = ck.with_dwell(latest, read_table(spark, root, "dwell_times"))
    return ck.rollup(clicks, [F.to_date("broker_time").alias("day"), "url", "country"])


CLICK_ROLLUP_BY_DAY_SQL = _LATEST_SQL + """,
dwell AS (SELECT DISTINCT click_id, time_spent FROM dwell_times)
SELECT CAST(broker_time AS DATE) AS day, url, country, count(*) AS num_clicks,
       count(DISTINCT user_id) AS num_unique_users, avg(time_spent) AS avg_time_spent
FROM latest LEFT JOIN dwell USING (click_id) GROUP BY ALL
"""


def click_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and users per URL per hour of arrival of each click's latest message."""
    latest = _latest(spark, root)
    return latest.groupBy(F.date_trunc("hour", "broker_time").alias("hour"), "url").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


CLICK_HOURLY_TRAFFIC_SQL = _LATEST_SQL + """
SELECT date_trunc('hour', broker_time) AS hour, url, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM latest GROUP BY ALL
"""


def top_urls_by_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked URLs in each country of the ingested store."""
    counts = _final_clicks(spark, root).groupBy("country", "url").agg(
        F.count(F.lit(1)).alias("clicks"))
    return (ck.top_per_group(counts, "country", "url", "clicks", k)
            .select("country", F.col("place").cast("int"), "url", "clicks"))


TOP_URLS_BY_COUNTRY_SQL = _FINAL_SQL + """,
g AS (SELECT country, url, count(*) AS clicks FROM clicks GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY clicks DESC, url ASC NULLS FIRST) AS place FROM g)
SELECT country, CAST(place AS INTEGER) AS place, url, clicks FROM r WHERE place <= 10
"""


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: clicks, distinct URLs and distinct countries."""
    return (_final_clicks(spark, root).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("clicks"),
                F.count_distinct("url").alias("distinct_urls"),
                F.count_distinct("country").alias("distinct_countries")))


USER_ACTIVITY_SQL = _FINAL_SQL + """
SELECT user_id, count(*) AS clicks, count(DISTINCT url) AS distinct_urls,
       count(DISTINCT country) AS distinct_countries
FROM clicks WHERE user_id IS NOT NULL GROUP BY user_id
"""


def agent_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of clicks per browser, operating system and device."""
    groups = _final_clicks(spark, root).groupBy("browser", "os", "device").agg(
        F.count(F.lit(1)).alias("clicks"))
    return ck.share_of_total(groups, "clicks")


AGENT_MIX_SQL = _FINAL_SQL + """
SELECT browser, os, device, count(*) AS clicks,
       count(*) / (SELECT count(*) FROM clicks) AS share
FROM clicks GROUP BY ALL
"""


def city_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and unique users per country and city."""
    return _final_clicks(spark, root).groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("user_id").alias("unique_users"))


CITY_ROLLUP_SQL = _FINAL_SQL + """
SELECT country, city, count(*) AS clicks, count(DISTINCT user_id) AS unique_users
FROM clicks GROUP BY ALL
"""


def dwell_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of time spent per URL: count, mean, median, min, max."""
    clicks = ck.with_dwell(_final_clicks(spark, root), read_table(spark, root, "dwell_times"))
    return ck.dwell_distribution(clicks)


DWELL_BY_URL_SQL = _FINAL_SQL + """
SELECT url, count(*) AS clicks_with_dwell, avg(time_spent) AS avg_seconds,
       median(time_spent) AS median_seconds, min(time_spent) AS min_seconds,
       max(time_spent) AS max_seconds
FROM clicks JOIN dwell USING (click_id) WHERE time_spent IS NOT NULL GROUP BY url
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's clicks cut into sessions at gaps over 30 minutes."""
    clicks = _latest(spark, root).where(F.col("user_id") != "").select("user_id", "broker_time", "url")
    sessions = ck.sessionize(clicks, "user_id", "broker_time", SESSION_GAP_SECONDS)
    return sessions.groupBy("user_id", "session_start").agg(
        F.max("broker_time").alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("url").alias("distinct_urls"))


USER_SESSIONS_SQL = _LATEST_SQL + """,
c AS (SELECT user_id, broker_time, url,
        lag(broker_time) OVER (PARTITION BY user_id ORDER BY broker_time) AS prev
      FROM latest WHERE user_id <> ''),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR broker_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY broker_time ROWS UNBOUNDED PRECEDING) AS sid FROM c)
SELECT user_id, min(broker_time) AS session_start, max(broker_time) AS session_end,
       count(*) AS clicks, count(DISTINCT url) AS distinct_urls
FROM f GROUP BY user_id, sid
"""


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often one page follows another within a session, with entry and exit pages."""
    clicks = _latest(spark, root).where(F.col("user_id") != "").select(
        "user_id", "broker_time", "partition", "offset", "url")
    sessions = ck.sessionize(clicks, "user_id", "broker_time", SESSION_GAP_SECONDS)
    steps = ck.transitions(sessions, ["user_id", "session_start"], ["broker_time", "partition", "offset"], "url")
    return steps.groupBy("from_url", "to_url").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("user_id").alias("users"))


PAGE_TRANSITIONS_SQL = _LATEST_SQL + """,
c AS (SELECT *, lag(broker_time) OVER (PARTITION BY user_id ORDER BY broker_time) AS prev
      FROM latest WHERE user_id <> ''),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR broker_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY broker_time) AS sid FROM c),
n AS (SELECT user_id, url, lag(url) OVER w AS before, lead(url) OVER w AS after
      FROM f WINDOW w AS (PARTITION BY user_id, sid ORDER BY broker_time, "partition", "offset")),
steps AS (SELECT user_id, url AS from_url, after AS to_url FROM n
          UNION ALL SELECT user_id, NULL, url FROM n WHERE before IS NULL)
SELECT from_url, to_url, count(*) AS steps, count(DISTINCT user_id) AS users FROM steps GROUP BY ALL
"""


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who first clicked in a week come back in each later week."""
    clicks = _final_clicks(spark, root).where(F.col("user_id") != "").select(
        "user_id", payload.event_time(F.col("timestamp")).alias("at"))
    return ck.retention(clicks.where(F.col("at").isNotNull()), "user_id", "at")


USER_RETENTION_SQL = _FINAL_SQL + f""",
w AS (SELECT DISTINCT user_id, date_trunc('week', ev)::DATE AS week
      FROM (SELECT user_id, {_EVENT_TIME_SQL} AS ev FROM clicks WHERE user_id <> '') WHERE ev IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS BIGINT) AS week_number, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users
FROM w JOIN c USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL
"""


def automated_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and users of each URL, with and without users who click like machines.

    Clicks without a user or a readable time cannot be judged and count as people's.
    """
    at = payload.event_time(F.col("timestamp"))
    clicks = _final_clicks(spark, root).select("user_id", "url", at.alias("at"))
    users = traffic.habits(clicks.where("user_id != '' and at is not null"))
    machines = traffic.with_automated(users, traffic.usual_habits(users)).where("automated").select(
        "user_id", F.lit(True).alias("_machine"))
    person = F.col("_machine").isNull()
    return clicks.join(machines, "user_id", "left").groupBy("url").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"),
        F.count_if(person).alias("clicks_of_people"),
        F.count_distinct(F.when(person, F.col("user_id"))).alias("people"))


def approx_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and sketched distinct users per URL and country.

    A sketch grows with the users of its group (a relative error of 0.8% at its full
    16 KB), so many groups of few users need little memory.
    """
    user = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))  # a sketch passes over empty text
    return _final_clicks(spark, root).groupBy("url", "country").agg(
        F.count(F.lit(1)).alias("num_clicks"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user, F.lit(14))).alias("approx_unique_users"))


def approx_top_urls(spark: SparkSession, root: str, support: float = 0.01,
                    error: float = 0.001) -> DataFrame:
    """URLs taking at least ``support`` of all clicks, with sketched counts."""
    return heavy_hitters(_final_clicks(spark, root), "url", support, error)
