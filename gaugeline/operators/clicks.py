"""Operators over decoded clicks and the keyed click store.

A *click* here is one row per click id with the eight text fields
(``schemas.CLICK_LEAVES``).  Group keys are compared as exact text and a null
key forms its own group, as ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions import payload
from gaugeline.operators import messages as msg
from gaugeline.operators.stats import exact_median
from gaugeline.schemas import CLICK_FAMILIES, CLICK_LEAVES


# --- the store -----------------------------------------------------------------

def flatten_store(store: DataFrame) -> DataFrame:
    """The store as click_id plus eight leaves; a null family gives null leaves."""
    return store.select("click_id", *[F.col(f"{fam}.{leaf}").alias(leaf)
                                      for fam, leaves in CLICK_FAMILIES.items()
                                      for leaf in leaves])


def apply_latest(store_flat: DataFrame, latest: DataFrame) -> DataFrame:
    """Store rows replaced by the latest message of their click id, if any.

    The anti-join keeps untouched clicks; AQE broadcasts the batch side when
    its runtime size is under the broadcast threshold.
    """
    replaced = latest.select("click_id", *CLICK_LEAVES)
    kept = store_flat.join(latest.select("click_id"), "click_id", "left_anti")
    return kept.unionByName(replaced)


def final_clicks(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Flat clicks of the store after ingesting every valid message."""
    latest = msg.latest_per_click(msg.decode(messages))
    return apply_latest(flatten_store(store), latest)


def store_changes(store: DataFrame, latest_with_versions: DataFrame) -> DataFrame:
    """What an ingest does to each click id: insert, update or unchanged.

    A null stored leaf counts equal to an empty field.
    """
    flat = flatten_store(store)
    l, s = latest_with_versions.alias("l"), flat.alias("s")
    same = F.lit(True)
    for leaf in CLICK_LEAVES:
        same = same & (F.coalesce(F.col(f"s.{leaf}"), F.lit("")) == F.col(f"l.{leaf}"))
    action = (F.when(F.col("s.click_id").isNull(), F.lit("insert"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("update")))
    return (l.join(s, F.col("l.click_id") == F.col("s.click_id"), "left")
            .select(F.col("l.click_id").alias("click_id"), action.alias("action"),
                    F.col("l.versions").alias("versions")))


# --- dwell times and rollups -----------------------------------------------------

def dwell_per_click(dwell_times: DataFrame) -> DataFrame:
    """One dwell row per click id; repeated rows are identical copies."""
    return dwell_times.dropDuplicates(["click_id"])


def with_dwell(clicks: DataFrame, dwell_times: DataFrame) -> DataFrame:
    """Attach ``time_spent`` (null when the click has no dwell row)."""
    return clicks.join(dwell_per_click(dwell_times), "click_id", "left")


def rollup(clicks: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Clicks, exact unique users and mean time spent per group.

    ``count_distinct`` is rewritten by Spark into a two-level aggregate on
    (keys, user_id) then keys, both with map-side combine, so a hot URL does
    not pile its users into one task.
    """
    return clicks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_clicks"),
        F.count_distinct("user_id").alias("num_unique_users"),
        F.avg("time_spent").alias("avg_time_spent"))


def group_doc_id(*keys: str) -> Column:
    """Stable text id of a group: SHA-256 of its keys as JSON.

    ``to_json`` drops null fields, so a null key and an empty key differ.
    """
    return F.sha2(F.to_json(F.struct(*keys)), 256)


def reject_summary(messages: DataFrame) -> DataFrame:
    """Valid and rejected counts per partition and status.

    Landed copies are first folded to one row per message with their landing
    count, so every later step works on distinct messages.
    """
    per_message = (msg.with_status(messages)
                   .groupBy("topic", "partition", "offset", "status")
                   .agg(F.count(F.lit(1)).alias("_landed")))
    return per_message.groupBy("partition", "status").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_landed").alias("landed_rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def replay_versions(decoded: DataFrame) -> DataFrame:
    """Click ids with at least two valid messages and how they differ."""
    from gaugeline.schemas import CLICK_FIELDS
    return (decoded.groupBy("click_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(*[F.col(c) for c in CLICK_FIELDS]).alias("distinct_payloads"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
        F.count_distinct("partition").alias("partitions"))
        .where(F.col("messages") >= 2))


def top_per_group(counts: DataFrame, group: str, item: str, metric: str,
                  k: int, place: str = "place") -> DataFrame:
    """The ``k`` highest ``metric`` items per group, ties to the smaller item.

    A ``row_number() <= k`` filter becomes a WindowGroupLimit: each map task
    keeps only its local top ``k`` per group before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(metric).desc(),
                                          F.col(item).asc_nulls_first())
    return (counts.withColumn(place, F.row_number().over(w))
            .where(F.col(place) <= k))


def share_of_total(groups: DataFrame, metric: str, alias: str = "share") -> DataFrame:
    """Each group's ``metric`` divided by the sum over all groups.

    The total is a scalar subquery, computed once and inlined, so no single
    window partition has to hold every group.
    """
    total = groups.select(F.sum(metric)).scalar()
    return groups.withColumn(alias, F.col(metric) / total)


def dwell_distribution(clicks_with_dwell: DataFrame) -> DataFrame:
    """Per URL: count, mean, exact median, min and max of non-null dwell."""
    valued = clicks_with_dwell.where(F.col("time_spent").isNotNull())
    stats = valued.groupBy("url").agg(
        F.count(F.lit(1)).alias("clicks_with_dwell"),
        F.avg("time_spent").alias("avg_seconds"),
        F.min("time_spent").alias("min_seconds"),
        F.max("time_spent").alias("max_seconds"))
    med = exact_median(valued, ["url"], "time_spent", "median_seconds")
    joined = stats.join(med, stats["url"].eqNullSafe(med["url"]), "left")
    return joined.select(stats["url"], "clicks_with_dwell", "avg_seconds",
                         "median_seconds", "min_seconds", "max_seconds")


def event_lag(decoded: DataFrame) -> DataFrame:
    """Per broker hour: messages, unparsed event times, late ones and max lag."""
    ev = payload.event_time(F.col("timestamp"))
    lag = payload.seconds_between(ev, F.col("broker_time"))
    return (decoded.select(F.date_trunc("hour", "broker_time").alias("hour"),
                           ev.alias("_ev"), lag.alias("_lag"))
            .groupBy("hour").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("_ev").isNull()).alias("unparsed"),
                F.count_if(F.col("_lag") > 3600).alias("late"),
                F.max("_lag").alias("max_lag_seconds")))


def sessionize(clicks: DataFrame, user: str, ts: str, gap_seconds: int,
               chunk: str = "hour") -> DataFrame:
    """Assign each click the start of its session (``session_start``).

    A session ends when the next click comes more than ``gap_seconds`` after
    the previous one.  Rows are windowed per (user, ``chunk`` of time) rather
    than per user, so a bot user's clicks spread over many tasks; the first
    row of each chunk takes its predecessor from the previous chunk's summary.
    """
    c = clicks.withColumn("_chunk", F.date_trunc(chunk, ts))
    in_chunk = Window.partitionBy(user, "_chunk").orderBy(ts)
    c = c.withColumn("_prev", F.lag(ts).over(in_chunk))
    over_chunks = Window.partitionBy(user).orderBy("_chunk")
    bounds = (c.groupBy(user, "_chunk").agg(F.max(ts).alias("_last"))
              .withColumn("_prev_last", F.lag("_last").over(over_chunks))
              .drop("_last"))
    c = c.join(bounds, [user, "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    starts = prev.isNull() | (payload.seconds_between(prev, F.col(ts)) > gap_seconds)
    c = c.withColumn("_start", F.when(starts, F.col(ts)))
    # A range frame, so clicks of one instant share a session in whatever order they come.
    running = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("_chunk_start", F.max("_start").over(running))
    carried = (c.groupBy(user, "_chunk").agg(F.max("_start").alias("_last_start"))
               .withColumn("_carry", F.last("_last_start", ignorenulls=True).over(
                   over_chunks.rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_last_start"))
    c = c.join(carried, [user, "_chunk"])
    return (c.withColumn("session_start", F.coalesce("_chunk_start", "_carry"))
            .drop("_chunk", "_prev", "_prev_last", "_start", "_chunk_start", "_carry"))


def transitions(clicks: DataFrame, session: list[str], order: list[str], page: str) -> DataFrame:
    """Each click's step to the next one of its session, and each session's entry step.

    Returns the ``session`` columns, ``from_<page>`` and ``to_<page>``; a session enters
    from null and leaves to null.  ``order`` begins with a timestamp.  Clicks are ordered
    within hours of a session; an hour's last click is followed by the first one of the
    next hour with clicks, so a visitor who never stops is spread over many tasks.
    """
    c = clicks.withColumn("_hour", F.date_trunc("hour", order[0]))
    within = Window.partitionBy(*session, "_hour").orderBy(*order)
    hours = Window.partitionBy(*session).orderBy("_hour")
    first = (c.groupBy(*session, "_hour").agg(F.min(F.struct(*order, page))[page].alias("_first"))
             .withColumns({"_then": F.lead("_first").over(hours), "_entry": F.lag("_first").over(hours).isNull()}))
    c = c.withColumns({"_next": F.lead(page).over(within), "_place": F.row_number().over(within)})
    c = c.join(first, [*session, "_hour"])
    leave = F.struct(F.col(page).alias("a"), F.coalesce("_next", "_then").alias("b"))
    enter = F.struct(F.lit(None).cast("string").alias("a"), F.col(page).alias("b"))
    steps = F.when(F.col("_entry") & (F.col("_place") == 1), F.array(enter, leave)).otherwise(F.array(leave))
    return c.select(*session, F.explode(steps).alias("_s")).select(
        *session, F.col("_s.a").alias(f"from_{page}"), F.col("_s.b").alias(f"to_{page}"))


def retention(clicks: DataFrame, user: str, ts: str) -> DataFrame:
    """Weekly cohorts: users by the Monday of their first click, and those back in later weeks.

    A user's clicks shrink to a set of weeks, one element a week, so neither a
    busy user nor a self-join costs anything.
    """
    weeks = clicks.groupBy(user).agg(F.collect_set(F.to_date(F.date_trunc("week", ts))).alias("_weeks"))
    weeks = weeks.withColumn("cohort_week", F.array_min("_weeks"))
    number = (F.date_diff(F.col("_week"), F.col("cohort_week")) / 7).cast("long")
    active = (weeks.select("cohort_week", F.explode("_weeks").alias("_week"))
              .groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week_number", size.alias("cohort_users"), "active_users")
