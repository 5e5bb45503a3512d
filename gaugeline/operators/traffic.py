"""Tell users who click like machines from people, without any labels.

A user is described by how they click: how often on a day of theirs, at how many
hours of the day, how even their pauses are, and how often they come back to the same
pages.  The population itself says what is usual: its median and its spread.  Machines
lie far outside in several respects at once, so one heavy habit alone is not enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.readings import previous_time

HABITS = ("rate", "hours", "evenness", "repetition")
#: Median absolute deviations of normal values times this are standard deviations.
_TO_DEVIATION = 1.4826


def habits(clicks: DataFrame) -> DataFrame:
    """One row per ``user_id`` with their habits, from clicks with ``at`` and ``url``.

    Clicks of one instant count as one visit.  Pauses are found within hours and
    joined across them, so a user with a third of all clicks is not one task.
    """
    user = (clicks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("url").alias("_urls"),
        F.count_distinct(F.to_date("at")).alias("_days"), F.count_distinct(F.hour("at")).alias("_hours")))
    times = previous_time(clicks.select("user_id", "at").distinct(), "user_id", "at", "hour")
    pause = F.log1p((F.unix_micros("at") - F.unix_micros("prev")) / 1e6)
    even = (times.where("prev is not null").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("_pauses"), F.stddev_pop(pause).alias("_spread")))
    # Few pauses say little: their spread is drawn towards that of no pattern at all.
    spread = (F.coalesce(F.col("_spread") * F.col("_pauses"), F.lit(0.0)) + 20.0) / (F.coalesce("_pauses", F.lit(0)) + 10)
    pages = F.greatest("_urls", F.lit(1))  # clicks without any URL are all on one unknown page
    return user.join(even, "user_id", "left").select(
        "user_id", "clicks", F.log(F.col("clicks") / F.col("_days")).alias("rate"),
        F.col("_hours").cast("double").alias("hours"), (-spread).alias("evenness"),
        F.log(F.col("clicks") / pages).alias("repetition"))


def usual_habits(users: DataFrame) -> dict[str, tuple[float, float]]:
    """Median and deviation of each habit over all users: eight numbers, however many there are."""
    middle = users.agg(*[F.percentile_approx(h, 0.5, 10_000).alias(h) for h in HABITS]).first()
    if middle[0] is None:
        return dict.fromkeys(HABITS, (0.0, 1.0))
    spread = users.agg(*[F.percentile_approx(F.abs(F.col(h) - middle[h]), 0.5, 10_000).alias(h)
                         for h in HABITS]).first()
    # A habit that most users share exactly still needs some distance to stand out.
    return {h: (middle[h], max(_TO_DEVIATION * spread[h], 0.25)) for h in HABITS}


def with_automated(users: DataFrame, usual: dict[str, tuple[float, float]], limit: float = 3.0) -> DataFrame:
    """Add ``distance``, how far a user's habits exceed the usual, and ``automated``.

    It is the mean over all habits but the most extreme one, in standard deviations; a
    habit counts for at most twice the limit.
    """
    far = [F.least(F.greatest((F.col(h) - middle) / spread, F.lit(0.0)), F.lit(2 * limit))
           for h, (middle, spread) in usual.items()]
    return users.withColumn("distance", (sum(far[1:], far[0]) - F.greatest(*far)) / (len(far) - 1)).withColumn(
        "automated", F.col("distance") >= limit)
