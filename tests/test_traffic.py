"""Users who click like machines stand out from people. All clicks are made up."""

import datetime as dt
import random

from gaugeline.operators import traffic
from gaugeline.plans import clicks as P


def _clicks():
    rng, start = random.Random(4), dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    for person in range(300):  # a few visits of some pages each, by day
        for _ in range(rng.randrange(1, 8)):
            at = start + dt.timedelta(days=rng.randrange(20), hours=rng.randrange(8, 22), minutes=rng.randrange(60))
            for _ in range(rng.randrange(1, 9)):
                yield f"person-{person}", f"/{rng.randrange(40)}", at
                at += dt.timedelta(seconds=rng.expovariate(1 / 60) + 1)
    for i in range(400):  # someone who reads a lot on one day, but like a person
        yield "fan", f"/{i}", start + dt.timedelta(hours=9, seconds=60 * i + rng.expovariate(1 / 60))
    for i in range(3000):  # every five minutes, day and night
        yield "poller", f"/{i % 3}", start + dt.timedelta(minutes=5 * i)
    for i in range(2000):  # uneven, but without a rest
        yield "crawler", f"/{rng.randrange(40)}", start + dt.timedelta(seconds=200 * i + rng.randrange(100))


def test_planted_machines_are_found_and_people_are_not(spark):
    users = traffic.habits(spark.createDataFrame(list(_clicks()), "user_id string, url string, at timestamp"))
    found = traffic.with_automated(users, traffic.usual_habits(users)).where("automated").collect()
    assert {r.user_id for r in found} == {"poller", "crawler"}


def test_a_user_without_any_url_has_habits_like_on_one_page(spark):
    at = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    clicks = [(user, url, at + dt.timedelta(minutes=i)) for user, url in (("no-url", None), ("one-url", "/")) for i in range(3)]
    users = traffic.habits(spark.createDataFrame(clicks, "user_id string, url string, at timestamp"))
    none, one = users.orderBy("user_id").collect()
    assert none[1:] == one[1:]


def test_no_users_and_totals(spark, sf001):
    none = spark.createDataFrame([], "user_id string, url string, at timestamp")
    users = traffic.habits(none)
    assert traffic.with_automated(users, traffic.usual_habits(users)).count() == 0
    rows = P.automated_traffic(spark, sf001).collect()
    assert sum(r.clicks for r in rows) == P._final_clicks(spark, sf001).count()
    assert all(r.clicks_of_people <= r.clicks and r.people <= r.users for r in rows)
    assert sum(r.clicks - r.clicks_of_people for r in rows) > 0
