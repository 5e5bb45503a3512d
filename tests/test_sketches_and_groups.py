"""Approximate jobs stay within their bounds; groups match a brute-force union-find."""

import collections

import pytest
from pyspark.sql import functions as F

from gaugeline.operators.sketches import heavy_hitters
from gaugeline.operators.stats import exact_median
from gaugeline.plans import clicks as P
from gaugeline.plans import meters as M
from gaugeline.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_unique_users_within_bound(spark, request, scale):
    root = request.getfixturevalue(scale)
    approx = P.approx_unique_users(spark, root)
    final = P._final_clicks(spark, root).groupBy("url", "country").agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = approx.join(final, approx["url"].eqNullSafe(final["url"])
                    & approx["country"].eqNullSafe(final["country"]))
    bad = j.where((F.abs(F.col("approx_unique_users") - F.col("exact")) > 0.05 * F.col("exact") + 2)
                  | (F.col("num_clicks") != F.col("n")))
    assert bad.count() == 0
    assert approx.count() == final.count()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, scale):
    root = request.getfixturevalue(scale)
    clicks = P._final_clicks(spark, root)
    n = clicks.count()
    exact = {r["url"]: r["c"] for r in clicks.groupBy("url").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["url"]: r["est_clicks"] for r in P.approx_top_urls(spark, root).collect()}
    for url, c in exact.items():
        if c >= 0.01 * n:
            assert url in got
    for url, est in got.items():
        assert exact[url] >= 0.005 * n
        assert abs(est - exact[url]) <= 0.001 * n


def test_heavy_hitters_among_many_values(spark):
    # Made-up values: one rare value in each of 50,000 rows, and three common ones, null included.
    rare = spark.range(50_000).select(F.concat(F.lit("rare"), "id").alias("v"))
    often = spark.createDataFrame([("a", 3000), (None, 2000), ("b", 100)], "v string, n int")
    df = rare.union(often.select("v", F.explode(F.sequence(F.lit(1), "n"))).select("v")).repartition(9)
    got = dict(heavy_hitters(df, "v", 0.01, 0.001).collect())
    assert got.keys() == {"a", None} and abs(got["a"] - 3000) <= 55 and got[None] == 2000
    assert heavy_hitters(df.limit(0), "v", 0.01, 0.001).isEmpty()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_slice_quantiles_rank_error(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {(r["point_id"], r["day"]): r for r in M.approx_slice_quantiles(spark, root).collect()}
    rows = (read_table(spark, root, "readings")
            .where(F.col("value").isNotNull() & ~F.isnan("value"))
            .select("point_id", F.to_date("capture_date").alias("day"), "value").collect())
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["point_id"], r["day"])].append(r["value"])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "approx_median"), (0.95, "approx_p95")):
            est = got[key][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (key, est)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_exact_median_matches_python(spark):
    # Made-up groups for the test: one hot group, ties, a null key, a single row.
    rows = ([("hot", float(i % 97)) for i in range(5001)] + [("even", 1.0), ("even", 4.0)]
            + [(None, 3.0), (None, 3.0), (None, 9.0)] + [("one", 7.5), ("nulls", None)])
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k and v is not None)
        if vals:
            m = len(vals)
            want[k] = (vals[(m - 1) // 2] + vals[m // 2]) / 2
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_share_groups_match_union_find(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {r["container_id"]: (r["group_id"], r["group_size"])
           for r in M.meter_share_groups(spark, root).collect()}
    meters = read_table(spark, root, "meters").collect()
    pm = M.point_map_of(spark, root).where("point_id IS NOT NULL").collect()
    parent = {m["container_id"]: m["container_id"] for m in meters}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_node = collections.defaultdict(set)
    for r in pm:
        by_node[("p", r["point_id"])].add(r["container_id"])
    for m in meters:
        if m["well_id"] is not None:
            by_node[("w", m["well_id"])].add(m["container_id"])
    for ids in by_node.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    roots = {m: find(m) for m in parent}
    sizes = collections.Counter(roots.values())
    want = {m: (r, sizes[r]) for m, r in roots.items()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reading_dedup(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(M.reading_dedup(spark, root), M.READING_DEDUP_SQL, root)
