"""Connected components against a plain union-find."""

import random

from gaugeline.operators.graph import connected_components


def labels_of(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {(x, root(x)) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(-40, 60)]
    star = [(1000, i) for i in range(1001, 1100)]
    mixed = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)]
    edges = [e for e in chain + star + mixed if e[0] != e[1]]
    got = connected_components(spark.createDataFrame(edges + edges[:9] + [(7, 7)], "a long, b long"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == labels_of(edges)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
