"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from gaugeline.llm import ngram_join
from gaugeline.operators.graph import connected_components


def brute_force(rows):
    """Shingle counts and components of (doc_id, text) rows, all pairs compared."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = [r[0] for r in rows]
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= (least[i], least[j]) != (low, low)
            least[i] = least[j] = low
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, least))


def made_up_rows(seed, n):
    """Random texts made up for the test: families of edited copies, shared passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(30))
    family = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "One", "one two three", "a b c d e", "A b\tc d  e", "a b c d e f"]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.4:  # near copies whose distances lie around the threshold
            words = [word() if rng.random() < 0.03 else w for w in family]
        elif kind < 0.6 and len(texts) > 20:
            words = (rng.choice(texts[9:]) or "x").split(" ")
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.randrange(1, 120))]
            if rng.random() < 0.5:
                words += passage.split(" ")
        texts.append(" ".join(words))
    ids = rng.sample(range(10 * n), n)
    return list(zip(ids, texts))


def found(spark, rows, parts=5):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    return sorted(tuple(r) for r in ngram_join.similar_components(docs).collect())


def test_equals_all_pairs(spark):
    rows = made_up_rows(1, 500)
    assert found(spark, rows) == brute_force(rows)


def test_equals_all_pairs_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 40)
    monkeypatch.setattr(ngram_join, "SHINGLES_PER_BUCKET", 3000)
    rows = made_up_rows(2, 400)
    assert found(spark, rows) == brute_force(rows)


def test_bridged_families_in_small_blocks(spark, monkeypatch, tmp_path):
    # Runs of 100 numbers, linked if they start at most 14 apart. Sets 1 to 3 are the largest
    # family until 4 to 9 are found; only the link of 3 and 9 joins the two.
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 2)
    starts = [0, 1, 14, 42, 41, 43, 44, 45, 28]
    rows = [(i, np.arange(s, s + 100, dtype=np.uint64).tobytes()) for i, s in enumerate(starts, 1)]
    dense = spark.createDataFrame(rows, "set long, shingles binary")
    labels = connected_components(ngram_join._dense_links(dense, str(tmp_path))).collect()
    assert {r.node: r.label for r in labels} == dict.fromkeys(range(1, 10), 1)


def test_odd_rows(spark):
    assert found(spark, []) == []
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "A B C D E F")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"set": F.lit(1), "n": F.lit(2), "a": F.lit("x")})
    got = sorted((tuple(r) for r in ngram_join.similar_components(docs).collect()), key=str)
    assert got == sorted([(3, 2, 2), (3, 2, 2), (None, 2, 2), (None, 0, None), (2, 2, 2)], key=str)


def test_very_long_text(spark):
    words = [str(i * 7919 % 1000003) for i in range(300_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-20_000])), (3, "x" * 3_000_000)]
    assert found(spark, rows, 2) == [(1, 299_996, 1), (2, 279_996, 1), (3, 1, 3)]
