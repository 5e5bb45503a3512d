"""Conversation repair against a search over all edits. All turns are made up."""

import heapq
import random
from hashlib import sha256

import pytest

from gaugeline.llm.conversations import repair, summary

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen, faults = set(), ""
    for turn in turns:
        text = turn[1].strip(" \t\n\v\f\r")
        faults += "b" if not text else "d" if turn in seen else "." if text[-1] in ".!?" else "t"
        seen.add(turn)
    return faults


def _search(turns, faults):
    """Cost, edits and result of the cheapest repair, alphabetically first."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, audit, out
        if (at, state) in done:
            continue
        done.add((at, state))
        due = DUE[state]
        heapq.heappush(heap, (cost + 5, audit + "I", at, due, (*out, (NAMES[due], ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, out))
            if fault not in "bd":
                cost += 5 * (fault == "t")
                heapq.heappush(heap, (cost + 1, audit + "R", at + 1, due, (*out, (NAMES[due], text))))
                if role[:1] == due or role[:1] == "s" and not state:
                    heapq.heappush(heap, (cost, audit + "K", at + 1, role[:1], (*out, turns[at])))


def _expected(turns):
    faults = _faults(turns)
    cost, audit, out = _search(turns, faults)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    return (*(faults.count(f) for f in "bdt"), illegal, cost, audit, digest)


def _turns(rng, n):
    """Mostly alternating turns with every kind of fault."""
    roles = [("user", "assistant")[i % 2] for i in range(n)]
    roles = [rng.choice(["user", "assistant", "system", "tool", ""]) if rng.random() < 0.15 else r for r in roles]
    return [(role, rng.choice(["", " \n", "same.", f"{i} cut", *[f"turn {i}."] * 12])) for i, role in enumerate(roles)]


@pytest.mark.parametrize("chunk", [3, 500])
def test_equals_a_search_over_all_edits(spark, chunk):
    rng = random.Random(8)
    talks = {i: _turns(rng, rng.randrange(1, 12)) for i in range(150)}
    talks[500] = _turns(rng, 900)  # goes on over several chunks and tasks
    talks[501] = [("user" if i % 2 else "assistant", f"{i}!") for i in range(301)]  # no fault that ends a guess
    rows = [(conv, i, role, text, "x") for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")
        got = {r.conv_id: tuple(r)[1:] for r in summary(repair(table, chunk)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        assert got[conv] == _expected(turns), conv


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got, = summary(repair(table)).collect()
    assert tuple(got)[1:] == _expected([("", ""), ("user", "Hi."), ("user", "Hi.")])
    assert summary(repair(table.limit(0))).count() == 0
