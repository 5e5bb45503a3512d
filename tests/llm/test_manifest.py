"""Merkle manifests against a plain version that holds all rows."""

from hashlib import sha256

import pytest

from gaugeline.llm import manifest


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str], width: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + width]) for i in range(0, len(levels[-1]), width)])
    return levels


def _plain(rows: list[tuple], width: int) -> list[tuple]:
    """(key, leaf, subroot, root, proof, folded root) of rows (key, tree, digest, current)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_levels([r[2] for r in groups[name]], width) for name in names]
    top = _levels([tree[-1][0] for tree in trees], width)
    found = []
    for i, name in enumerate(names):
        for j, (key, _, leaf, now) in enumerate(groups[name]):
            siblings = []
            for levels, at in ((trees[i], j), (top, i)):
                for level in levels[:-1]:
                    run, slot = level[at // width * width:][:width], at % width
                    siblings += run[:slot] + run[slot + 1:]
                    now = _hash(*run[:slot], now, *run[slot + 1:])
                    at //= width
            found.append((key, leaf, trees[i][-1][0], top[-1][0], _hash(*siblings), now))
    return found


@pytest.mark.parametrize("width, block", [(2, 8), (3, 9), (2, 4096)])
def test_equals_the_plain_version(spark, monkeypatch, width, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    rows = [(i, ["b", "a", None, "", "é"][0 if i % 3 else i % 5], _hash(str(i)), _hash(str(i), "x" * (i % 4 == 0)))
            for i in range(70)]
    rows += [(5, "b", _hash("5"), _hash("5")), (5, "b", _hash("other"), _hash("5")), (None, "a", _hash("-"), _hash("-"))]
    table = spark.createDataFrame(rows, "key long, tree string, digest string, current string")
    got = [tuple(r) for r in manifest.check_rows(table, width).collect()]
    assert sorted(got, key=str) == sorted(_plain(rows, width), key=str)


def test_one_row_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a", "d", "e")], "key long, tree string, digest string, current string")
    assert [tuple(r) for r in manifest.check_rows(rows).collect()] == [(1, "d", "d", "d", _hash(), "e")]
    assert manifest.check_rows(rows.limit(0)).count() == 0


def test_row_digest_tells_null_from_text(spark):
    row = spark.range(1).selectExpr("'-' a", "cast(null as string) b", "'é' c", "12 d").select(
        manifest.row_digest("a", "b", "c", "d")).first()
    assert row[0] == _hash("1:--2:é2:12")
