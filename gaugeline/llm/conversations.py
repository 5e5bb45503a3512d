"""Repair the turn structure of conversations by the cheapest edits.

A good conversation is empty, or one system turn at most and then pairs of user and assistant
turns. Each turn is kept (K), given the role that is due (R, cost 1) or deleted (D, cost 2);
a user or assistant turn without text may be inserted anywhere (I, cost 5). Blank and repeated
turns must be deleted. A turn that ends without a full stop, question or exclamation mark is
cut off; leaving it in costs 5 more. Of equally cheap edits, those whose letters come first
in the alphabet are taken.

Conversations of any length are cut into chunks, which tasks read backwards side by side. The
costs that follow a chunk are guessed first. As soon as the costs of two guesses differ by a
constant only, everything before that place is right as well; chunks run again only until
their guess differs from the next chunk's result by no more than that. Edits are then read
off the costs from the start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.session import new_workspace

#: Most letters of text in a chunk, unless a single turn has more.
_LETTERS = 1 << 16
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
_NEVER = 1 << 20

# What the turns so far allow: nothing yet, a system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER, ("u", _ASSISTANT): _USER,
         ("a", _USER): _ASSISTANT}

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(2):
        costs = [min(cost, 5 + costs[_DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _level(costs: Costs) -> Costs:
    """The same costs less a constant."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


def _edits(state: int, initial: str, fault: str, after: Costs) -> Iterator[tuple[str, int, int]]:
    """Letter, total cost and next state of each way to take a turn."""
    yield "D", 2 + after[state], state
    if fault not in "bd":
        extra = 5 * (fault == "t")
        kept = _KEPT.get((initial, state))
        if kept is not None:
            yield "K", extra + after[kept], kept
        yield "R", 1 + extra + after[_DUE[state]], _DUE[state]


@lru_cache(1 << 16)
def _before(initial: str, fault: str, after: Costs) -> Costs:
    """Costs from before a turn on, by state, from the level costs after it."""
    return _with_inserts([min(cost for _, cost, _ in _edits(state, initial, fault, after)) for state in range(4)])


@lru_cache(1 << 16)
def _choose(state: int, initial: str, fault: str, after: Costs) -> tuple[str, int]:
    """The first letters among the cheapest edits up to and including a turn."""
    letters, here = "", _before(initial, fault, after)
    while True:
        ways = {letter: to for letter, cost, to in _edits(state, initial, fault, after) if cost == here[state]}
        if "D" in ways:
            return letters + "D", ways["D"]
        if here[state] != 5 + here[_DUE[state]]:
            return letters + min(ways), ways[min(ways)]
        letters, state = letters + "I", _DUE[state]


def _back(initials: str, faults: str, after: Costs, old: tuple[Costs, Costs] | None = None) -> Costs:
    """Level costs before a chunk. ``old`` has costs after and before it from an earlier run,
    which hold from the place on where both runs agree."""
    other = old and old[0]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        if other == after:
            return old[1]
        after = _level(_before(initial, fault, after))
        other = old and _level(_before(initial, fault, other))
    return after


def _guess(initials: str) -> Costs:
    """Costs after a chunk if the turns go on in good order."""
    due = {"u": (2, 2, 0, 2), "a": (0, 0, 2, 0)}
    return due.get(initials[-1:], (0, 0, 0, 0))


def trace(initials: str, faults: str, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """Letters of the edits from ``state`` through a chunk, and the state after it."""
    costs = [after]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        costs.append(_level(_before(initial, fault, costs[-1])))
    letters = []
    for initial, fault, rest in zip(initials, faults, reversed(costs[:-1]), strict=True):
        chosen, state = _choose(state, initial, fault, rest)
        letters.append(chosen)
    while last and state in (_SYSTEM, _USER):
        letters.append("I")
        state = _DUE[state]
    return "".join(letters), state


def _fault(text: str) -> str:
    found = _LAST.search(text)
    return "b" if not found else "." if found[0] in ".!?" else "t"


_CHUNKS = "place long, roles array<string>, texts array<string>, initials string, faults string, turns array<long>"


def _cut(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Chunks of at most ``most`` sorted turns; faults are b(lank), d(uplicate), t(runcated) or a full stop."""
    place, conv, seen, rows, size, kind = TaskContext.get().partitionId() << 32, None, set(), [], 0, None

    def chunk() -> pa.RecordBatch:
        roles, texts, faults, turns = (list(x) for x in zip(*rows, strict=True))
        initials = "".join(role[:1] or " " for role in roles)
        return pa.RecordBatch.from_arrays(
            [pa.array([conv], kind), pa.array([place]), pa.array([roles]), pa.array([texts]), pa.array([initials]),
             pa.array(["".join(faults)]), pa.array([turns], pa.list_(pa.int64()))],
            ["conv_id", "place", "roles", "texts", "initials", "faults", "turns"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for now, role, text, turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "hash")),
                                         strict=True):
            if rows and (now != conv or len(rows) >= most or size >= _LETTERS):
                yield chunk()
                place, rows, size = place + 1, [], 0
            if now != conv:
                conv, seen = now, set()
            fault = _fault(text)
            if turn in seen and fault != "b":
                fault = "d"
            seen.add(turn)
            rows.append((role, text, fault, turn))
            size += len(text)
    if rows:
        yield chunk()


def _run_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark turns repeated from earlier tasks, and run each chunk from guessed costs."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            earlier = set(row.pop("repeats") or ())
            turns = row.pop("turns")
            if earlier:
                row["faults"] = "".join("d" if turn in earlier and fault != "b" else fault
                                        for turn, fault in zip(turns, row["faults"], strict=True))
            after = _level(_END) if row["last"] else _guess(row["initials"])
            row["after"], row["before"] = after, _back(row["initials"], row["faults"], after)
        yield _as_batch(rows, batch)


def _run_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run chunks again whose guess was not what the next chunk found."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            found = row.pop("found")
            if found and found != row["after"]:
                old = tuple(row["after"]), tuple(row["before"])
                row["after"], row["before"] = found, _back(row["initials"], row["faults"], tuple(found), old)
        yield _as_batch(rows, batch)


def _as_batch(rows: list[dict], like: pa.RecordBatch) -> pa.RecordBatch:
    costs = pa.list_(pa.int32())
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        like.schema.field("conv_id"), ("place", pa.int64()), ("last", pa.bool_()), ("initials", pa.string()),
        ("faults", pa.string()), ("after", costs), ("before", costs)]))


def _read_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of sorted chunks, each from the state in which the one before it ended."""
    state, first = _START, True
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            audit, end = trace(row["initials"], row["faults"], tuple(row["after"]), state, row["last"])
            pairs = zip(row["initials"], row["initials"][1:] + row["next"], strict=True) if row["next"] else \
                zip(row["initials"][:-1], row["initials"][1:], strict=True)
            out.append({"place": row["place"], "audit": audit, "state": state, "faults": row["faults"],
                        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairs)})
            state = _START if row["last"] else end
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("place", pa.int64()), ("audit", pa.string()), ("state", pa.int32()), ("faults", pa.string()),
            ("illegal", pa.int64())]))


def apply_edits(roles: list[str], texts: list[str], faults: str, audit: str, state: int) -> tuple[list, list, int]:
    """Roles and texts after the edits, and what these cost."""
    turns, cost, new_roles, new_texts = iter(zip(roles, texts, faults, strict=True)), 0, [], []
    for letter in audit:
        role, text, fault = ("", "", ".") if letter == "I" else next(turns)
        if letter == "D":
            cost += 2
            continue
        cost += {"K": 0, "R": 1, "I": 5}[letter] + 5 * (fault == "t")
        state = _KEPT[role[:1], state] if letter == "K" else _DUE[state]
        new_roles.append(role if letter == "K" else _NAMES[state])
        new_texts.append(text)
    return new_roles, new_texts, cost


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [apply_edits(r["roles"], r["texts"], r["faults"], r["audit"], r["state"]) for r in
                batch.select(["roles", "texts", "faults", "audit", "state"]).to_pylist()]
        strings = pa.list_(pa.string())
        kept = ["conv_id", "place", "faults", "illegal", "audit"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array([d[2] for d in done], pa.int64()),
             pa.array([d[0] for d in done], strings), pa.array([d[1] for d in done], strings)],
            [*kept, "cost", "roles", "texts"])


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    folder = new_workspace(spark, "conversations")
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def repair(turns: DataFrame, chunk: int = 500) -> DataFrame:
    """Repaired chunks of all conversations, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken in ascending order, nulls first; equal ones by role and text. Null roles
    and texts are empty, and rows without a ``conv_id`` are left out. Each result row has a
    ``conv_id``, the ``place`` that orders its chunks, the turns' ``faults`` and the number of
    ``illegal`` neighbours as they were, the ``audit`` letters of the edits, their ``cost``,
    and the repaired ``roles`` and ``texts``. No rows give no result. ``chunk`` is the most
    turns that are read as one piece.
    """
    spark, kind = turns.sparkSession, turns.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    rows = (rows.withColumn("hash", F.xxhash64("role", "text")).repartitionByRange("conv_id", "turn")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))
    chunks = _stored(spark, rows.mapInArrow(lambda batches: _cut(batches, chunk), f"conv_id {kind}, {_CHUNKS}"))

    # Only a conversation that goes on in another task can repeat a turn from there.
    part = F.shiftright("place", 32)
    split = chunks.groupBy("conv_id").agg(F.min(part).alias("a"), F.max(part).alias("b")).where("a < b")
    seen = chunks.join(split, "conv_id", "left_semi").select("conv_id", "place", part.alias("part"),
                                                             F.explode(F.array_distinct("turns")).alias("turn"))
    first = F.min("part").over(Window.partitionBy("conv_id", "turn"))
    repeats = (seen.withColumn("first", first).where("part > first")
               .groupBy("place").agg(F.collect_list("turn").alias("repeats")))

    order = Window.partitionBy("conv_id").orderBy("place")
    costs = f"conv_id {kind}, place long, last boolean, initials string, faults string, after array<int>, before array<int>"
    light = chunks.select("conv_id", "place", "initials", "faults", "turns").join(repeats, "place", "left")
    light = light.withColumn("last", F.lead("place").over(order).isNull())
    light = _stored(spark, light.mapInArrow(_run_back, costs))
    while True:
        found = light.withColumn("found", F.lead("before").over(order))
        if found.where("found != after").isEmpty():
            break
        light = _stored(spark, found.mapInArrow(_run_again, costs))

    following = F.coalesce(F.lead(F.substring("initials", 1, 1)).over(order), F.lit(""))
    edits = (light.withColumn("next", following).repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .mapInArrow(_read_off, "place long, audit string, state int, faults string, illegal long"))
    return chunks.select("conv_id", "place", "roles", "texts").join(edits, "place").mapInArrow(
        _edit, f"conv_id {kind}, place long, faults string, illegal long, audit string, cost long, "
               "roles array<string>, texts array<string>")


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of sorted chunks; texts pass by one chunk at a time."""
    now, digest, counts, audit, kind = None, None, None, [], None

    def row() -> dict:
        return {"conv_id": now, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    for batch in batches:
        kind = pa.schema([batch.schema.field("conv_id"), *((c, pa.int64()) for c in _COUNTS),
                          ("audit", pa.string()), ("repaired_sha256", pa.string())])
        done = []
        for chunk in batch.to_pylist():
            if chunk["conv_id"] != now:
                if now is not None:
                    done.append(row())
                now, digest, counts, audit, empty = chunk["conv_id"], sha256(), dict.fromkeys(_COUNTS, 0), [], True
            for name in ("blank", "duplicate", "truncated"):
                counts[name] += chunk["faults"].count(name[0])
            counts["illegal"] += chunk["illegal"]
            counts["cost"] += chunk["cost"]
            audit.append(chunk["audit"])
            for role, text in zip(chunk["roles"], chunk["texts"], strict=True):
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        yield pa.RecordBatch.from_pylist(done, kind)
    if now is not None:
        yield pa.RecordBatch.from_pylist([row()], kind)


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def summary(repaired: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of each repaired conversation.

    The digest covers the lines ``role:text`` in order. It can't be put together from parts,
    so one task reads a conversation's chunks, as a stream.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _sum_up, f"conv_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string")
