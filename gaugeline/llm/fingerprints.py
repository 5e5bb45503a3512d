"""Order-independent document fingerprints that can be updated piece by piece.

A document is a multiset of pieces: its paragraphs, cut further at sentence ends. Each piece
is hashed to a wide vector of bits, and the fingerprint is the sum of these vectors, each
lane modulo 2**32, after the number of pieces. So fingerprints do not depend on the order of
pieces, and a piece is inserted or deleted by adding or subtracting its vector. Two
fingerprints also tell how alike their documents are: the lanes' deviations from their mean
are correlated as far as pieces are shared.

Everything is a native column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longs in a fingerprint, each with two lanes of 32 bits.
WORDS = 64
_HALF = 2**32 - 1
#: Ids handled together when each document is paired with the next.
RANGES = 4096


def pieces(text: Column) -> Column:
    """Paragraphs and sentences of a text; an empty or null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?]) "), lambda p: p != "")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: the number of pieces, then two lanes in each long."""
    ones = F.lit(0x0000000100000001)
    hashes = F.transform(pieces(text), lambda p: F.struct(
        F.xxhash64(p).alias("a"), F.xxhash64(F.lit(1), p).alias("b")))

    def lanes(found: Column, name: str) -> Column:
        # Bits j and j + 32 of each hash count in the two lanes of word j.
        return F.transform(F.sequence(F.lit(0), F.lit(31)), lambda j: F.aggregate(
            found, F.lit(0).cast("long"),
            lambda total, h: total + F.call_function("shiftright", h[name], j).bitwiseAND(ones)))

    return _once(hashes, lambda found: F.concat(
        F.array(F.size(found).cast("long")), lanes(found, "a"), lanes(found, "b")))


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), function)[0]


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of both documents' pieces together, or of ``a`` without those of ``b``."""
    lane = lambda x, y: (x + sign * y).bitwiseAND(F.lit(_HALF))
    low = lambda x: x.bitwiseAND(F.lit(_HALF))
    return F.zip_with(a, b, lambda x, y: F.shiftleft(
        lane(F.shiftrightunsigned(x, 32), F.shiftrightunsigned(y, 32)), 32).bitwiseOR(lane(low(x), low(y))))


def to_text(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, 16 for each long."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How much two documents share, from 0 to 1, by their fingerprints alone.

    Equal fingerprints give 1. For documents without common pieces the estimate is near 0,
    within about 0.1.
    """
    def lanes(x: Column) -> Column:
        # Twice the ones less the pieces: a sum of +1 and -1 for each lane.
        n, words = F.element_at(x, 1), F.slice(x, 2, WORDS)
        return F.concat(F.transform(words, lambda w: 2.0 * w.bitwiseAND(F.lit(_HALF)) - n),
                        F.transform(words, lambda w: 2.0 * F.shiftrightunsigned(w, 32) - n))

    add = lambda x: F.aggregate(x, F.lit(0.0), lambda total, v: total + v)
    square = lambda x: add(F.transform(x, lambda v: v * v))
    cosine = _once(F.struct(lanes(a).alias("a"), lanes(b).alias("b")), lambda p: add(
        F.zip_with(p["a"], p["b"], lambda x, y: x * y))
        / F.sqrt(F.greatest(square(p["a"]) * square(p["b"]), F.lit(1.0))))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next greater ``doc_id``.

    After the last row comes the first. Ids are dealt to at most ``RANGES`` ranges; the first
    row of each range is also placed at the end of the range before it, so every pair meets
    within one range and no task orders all rows. Rows must have distinct, non-null ids.
    """
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    if not n:
        low = high = 0
    width = max(1, -(-(high - low + 1) // max(1, min(RANGES, n // 1000))))
    docs = docs.select("doc_id", *columns).withColumn(
        "range", F.expr(f"cast((doc_id - {low}) div {width} as long)"))
    # At most RANGES rows of two numbers.
    firsts = docs.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("range")
    firsts = firsts.select("doc_id", F.coalesce(
        F.lag("range").over(order), F.max("range").over(Window.partitionBy())).alias("before"))
    extra = docs.join(F.broadcast(firsts), "doc_id").select(
        "doc_id", *columns, F.col("before").alias("range"), F.lit(True).alias("extra"))
    both = docs.withColumn("extra", F.lit(False)).unionByName(extra)
    window = Window.partitionBy("range").orderBy("extra", "doc_id")
    return (both.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns})
            .where(~F.col("extra")).drop("range", "extra"))
