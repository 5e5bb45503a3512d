"""Column expressions that decode comma-separated click payloads.

A payload is UTF-8 text with nine positional fields.  It is split at every
comma with no quoting or trimming: a quoted ``"Edge, Legacy"`` browser still
splits in two, padding spaces and a trailing CR LF stay in their field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.schemas import CLICK_FIELDS

#: Fewest fields a payload needs to be decodable.
MIN_FIELDS = len(CLICK_FIELDS)

#: Reject reasons, in the order they are tested.
NULL_PAYLOAD = "null_payload"
TOO_FEW_FIELDS = "too_few_fields"
VALID = "valid"


def payload_text(value: Column) -> Column:
    """Payload bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def payload_parts(value: Column) -> Column:
    """All comma-separated fields of the payload, empty ones included."""
    return F.split(payload_text(value), ",", -1)


def field_count(parts: Column) -> Column:
    """Number of fields; an empty payload has one, a null payload null."""
    return F.size(parts).cast("int")


def status(value: Column, parts: Column) -> Column:
    """'valid', 'null_payload' or 'too_few_fields'."""
    return (F.when(value.isNull(), F.lit(NULL_PAYLOAD))
            .when(F.size(parts) < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
            .otherwise(F.lit(VALID)))


def field(parts: Column, name: str) -> Column:
    """The named field; ``get`` yields null rather than failing past the end."""
    return F.get(parts, CLICK_FIELDS.index(name))


def fields(parts: Column) -> list[Column]:
    """The nine named fields, in wire order."""
    return [field(parts, n).alias(n) for n in CLICK_FIELDS]


def encode(columns: list[Column]) -> Column:
    """Join fields with single commas into payload bytes; nulls become ''."""
    return F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in columns]).cast("binary")


# Event-time text comes in several shapes.  Only these three are trusted:
ISO_MILLIS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
SPACE_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
EPOCH_MILLIS = r"^\d+$"
# Epoch milliseconds between years 1 and 9999, the range a timestamp holds.
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999


def event_time(text: Column) -> Column:
    """Parse click timestamp text as a UTC instant, or null if untrusted.

    Accepts exactly ``YYYY-MM-DDTHH:MM:SS.fffZ``, ``YYYY-MM-DD HH:MM:SS`` and
    all-digit epoch milliseconds.  Relies on a UTC session time zone.
    """
    millis = text.try_cast("long")
    return (F.when(text.rlike(ISO_MILLIS_Z),
                   F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")))
            .when(text.rlike(SPACE_SECONDS),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(text.rlike(EPOCH_MILLIS) & millis.between(_MIN_MS, _MAX_MS),
                  F.timestamp_millis(millis)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fractional, for two timestamps."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)
