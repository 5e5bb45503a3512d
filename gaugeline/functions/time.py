"""Time-slice and duration helpers for ``timestamp_ntz`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default slice length of the meter series.
SLICE = dt.timedelta(minutes=15)


def interval_text(delta: dt.timedelta) -> str:
    """A Spark interval string such as ``'900 seconds'``."""
    return f"{int(delta.total_seconds())} seconds"


def slice_start(ts: str | Column, length: dt.timedelta = SLICE) -> Column:
    """Start of the slice holding ``ts``, slices aligned to the Unix epoch.

    ``window`` works on the wall-clock value of a ``timestamp_ntz``, so the
    result does not depend on the session time zone.
    """
    return F.window(ts, interval_text(length)).start


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, free of any time-zone conversion."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def interval(delta: dt.timedelta) -> Column:
    """A day-time interval literal."""
    return F.expr(f"INTERVAL {int(delta.total_seconds())} SECONDS")


def minutes_between(earlier: Column, later: Column) -> Column:
    """Minutes from ``earlier`` to ``later`` (fractional) for timestamp_ntz values."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(60e6)


def usable(value: str | Column) -> Column:
    """A reading is usable when its value is neither null nor NaN."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~F.isnan(v)
