"""Declared derived columns over a per-meter, time-ordered series.

A calculation list is applied in order and later entries may read earlier
outputs.  Every calculation is a native window expression over the same
``partitionBy(container_id).orderBy(timestamp)``, so the whole list plans as
one exchange and one sort feeding a chain of Window operators.  Only a rolling
reducer Spark has no native form of runs as a pandas UDF.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.time import SLICE, minutes_between
from gaugeline.operators.series import TS, meter_window


@dataclass(frozen=True)
class Elapsed:
    """Minutes since the previous row (null on the first)."""
    target: str
    source: str = TS

    lookback = 1


@dataclass(frozen=True)
class Diff:
    """``source`` minus its ``periods``-th earlier non-null value.

    Null when the row's own value is null.  With ``rate_over`` set, a negative
    difference is divided by that column (elapsed minutes); other differences
    are kept as they are -- the production-rate rule of the meter series.
    """
    target: str
    source: str
    periods: int = 1
    rate_over: str | None = None

    @property
    def lookback(self) -> int:
        return self.periods


#: Native window reducers by name; each skips nulls and runs in the JVM.
REDUCERS = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "product": F.product,
    "median": lambda c: F.percentile(c, F.lit(0.5)),
}


def pandas_reducer(name: str):
    """Any numeric pandas Series reducer (``skew``, ``kurt``, ``sem``, ...) as a window
    aggregate.

    The slow path: an Arrow-batched pandas UDF evaluated per bounded frame,
    for reducers Spark has no native equivalent of (its ``skewness`` and
    ``kurtosis`` lack pandas' bias correction).
    """
    if not callable(getattr(pd.Series, name, None)):
        raise ValueError(f"unknown reducer {name!r}")

    @F.pandas_udf("double")
    def reduce_frame(values: pd.Series) -> float:
        out = getattr(values, name)()
        return None if pd.isna(out) else float(out)

    return reduce_frame


def reducer(name: str):
    return REDUCERS.get(name) or pandas_reducer(name)


@dataclass(frozen=True)
class Rolling:
    """A reducer over this row and the ``rows - 1`` previous rows.

    The result is null unless the frame holds ``min_periods`` non-null values.
    """
    target: str
    source: str
    rows: int
    reducer: str = "mean"
    min_periods: int = 1

    @property
    def lookback(self) -> int:
        return self.rows - 1

    @staticmethod
    def rows_for(span: dt.timedelta, step: dt.timedelta = SLICE) -> int:
        """Frame length in rows for a time span on a regular grid."""
        n = int(span / step)
        if n < 1:
            raise ValueError(f"interval {span} is shorter than one slice {step}")
        return n


Calc = Elapsed | Diff | Rolling


def validate(calcs: list[Calc]) -> None:
    """Reject settings that would silently compute nothing."""
    for c in calcs:
        if isinstance(c, Rolling):
            if c.reducer not in REDUCERS and not callable(getattr(pd.Series, c.reducer, None)):
                raise ValueError(f"unknown reducer {c.reducer!r} for {c.target}")
            if c.rows < 1 or c.min_periods < 0:
                raise ValueError(f"bad frame for {c.target}")
        if isinstance(c, Diff) and c.periods < 1:
            raise ValueError(f"periods must be >= 1 for {c.target}")


def lookback_rows(calcs: list[Calc]) -> int:
    """Earlier rows that the longest chain of calculations reaches back to.

    A calculation that reads another one's output adds that one's reach to its
    own: a mean over 48 rows of a difference from the row before needs 48.
    """
    reach: dict[str, int] = {}
    for c in calcs:
        inputs = [c.lookback + reach.get(c.source, 0)]
        if isinstance(c, Diff) and c.rate_over:
            inputs.append(reach.get(c.rate_over, 0))
        reach[c.target] = max(inputs)
    return max(reach.values(), default=0)


def _expr(calc: Calc, w: Window) -> Column:
    if isinstance(calc, Elapsed):
        return minutes_between(F.lag(calc.source).over(w), F.col(calc.source))
    if isinstance(calc, Diff):
        # One period: the nearest earlier non-null value (periods > 1 goes
        # through _diff_periods).
        x = F.col(calc.source)
        prev = F.last(calc.source, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1))
        d = F.when(x.isNotNull(), x - prev)
        if calc.rate_over:
            return F.when(d < 0, F.try_divide(d, F.col(calc.rate_over))).otherwise(d)
        return d
    frame = w.rowsBetween(-(calc.rows - 1), 0)
    stat = reducer(calc.reducer)(F.col(calc.source)).over(frame)
    if calc.reducer == "count":
        return F.when(stat >= calc.min_periods, stat)
    if calc.min_periods > 1 or calc.reducer not in REDUCERS:
        return F.when(F.count(calc.source).over(frame) >= max(1, calc.min_periods), stat)
    return stat


def _diff_periods(df: DataFrame, calc: Diff) -> DataFrame:
    """A ``periods`` > 1 difference over the non-null rows of its source."""
    w = meter_window()
    nonnull = df.where(F.col(calc.source).isNotNull()).select(
        "container_id", TS, F.lag(calc.source, calc.periods).over(w).alias("_prev_k"))
    out = df.join(nonnull, ["container_id", TS], "left")
    x = F.col(calc.source)
    d = F.when(x.isNotNull(), x - F.col("_prev_k"))
    if calc.rate_over:
        d = F.when(d < 0, F.try_divide(d, F.col(calc.rate_over))).otherwise(d)
    return out.withColumn(calc.target, d).drop("_prev_k")


def apply_calcs(df: DataFrame, calcs: list[Calc]) -> DataFrame:
    """Add each calculation's column in order."""
    validate(calcs)
    w = meter_window()
    for calc in calcs:
        if isinstance(calc, Diff) and calc.periods > 1:
            df = _diff_periods(df, calc)
        else:
            df = df.withColumn(calc.target, _expr(calc, w))
    return df


#: Rolling statistics of the meter series: column, source, time span, reducer.
ROLLING_SPANS = [
    ("diff_pres_30mean", "differential_pressure", dt.timedelta(minutes=30), "mean"),
    ("diff_pres_30std", "differential_pressure", dt.timedelta(minutes=30), "std"),
    ("prod_rate_4h_mean", "prod_rate", dt.timedelta(hours=4), "mean"),
    ("prod_rate_12h_mean", "prod_rate", dt.timedelta(hours=12), "mean"),
]


def meter_calcs(step: dt.timedelta = SLICE, rolling: list[str] | None = None) -> list[Calc]:
    """The derived columns of the meter series on slices of length ``step``.

    Elapsed minutes, production rate from the daily flow counter, and the named
    ``rolling`` statistics (default: all).  A time span shorter than a slice is
    an error.
    """
    return [Elapsed("time_diff_minutes"), Diff("prod_rate", "flow_today", rate_over="time_diff_minutes"),
            *[Rolling(target, source, Rolling.rows_for(span, step), how)
              for target, source, span, how in ROLLING_SPANS if rolling is None or target in rolling]]


#: The six derived columns of the stored meter series, in evaluation order.
METER_CALCS: list[Calc] = meter_calcs()
