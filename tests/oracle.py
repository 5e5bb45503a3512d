"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("click_messages", "click_store", "dwell_times", "meters", "wells",
          "readings", "series_target", "load_audit")


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    return v


def _key(row):
    """Sort key: exact non-float values first, then floats to six digits, so
    values that differ only in their last bits still line up."""
    exact = tuple((0, "") if x is None else (1, str(x))
                  for x in row if not isinstance(x, float))
    floats = tuple((0, "") if x is None else (1, f"{x:.6g}")
                   for x in row if isinstance(x, float))
    return exact + floats


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, bytes, str))
                                        and pd.api.types.is_scalar(x) and pd.isna(x)) else x)
                         for x in rec))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, rel: float = 1e-9,
                     abs_: float = 1e-9, columns: bool = True) -> int:
    got = rows_of_spark(spark_df)
    expected_pdf = duckdb_frame(sql, root)
    if columns:
        assert list(spark_df.columns) == list(expected_pdf.columns), (
            spark_df.columns, list(expected_pdf.columns))
    want = rows_of_pandas(expected_pdf)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), (g, w)
    return len(got)
