"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from donorlens.sources.tables import CRM_TABLES


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CRM_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts.hour == ts.minute == ts.second == ts.microsecond == 0 and ts.nanosecond == 0:
            return ts.isoformat()
        return ts.isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and not hasattr(value, "item")):
        seq = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v, digits) for v in seq)
    if hasattr(value, "item") and getattr(value, "ndim", 0) == 0:
        return _norm(value.item(), digits)
    if hasattr(value, "tolist"):
        return tuple(_norm(v, digits) for v in value.tolist())
    return value


def rows(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in cols], (list(expected.columns), cols)
    expected = expected.copy()
    expected.columns = cols
    a, b = rows(got, cols, digits), rows(expected, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark  {x}\n oracle {y}"
