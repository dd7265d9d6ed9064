"""Comparison helpers for tests: DuckDB over the Parquet tables, multiset equality."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["posts", "post_labels", "post_messages", "run_metrics", "slang_terms", "emoticons", "search_requests"]


def duckdb_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (3, bytes(v))
    if hasattr(v, "isoformat"):
        return (4, pd.Timestamp(v).tz_localize(None).value if pd.Timestamp(v).tzinfo is None else pd.Timestamp(v).tz_convert(None).value)
    return (5, v)


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(x, (list, tuple, bytes)) and pd.isna(x) and not (isinstance(x, float) and math.isnan(x))) else x for x in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Equal as multisets of rows, comparing floats to a relative tolerance."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(_rows(actual, cols), key=lambda r: [_norm(x) for x in r])
    e = sorted(_rows(expected, cols), key=lambda r: [_norm(x) for x in r])
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, re_)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (c, ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, ra, re_)
            else:
                assert _norm(x) == _norm(y), (c, ra, re_)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
