"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("communities", "posts", "comments", "predictions", "listing_snapshots",
          "thread_snapshots", "raw_posts", "raw_comments")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _isnull(v) -> bool:
    if isinstance(v, (list, tuple, np.ndarray)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _plain(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame,
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    keys = list(a.columns)
    floats = [c for c in keys if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    sort_keys = [c for c in keys if c not in floats] + floats

    def order(s):
        if s.name in floats:
            return pd.to_numeric(s, errors="coerce").astype("float64").round(6).fillna(-1e300)
        return s.map(lambda v: "\x00" if _isnull(v) else str(v))

    a = a.sort_values(sort_keys, key=order).reset_index(drop=True)
    e = e.sort_values(sort_keys, key=order).reset_index(drop=True)
    for c in keys:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            xn, yn = _isnull(x), _isnull(y)
            if xn or yn:
                assert xn and yn, (c, i, x, y)
            elif isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)


def check_against_sql(spark_df, sql: str, tables_dir: str, **tol) -> None:
    assert_frames_match(spark_df.toPandas(), duckdb_frame(sql, tables_dir), **tol)
