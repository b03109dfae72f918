"""Order-insensitive comparison of a Spark result with DuckDB or expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["daily_top_videos", "channel_info", "video_categories", "chart_responses",
          "channel_responses", "category_responses", "post_receipts", "upload_receipts"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((v is None, repr(type(v).__name__), str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int)):
                assert math.isclose(va, ve, rel_tol=tol, abs_tol=tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def assert_matches_sql(spark_df, con, sql: str):
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    assert_same_rows(rows_of_spark(spark_df), expected)
