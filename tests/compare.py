"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["card_prices", "card_entries", "card_changes", "card_titles", "shop_pages", "quick_forms"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, (list, tuple)) else str(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, sorted(rows, key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=_key)


def assert_same(df, con, sql: str) -> None:
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
