"""Compare Spark results with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from mallpulse.sources.schemas import ACTIVITY_TABLES, TABLES


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for name in TABLES + ACTIVITY_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, float):
        return (2, round(v, 6) if not math.isnan(v) else "nan")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, con, sql: str):
    """The DataFrame and the SQL return the same bag of rows (column order as in the SQL)."""
    rel = con.sql(sql)
    want = rel.fetchall()
    cols = rel.columns
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = normalise(got), normalise(want)
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
