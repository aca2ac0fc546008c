"""Helpers shared by the tests: input folders, DuckDB views, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-rows copy)."""
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(name: str) -> str:
    return str(data_root() / name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(tables).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return format(decimal.Decimal(repr(v)).normalize(), "f")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return str(v)


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return Counter(tuple(norm(x) for x in r) for r in con.sql(f"SELECT {cols} FROM rel").fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}; "
            f"{sum(only_b.values())} rows only in SQL, e.g. {list(only_b)[:limit]}")
