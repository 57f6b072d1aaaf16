"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

from gridsettle import duckdb_sql

TABLES = ["imbalance_extracts", "price_catalog", "price_readings", "portfolio_catalog", "portfolio_readings"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def rows(values) -> list[tuple]:
    """Rows as normalized tuples in an order that does not depend on float noise."""
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return len(got) == len(expected) and all(_close(a, b) for a, b in zip(got, expected))


def duck_rows(folder: str, name: str) -> tuple[list[str], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    duckdb_sql.register_tables(con, folder, TABLES)
    cur = con.execute(duckdb_sql.statement(name))
    cols = [d[0] for d in cur.description]
    return cols, rows(cur.fetchall())


def assert_same(df, folder: str, name: str) -> None:
    cols, expected = duck_rows(folder, name)
    assert df.columns == cols
    got = rows(df.collect())
    assert len(got) == len(expected)
    bad = [(a, b) for a, b in zip(got, expected) if not _close(a, b)][:3]
    assert same_rows(got, expected), f"first differences (spark, duckdb): {bad}"
