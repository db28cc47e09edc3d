"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{root}/{name}'")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=_dt.timezone.utc)
        return v.astimezone(_dt.timezone.utc).isoformat()
    if isinstance(v, _decimal.Decimal):
        return _cell(float(v))
    return v


def rows(values) -> list[tuple]:
    """Order-insensitive, type-normalised rows of a result."""
    return sorted((tuple(_cell(v) for v in r) for r in values), key=repr)


def assert_same(spark_df, expected: tuple[list[str], list[tuple]]) -> None:
    names, values = expected
    assert spark_df.columns == names
    left, right = rows(spark_df.collect()), rows(values)
    assert len(left) == len(right)
    missing = set(right)
    diff = [r for r in left if r not in missing][:5]
    assert left == right, f"first differing rows: {diff}"


def run_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def close(a: float, b: float, tol: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
