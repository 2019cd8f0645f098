"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("payroll", "food_prices", "payroll_codes", "industry_branches", "food_categories",
          "price_regions", "countries", "economies", "household_spending")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int)):
        return ("d", format(Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", float(f"{v:.{float_digits}g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    return v


def spark_rows(df, float_digits: int = 9):
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, float_digits: int = 9):
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in con.execute(sql).fetchall())


def _close(x, y, rel: float) -> bool:
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and x[:1] == y[:1] == ("n",):
        return abs(x[1] - y[1]) <= rel * max(abs(x[1]), abs(y[1]), 1e-12)
    return False


def same_rows(a: Counter, b: Counter, rel: float = 1e-6) -> bool:
    """Equal multisets, where rows left after exact matching may differ by ``rel`` in numbers."""
    left, right = list((a - b).elements()), list((b - a).elements())
    if len(left) != len(right):
        return False
    for row in left:
        for i, other in enumerate(right):
            if len(row) == len(other) and all(_close(x, y, rel) for x, y in zip(row, other)):
                del right[i]
                break
        else:
            return False
    return True


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a}\nduckdb-only {only_b}"
