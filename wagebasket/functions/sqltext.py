"""Snippets for the reference SQL that the tests run in DuckDB.

DuckDB divides decimals in floating point, so the reference SQL rounds
quotients with integer arithmetic instead: for integer ``n`` and ``d``,
``round(n / d)`` half away from zero is
``sign(n) * sign(d) * ((2 * |n| + |d|) // (2 * |d|))``.
"""

from __future__ import annotations


def round_div(n: str, d: str, places: int, precision: int = 18) -> str:
    """SQL for ``round(n / d, places)`` where ``n`` and ``d`` are integer SQL expressions."""
    scale = 10 ** places
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    q = (f"sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d})))")
    return (f"CAST(CASE WHEN ({d}) = 0 THEN NULL ELSE "
            f"CAST({q} AS DECIMAL(36,0)) * {unit} END AS DECIMAL({precision},{places}))")


def cents(expr: str, places: int = 2) -> str:
    """An exact decimal expression as a HUGEINT count of its smallest unit."""
    return f"CAST(({expr}) * {10 ** places} AS HUGEINT)"


def pct(cur: str, prev: str, places: int = 2) -> str:
    """SQL for the two-place percentage change of two decimals with ``places`` decimals."""
    c, p = cents(cur, places), cents(prev, places)
    return round_div(f"(({c}) - ({p})) * 100", p, 2)
