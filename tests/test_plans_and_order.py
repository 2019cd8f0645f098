"""Physical plans stay JVM-side without all-pairs joins, and ordered answers come out in order."""

from __future__ import annotations

import inspect

import pytest

from compare import data_root
from wagebasket import jobs

# Jobs that store tables or run streams do their work when called; their plans are checked elsewhere.
STORING = {"primary_mart_build", "secondary_mart_build", "marts_publish", "research_answers_run",
           "mart_branch_lookup", "payroll_ingest", "prices_ingest", "payroll_revision_merge",
           "prices_incremental_merge", "economies_dedup_publish", "price_anomalies",
           "price_outlier_trim_iterative", "branch_wage_clusters", "research_summary", "current_mart_build", "stored_views",
           "price_index_outlet_adjusted", "gdp_answers_range"}

LAZY_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                   if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in STORING
                   and list(inspect.signature(fn).parameters) == ["spark", "source_dir"])

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_all_pairs_join_or_python(spark, name):
    df = getattr(jobs, name)(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan


ORDERED = {
    "wage_growth_national_lead": [("prev_year", False)],
    "wage_growth_span": [("total_salary_increase_pct", True), ("branch", False), ("year_end", False)],
    "wage_yoy_trend": [("branch", False), ("cur_year", False)],
    "wage_declines": [("cur_year", False), ("salary_decrease_pct", False), ("branch", False)],
    "wage_declines_ranked": [("salary_decrease_pct", False), ("branch", False), ("year", False)],
    "wage_declines_per_branch": [("frequency_of_salary_decrease_in_branch", True)],
    "price_wage_gap": [("year", False), ("raise_diff", True)],
    "price_wage_gap_by_branch": [("diff", True), ("payroll_year", False)],
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_answers_come_out_in_order(spark, name):
    rows = getattr(jobs, name)(spark, f"{data_root()}/sf0.01").collect()
    keys = ORDERED[name]
    assert len(rows) > 0
    got = [tuple(r[k] for k, _ in keys) for r in rows]
    assert got == [tuple(r[k] for k, _ in keys) for r in sorted(rows, key=lambda r: _order_key(r, keys))]


def _order_key(r, keys):
    """Spark's default order: NULLs first ascending, last descending; text by code point."""
    out = []
    for k, desc in keys:
        v = r[k]
        if isinstance(v, str):
            out.append((v is not None, v or ""))
        elif not desc:
            out.append((v is not None, v if v is not None else 0))
        else:
            out.append((v is None, -v if v is not None else 0))
    return out


def test_slowest_price_growth_comes_first(spark):
    rows = jobs.price_growth_span(spark, f"{data_root()}/sf0.01").collect()
    known = [r.price_increase for r in rows if r.price_increase is not None]
    assert known == sorted(known)
    assert all(r.price_increase is not None for r in rows[:len(known)])


def test_food_order_of_next_year_prices(spark):
    rows = jobs.gdp_price_next_year(spark, f"{data_root()}/sf0.01").collect()
    foods = [r.foodstuff for r in rows]
    assert foods == sorted(foods, key=lambda f: (f is not None, f or ""))
