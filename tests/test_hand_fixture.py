"""A hand-built fixture with worked answers for the cases the panels must get right.

The rows are made up for this test. They hold a rounding tie (110.5 -> 111),
a NULL wage that is counted as zero, a branch with a missing year, an unknown
branch code, regional means that only round up when averaged per region,
a price year without wages, a NULL region, a country whose government type
contains 'of' in another case, and a GDP growth of exactly the boom threshold.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from wagebasket.plans import affordability, economy, marts, prices, wages
from wagebasket.sources.schemas import COUNTRIES, ECONOMIES, FOOD_CATEGORIES, FOOD_PRICES, INDUSTRY_BRANCHES, \
    PAYROLL, PRICE_REGIONS


def _payroll_rows():
    rows, i = [], 0
    cells = {"A": {2005: ["100"], 2006: ["100", "121"], 2007: ["222", None], 2008: ["100"]},
             "B": {2005: ["200"], 2006: ["190"], 2008: ["240"]},
             "Z": {2006: ["50"], 2007: ["60"]},
             None: {2006: ["999"]}}
    for code, years in cells.items():
        for year, values in years.items():
            for v in values:
                i += 1
                rows.append((i, None if v is None else D(v), 5958, 200, 100, code, year, 1, 1, dt.datetime(2020, 1, 1)))
    rows.append((99, D("7"), 316, 80403, 100, "A", 2006, 1, 1, dt.datetime(2020, 1, 1)))
    return rows


def _price_rows():
    cells = {(1, "R1"): {2006: ["1.00", "1.00", "1.00"], 2007: ["1.30"], 2008: ["1.17"], 2009: ["5.00"]},
             (1, "R2"): {2006: ["1.01"]},
             (2, "R1"): {2006: ["2.00"], 2008: ["2.40"]},
             (1, None): {2006: ["9.00"]}}
    rows, i = [], 0
    for (cat, region), years in cells.items():
        for year, values in years.items():
            for v in values:
                i += 1
                day = dt.date(year, 6, 1)
                rows.append((i, D(v), cat, day, day + dt.timedelta(days=6), region, 1, dt.datetime(year, 6, 9)))
    return rows


@pytest.fixture(scope="module")
def fx(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    gdp = {"Alpha": {1999: "70", 2003: "80", 2004: "100", 2005: "110", 2006: "115.5", 2007: "127.05",
                     2008: None, 2009: "130"},
           "Beta": {2006: "10", 2007: "20"}, "Gamma": {2006: "10", 2007: "20"}, "Delta": {2006: "10", 2007: "20"}}
    econ = [(c, y, None if g is None else D(g), 10, None, None, None, None)
            for c, years in gdp.items() for y, g in years.items()]
    countries = [("Alpha", "XA", "Europe", None, "Republic", False, None),
                 ("Beta", "XB", "Europe", None, "Part OF Alpha", False, None),
                 ("Gamma", "XG", "Europe", None, None, False, None),
                 ("Delta", "XD", "Asia", None, "Republic", False, None)]
    payroll = df(_payroll_rows(), PAYROLL)
    branches = df([("A", "A"), ("B", "B")], INDUSTRY_BRANCHES)
    food = df(_price_rows(), FOOD_PRICES)
    cats = df([(1, "M", 1.0, "l"), (2, "K", 1.0, "kg")], FOOD_CATEGORIES)
    regions = df([("R1", "R1"), ("R2", "R2")], PRICE_REGIONS)
    w = marts.wage_by_branch_year(payroll, branches)
    p = marts.price_panel(food, cats, regions)
    growth = marts.gdp_growth_mart(marts.eligible_economies(df(econ, ECONOMIES), df(countries, COUNTRIES)))
    return {"w": w, "p": p, "pw": marts.prices_in_wage_years(p, w), "growth": growth,
            "econ": df(econ, ECONOMIES), "countries": df(countries, COUNTRIES)}


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_wage_panel_rounds_ties_up_and_counts_null_wages(fx):
    assert rows(fx["w"], "branch", "payroll_year", "avg_wage_per_branch") == sorted([
        ("A", 2005, D(100)), ("A", 2006, D(111)), ("A", 2007, D(111)), ("A", 2008, D(100)),
        ("B", 2005, D(200)), ("B", 2006, D(190)), ("B", 2008, D(240)),
        (None, 2006, D(50)), (None, 2007, D(60))], key=repr)


def test_national_price_is_a_mean_of_rounded_regional_means(fx):
    assert rows(fx["p"], "foodstuff", "year", "avg_price_year") == sorted([
        ("M", 2006, D("1.01")), ("M", 2007, D("1.30")), ("M", 2008, D("1.17")), ("M", 2009, D("5.00")),
        ("K", 2006, D("2.00")), ("K", 2008, D("2.40"))], key=repr)


def test_marts(fx):
    assert marts.wage_price_mart(fx["w"], fx["p"]).count() == 14
    eligible = marts.eligible_economies(fx["econ"], fx["countries"])
    assert rows(eligible.groupBy("country").count(), "country", "count") == [("Alpha", 6), ("Delta", 2)]
    assert rows(fx["growth"], "country", "cur_year", "gdp_growth") == sorted([
        ("Alpha", 2004, D("25.00")), ("Alpha", 2005, D("10.00")), ("Alpha", 2006, D("5.00")),
        ("Alpha", 2007, D("10.00"))], key=repr)


def test_three_national_growth_definitions_differ(fx):
    lead = wages.wage_growth_national_lead(fx["w"])
    assert [(r.prev_year, r.avg_salary_prev_year, r.salary_raise_pct) for r in lead.collect()] == [
        (2005, D(150), D("-22.00")), (2006, D(117), D("-26.50")), (2007, D(86), D("97.67")), (2008, D(170), None)]
    matched = wages.wage_growth_national_matched(fx["w"])
    assert rows(matched, "current_year", "salary_raise_pct") == [
        (2006, D("0.33")), (2007, D("0.00")), (2008, D("-9.91"))]
    same = economy.gdp_wage_same_year(fx["w"], fx["growth"], country="alpha")
    assert rows(same, "year", "salary_raise_pct", "gdp_raise_pct", "diff") == [
        (2007, D("-26.92"), D("10.00"), D("-36.92"))]


def test_span_trend_and_declines(fx):
    span = wages.wage_growth_span(fx["w"], span=3)
    assert [(r.branch, r.total_salary_increase_pct) for r in span.collect()] == [("B", D("20.00")), ("A", D("0.00"))]
    trend = wages.wage_yoy_trend(fx["w"])
    assert [(r.branch, r.cur_year, r.salary_increase_pct, r.increase_decrease_of_salary) for r in trend.collect()] == [
        ("A", 2006, D("11.00"), "Increase"), ("A", 2007, D("0.00"), "No change"),
        ("A", 2008, D("-9.91"), "Decrease"), ("B", 2006, D("-5.00"), "Decrease")]
    declines = wages.wage_declines(fx["w"])
    ranked = wages.wage_declines_ranked(declines)
    assert [(r.branch, r.year, r.salary_decrease_pct) for r in ranked.collect()] == [
        ("A", 2008, D("-9.91")), ("B", 2006, D("-5.00"))]
    assert rows(wages.wage_declines_per_year(declines), "year", "count_of_branches_with_salary_decrease") == [
        (2006, 1), (2008, 1)]
    assert rows(wages.wage_declines_per_branch(declines), "branch", "frequency_of_salary_decrease_in_branch") == [
        ("A", 1), ("B", 1)]


def test_purchasing_power_and_price_questions(fx):
    power = affordability.purchasing_power(fx["w"], fx["p"], items=["M", "K"], years=[2006, 2008])
    assert rows(power, "foodstuff", "payroll_year", "units") == sorted([
        ("M", 2006, D(116)), ("M", 2008, D(145)), ("K", 2006, D(59)), ("K", 2008, D(71))], key=repr)
    lowest = prices.price_lowest_yoy(fx["pw"])
    assert [(r.foodstuff, r.start_year, r.end_year, r.price_decrease_pct) for r in lowest.collect()] == [
        ("M", 2007, 2008, D("-10.00"))]
    span = prices.price_growth_span(fx["pw"], span=2)
    assert [(r.item, r.price_increase) for r in span.collect()] == [("M", D("15.84")), ("K", D("20.00"))]


def test_prices_against_wages(fx):
    item_year = affordability.wage_price_by_item_year(fx["w"], fx["p"])
    assert item_year.count() == 5
    assert rows(item_year.select("year", "avg_slr_year").distinct(), "year", "avg_slr_year") == [
        (2006, D(117)), (2007, D(86)), (2008, D(170))]
    gap = affordability.price_wage_gap(item_year)
    assert [(r.foodstuff, r.year, r.price_raise_pct, r.salary_raise_pct, r.raise_diff) for r in gap.collect()] == [
        ("M", 2007, D("28.71"), D("-26.50"), D("55.21"))]
    by_branch = affordability.price_wage_gap_by_branch(fx["w"], fx["p"])
    assert [(r.branch, r.foodstuff, r.payroll_year, r.diff) for r in by_branch.collect()] == [
        ("A", "M", 2007, D("28.71"))]


def test_gdp_questions(fx):
    nxt = economy.gdp_wage_next_year(fx["w"], fx["growth"], country="Alpha")
    assert rows(nxt, "year", "salary_raise_pct", "diff") == sorted([
        (2005, None, None), (2006, D("-22.00"), D("-32.00")), (2008, D("98.83"), D("88.83"))], key=repr)
    same = economy.gdp_price_same_year(fx["pw"], fx["growth"], country="Alpha")
    assert rows(same, "year", "foodstuff", "price_raise_pct", "diff") == [(2007, "M", D("28.71"), D("18.71"))]
    after = economy.gdp_price_next_year(fx["pw"], fx["growth"], country="Alpha")
    assert rows(after, "price_year", "foodstuff", "price_raise_pct", "gdp_year", "difference") == [
        (2008, "M", D("-10.00"), 2007, D("-20.00"))]
    booms = economy.boom_years(fx["growth"], country="ALPHA")
    assert sorted(r.cur_year for r in booms.collect()) == [2004, 2005, 2007]


def test_zero_previous_value_gives_null_growth(spark):
    w = spark.createDataFrame([("X", 2000, D(0)), ("X", 2001, D(10))],
                              "branch string, payroll_year int, avg_wage_per_branch decimal(18,0)")
    trend = wages.wage_yoy_trend(w).collect()
    assert trend[0].salary_increase_pct is None and trend[0].increase_decrease_of_salary is None


def test_empty_inputs_give_empty_results(spark, fx):
    empty_w = fx["w"].limit(0)
    assert wages.wage_yoy_trend(empty_w).count() == 0
    assert wages.wage_growth_national_lead(empty_w).count() == 0
    assert affordability.price_wage_gap_by_branch(empty_w, fx["p"]).count() == 0


def test_no_cartesian_product_or_python_udf(fx):
    plan = affordability.price_wage_gap_by_branch(fx["w"], fx["p"])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_branch_names_are_never_cut(spark):
    from wagebasket.plans.publish import branch_name_length_check
    long_name = "Č" * 71  # made up: 71 characters, 142 bytes in UTF-8
    b = spark.createDataFrame([("L", long_name), ("S", "Short"), ("N", None)], INDUSTRY_BRANCHES)
    got = branch_name_length_check(b).collect()
    assert [(r.code, r.name_length) for r in got] == [("L", 71)]
