"""Fits, draws and sketches against brute force, on rows made up for the tests and on the given tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagebasket import jobs
from wagebasket.plans import merge, outlets, phases, quantiles, ranges
from wagebasket.sources.schemas import FOOD_PRICES
from wagebasket.sources.tables import Sources


def prices(spark, rows):
    """Observations from (value, food code, year, outlet)."""
    now = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, None if v is None else Decimal(str(round(v, 2))), food, dt.date(year, 1 + i % 12, 1 + i % 28), dt.date(year, 12, 31), None, outlet, now)
                                  for i, (v, food, year, outlet) in enumerate(rows)], FOOD_PRICES)


def foods(spark):
    return spark.createDataFrame([(1, "milk", 1.0, "l"), (2, "milk", 1.0, "l"), (3, "bread", 1.0, "kg"), (4, "salt", 1.0, "kg"), (5, None, 1.0, "kg")],
                                 "code int, name string, price_value double, price_unit string")


def test_outlet_levels_are_taken_out(spark):
    """Prices follow a planted index exactly, while dear outlets come in and cheap ones leave."""
    rng, index, rows = random.Random(8), {}, []
    for food, name in ((1, "milk"), (2, "milk"), (3, "bread")):
        for year in range(2006, 2012):
            level = index.setdefault((name, year), rng.uniform(500, 2000))
            for outlet in range(40):
                if abs(outlet / 8 - (year - 2006)) < 1.5 and rng.random() < 0.8:
                    rows.append((level * (1 + outlet), food, year, outlet))
    rows += [(5, 4, 2006, 900), (7, 4, 2007, 901), (9.0, 99, 2007, 1), (None, 1, 2007, 1), (-3, 1, 2007, 1), (77777, 3, 2008, 950)]
    found = {(r.food, r.year): r for r in outlets.price_index_outlet_adjusted(prices(spark, rows).repartition(4), foods(spark)).collect()}
    assert set(found) == {(name, year) for name, year in index if year > 2006}  # no outlet connects the years of salt
    for (name, year), r in found.items():
        assert r.price_ratio == pytest.approx(index[name, year] / index[name, year - 1], rel=1e-4)
    assert found["bread", 2008].n_rows == sum(1 for v, food, year, _ in rows if (food, year) == (3, 2008))


def test_outlet_fit_equals_least_squares(spark):
    rng = random.Random(9)
    rows = [(math.exp(rng.gauss(3, 1)), rng.choice([1, 2, 3, 4]), rng.randrange(2006, 2011), rng.randrange(70)) for _ in range(250)]
    names = {1: "milk", 2: "milk", 3: "bread", 4: "salt"}
    rows = [(round(v, 2), food, year, outlet) for v, food, year, outlet in rows]
    cells = {c: i for i, c in enumerate(sorted({(names[food], year) for _, food, year, _ in rows}))}
    matrix = np.zeros((len(rows), len(cells) + 70))
    for i, (_, food, year, outlet) in enumerate(rows):
        matrix[i, [cells[names[food], year], len(cells) + outlet]] = 1
    fit = np.linalg.lstsq(matrix, np.log([r[0] for r in rows]), rcond=None)[0]
    found = outlets.price_index_outlet_adjusted(prices(spark, rows).repartition(3), foods(spark)).collect()
    assert len(found) == 12
    for r in found:
        assert r.price_ratio == pytest.approx(math.exp(fit[cells[r.food, r.year]] - fit[cells[r.food, r.year - 1]]), rel=1e-6)


def best_split(values: list[int], most: int) -> list[int]:
    """First places of the runs, by trying every split."""
    n, count = len(values), max(1, min(most, len(values) // 3))
    tried = []
    for starts in itertools.combinations(range(1, n), count - 1):
        ends = [0, *starts, n]
        runs = [values[a:b] for a, b in zip(ends, ends[1:])]
        if count == 1 or min(map(len, runs)) >= 3:
            tried.append((sum(sum((x - Fraction(sum(r), len(r))) ** 2 for x in r) for r in runs), [0, *starts]))
    return min(tried)[1]


@pytest.mark.parametrize("most", [1, 3, 4])
def test_growth_phases_equal_the_best_of_all_splits(spark, most):
    rng = random.Random(most)
    series = {f"b{n}": [(2000 + i + (i > 4), rng.choice([-150, 0, 0, 325, 1000])) for i in range(n)] for n in range(1, 15)} | {"flat": [(2000 + i, 5) for i in range(12)]}
    rows = [(b, year, Decimal(x) / 100) for b, values in series.items() for year, x in values] + [("b9", 1990, None), ("none", 2000, None)]
    trend = spark.createDataFrame(rows, "branch string, cur_year int, salary_increase_pct decimal(18, 2)")
    found = defaultdict(list)
    for r in sorted(phases.wage_growth_phases(trend, most).collect()):
        found[r.branch].append(tuple(r)[2:])
    assert set(found) == set(series)
    for branch, values in series.items():
        starts = best_split([x for _, x in values], most)
        runs = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        assert [(r[0][0], r[-1][0], len(r)) for r in runs] == [f[:3] for f in found[branch]]
        assert all(abs(float(f[3]) - sum(x for _, x in r) / len(r) / 100) < 0.0051 for r, f in zip(runs, found[branch]))


def test_rolling_quantiles_stay_within_their_error(spark, sf01, tmp_path):
    src, target = Sources(spark, sf01), str(tmp_path)
    late = F.col("id") % 50 == 0
    assert len(quantiles.store_summaries(src.food_prices.where((F.year("date_from") < 2015) & ~late), target)) == 9 * 12
    written = quantiles.store_summaries(src.food_prices.where((F.year("date_from") < 2016) & (~late | (F.col("date_from") > "2014-06-30"))), target)
    assert len(written) == 12 + 6  # the new months, and those with late rows
    assert quantiles.store_summaries(src.food_prices, target) and not quantiles.store_summaries(src.food_prices, target)
    names = {r.code: r.name for r in src.food_categories.collect()}
    values = defaultdict(list)
    for r in src.food_prices.where("value is not null").collect():
        if names.get(r.category_code) is not None:
            values[names[r.category_code], r.date_from.year * 12 + r.date_from.month - 1].append(r.value)
    found = quantiles.price_quantiles_rolling(spark, target, src.food_categories).collect()
    assert {(r.food, r.month.year * 12 + r.month.month - 1) for r in found} == set(values)
    for r in found:
        last = r.month.year * 12 + r.month.month - 1
        rows = np.array(sorted(x for m in range(last - 11, last + 1) for x in values.get((r.food, m), [])))
        assert r.n_values == len(rows)
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low, high = np.searchsorted(rows, value, "left") + 1, np.searchsorted(rows, value, "right")
            assert low <= high and low - 0.01 * len(rows) - 1 <= q * len(rows) <= high + 0.01 * len(rows) + 1


def test_drawn_means_weigh_every_row_of_an_id_alike(spark):
    rng = random.Random(1)
    rows = [(i % 40, None if i % 9 == 0 else Decimal(rng.randrange(-500, 10**6)) / 100, f"g{i % 3}", 2000 + i % 2) for i in range(400)] + [(7, None, "empty", 2000)]
    table = spark.createDataFrame(rows, "id long, value decimal(18, 2), name string, year int").repartition(5)
    draws = 30
    times = dict(zip(range(40), ranges.counted_times(np.arange(40), draws, 1)))
    means = ranges.drawn_means(table, ["name", "year"], 2, draws, table=1).to_pylist()
    assert len(means) == 7
    for group in means:
        own = [r for r in rows if r[2:] == (group["name"], group["year"])]
        for d in range(draws + 1):
            n = sum(times[r[0]][d] for r in own)
            assert group["present"][d] == (n > 0)
            if sum(times[r[0]][d] for r in own if r[1] is not None):
                total = Fraction(sum((r[1] or 0) * int(times[r[0]][d]) for r in own))
                assert abs(group["means"][d] - total * 100 / int(n)) <= Fraction(1, 2)
            else:
                assert not n or group["means"][d] == ranges.MISSING


def test_counts_are_poisson_and_independent():
    times = ranges.counted_times(np.arange(20_000), 40)[:, 1:]
    other = ranges.counted_times(np.arange(20_000), 40, 1)[:, 1:]
    for k in range(5):
        assert np.mean(times == k) == pytest.approx(math.exp(-1) / math.factorial(k), abs=0.003)
    assert np.abs(np.corrcoef(times.T) - np.eye(40)).max() < 0.04
    assert abs(np.corrcoef(times.ravel(), other.ravel())[0, 1]) < 0.01


def test_sums_of_large_values_are_exact():
    rng = np.random.default_rng(2)
    ids, cents, known = np.arange(-500, 500), rng.integers(-10**15, 10**15, 1000), rng.random(1000) < 0.8
    times = ranges.counted_times(ids, 50, 1)
    expected = [(times * weight[:, None]).sum(axis=0) for weight in (cents, known, np.ones(1000, dtype=np.int64))]
    assert (ranges._weighted(ids, cents, known, 50, 1) == np.stack(expected)).all()


def test_ranges_hold_the_summarys_answers_whatever_the_order(spark, odd):
    summary = {r.measure: r.value for r in jobs.research_summary(spark, odd).where("question = 5").collect()}
    found = jobs.gdp_answers_range(spark, odd).collect()
    assert {r.measure: r.value for r in found} == summary
    assert all(r.low <= r.value <= r.high and r.low < r.high for r in found)
    src = Sources(spark, odd)
    again = ranges.gdp_answers_range(src.payroll.orderBy("value").repartition(7), src.industry_branches, src.food_prices.repartition(5), src.food_categories,
                                     src.price_regions, jobs.secondary_mart(spark, odd))
    assert sorted(again.collect()) == sorted(found)
