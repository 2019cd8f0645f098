"""Queries whose result SQL cannot state exactly, checked against brute force in pandas.

Approximate quantiles must return an actual value within the promised rank
error, approximate counts must be within 5 % of the exact count, the
iterative trim must equal a direct per-cell loop, and the per-food lag
correlation must equal numpy's Pearson correlation of the same pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from compare import data_root
from wagebasket import jobs

FOLDERS = ("sf0.01", "odd")


def _pdf(spark, folder: str, name: str) -> pd.DataFrame:
    return spark.read.parquet(f"{data_root()}/{folder}/{name}.parquet").toPandas()


def _check_quantiles(got: pd.DataFrame, values: dict, qs: dict) -> None:
    for row in got.itertuples(index=False):
        d = row._asdict()
        key = tuple(d[k] for k in values["keys"])
        vals = np.sort(np.array(values["groups"][key], dtype=float))
        n = len(vals)
        assert d["n_values"] == n
        for col, q in qs.items():
            v = float(d[col])
            assert v in set(vals), (key, col, v)
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, col, v, lo, hi, target)


NONE = "<no branch>"


@pytest.mark.parametrize("folder", FOLDERS)
def test_wage_quantiles_are_real_values_within_rank_error(spark, folder):
    pay = _pdf(spark, folder, "payroll")
    br = _pdf(spark, folder, "industry_branches").rename(columns={"code": "industry_branch_code", "name": "branch"})
    rows = pay[(pay.value_type_code == 5958) & pay.industry_branch_code.notna()
               & pay.value.notna() & pay.payroll_year.notna()].merge(br, on="industry_branch_code", how="left")
    rows["branch"] = rows["branch"].fillna(NONE)
    lookup = {(b, int(y)): list(g.value) for (b, y), g in rows.groupby(["branch", "payroll_year"])}
    got = jobs.wage_quantiles_approx(spark, f"{data_root()}/{folder}").toPandas()
    got["branch"] = got["branch"].fillna(NONE)
    assert len(got) == len(lookup)
    _check_quantiles(got, {"keys": ["branch", "payroll_year"], "groups": lookup},
                     {"p10": 0.1, "p50": 0.5, "p90": 0.9})


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_are_real_values_within_rank_error(spark, folder):
    fp = _pdf(spark, folder, "food_prices")
    cat = _pdf(spark, folder, "food_categories")
    rows = fp[fp.value.notna() & fp.date_from.notna()].merge(
        cat.rename(columns={"code": "category_code", "name": "food"}), on="category_code", how="inner")
    rows["year"] = pd.to_datetime(rows.date_from).dt.year
    lookup = {(f, int(y)): list(g.value) for (f, y), g in rows.groupby(["food", "year"])}
    got = jobs.price_quantiles_approx(spark, f"{data_root()}/{folder}").toPandas()
    assert len(got) == len(lookup)
    _check_quantiles(got, {"keys": ["food", "year"], "groups": lookup}, {"p05": 0.05, "p50": 0.5, "p95": 0.95})


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_counts_within_five_percent(spark, folder):
    from pyspark.sql import functions as F
    from wagebasket.plans.marts import branch_rows
    from wagebasket.sources.tables import Sources
    s = Sources(spark, f"{data_root()}/{folder}")
    exact = (branch_rows(s.payroll, s.industry_branches).filter(F.col("payroll_year").isNotNull())
             .groupBy("branch", "payroll_year").agg(F.countDistinct("reporter_id").alias("exact")))
    got = jobs.reporter_count_approx(spark, f"{data_root()}/{folder}")
    joined = got.join(exact, [got["branch"].eqNullSafe(exact["branch"]),
                              got["payroll_year"] == exact["payroll_year"]]).toPandas()
    assert len(joined) == got.count()
    assert ((joined.n_reporters - joined.exact).abs() <= 0.05 * joined.exact).all()

    named = s.price_regions.filter(F.col("name").isNotNull()).select(
        F.col("code").alias("region_code"), F.col("name").alias("region"))
    exact = (s.food_prices.join(named, "region_code").groupBy("region", F.year("date_from").alias("year"))
             .agg(F.countDistinct("outlet_id").alias("exact"), F.count(F.lit(1)).alias("rows")))
    got = jobs.outlet_count_approx(spark, f"{data_root()}/{folder}")
    joined = got.join(exact, ["region", "year"]).toPandas()
    assert len(joined) == got.count() == exact.count()
    assert (joined.n_rows == joined.rows).all()
    assert ((joined.n_outlets - joined.exact).abs() <= 0.05 * joined.exact).all()


def _trim(values: np.ndarray) -> np.ndarray:
    while True:
        mean, sd = values.mean(), values.std()
        keep = np.abs(values - mean) <= 3 * sd + 1e-9 * max(1.0, abs(mean))
        if keep.all():
            return values
        values = values[keep]


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_iterative_trim_matches_direct_loop(spark, folder):
    from pyspark.sql import functions as F
    from wagebasket.plans.marts import priced_rows
    from wagebasket.sources.tables import Sources
    s = Sources(spark, f"{data_root()}/{folder}")
    rows = (priced_rows(s.food_prices, s.food_categories, s.price_regions).filter(F.col("value").isNotNull())
            .select("food", "region", "year", F.col("value").cast("double").alias("v")).toPandas())
    want = {}
    for key, g in rows.groupby(["food", "region", "year"], dropna=False):
        kept = _trim(g.v.to_numpy())
        want[tuple(None if isinstance(k, float) and math.isnan(k) else k for k in key)] = (len(g), len(kept), kept.mean())
    got = jobs.price_outlier_trim_iterative(spark, f"{data_root()}/{folder}").toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        n_obs, n_kept, mean = want[(r.food, r.region, r.year)]
        assert (r.n_obs, r.n_kept) == (n_obs, n_kept)
        assert r.n_kept >= 1
        assert math.isclose(r.trimmed_mean, mean, rel_tol=1e-9)


def test_lag_correlation_matches_numpy(spark):
    folder = f"{data_root()}/sf0.01"
    p = jobs.price_by_year(spark, folder).toPandas()
    g = jobs.gdp_growth_all_countries(spark, folder).toPandas()
    g = g[g.country.str.lower() == "czech republic"].dropna(subset=["gdp_growth"])
    gy = {int(r.year): float(r.gdp_growth) / 100 for r in g.itertuples()}
    got = jobs.gdp_price_lag_correlation(spark, folder).toPandas()
    for food, grp in p.dropna(subset=["foodstuff"]).groupby("foodstuff"):
        prices = {int(r.year): r.avg_price_year for r in grp.itertuples()}
        growth = {y: float((v - prices[y - 1]) / prices[y - 1]) for y, v in prices.items()
                  if y - 1 in prices and v is not None and prices[y - 1] not in (None, 0)}
        for lag in (0, 1):
            pairs = [(gy[y], growth[y + lag]) for y in gy if y + lag in growth]
            row = got[(got.foodstuff == food) & (got.lag == lag)].iloc[0]
            assert row.n_pairs == len(pairs)
            if len(pairs) >= 3:
                a = np.array(pairs)
                r = np.corrcoef(a[:, 0], a[:, 1])[0, 1]
                assert math.isclose(row.pearson_r, r, rel_tol=1e-9, abs_tol=1e-12)


def test_clusters_cover_every_named_branch_once(spark):
    folder = f"{data_root()}/sf0.01"
    got = jobs.branch_wage_clusters(spark, folder).toPandas()
    w = jobs.wage_by_branch_year(spark, folder).toPandas()
    assert sorted(got.branch) == sorted(w.branch.dropna().unique())
    assert got.cluster.between(0, 2).all()
