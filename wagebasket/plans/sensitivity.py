"""How far the panels' figures depend on what they are built from.

Pay basis, later revisions, the set of outlets, figures reported for the whole country, and the years a
trend is fitted on: each function puts two such readings side by side. Raw rows are read once and reduced
by aggregates with a partial step; windows run over panels only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.columns import decimal, mean, pct_change, staged_mean
from wagebasket.functions.sqltext import pct, round_div
from wagebasket.operators.panel import prior
from wagebasket.plans.marts import (PRICE_BY_REGION_YEAR_SQL, PRICE_BY_YEAR_SQL, WAGE_BY_BRANCH_YEAR_SQL,
                                    WAGE_VALUE_TYPE, branch_rows)
from wagebasket.plans.merge import PRICE_KEY, PRICES_INCREMENTAL_MERGE_SQL, latest_observations
from wagebasket.plans.prices import PRICE
from wagebasket.plans.wages import WAGE, ranked_wages

HEAD_COUNT_BASIS = 100
FULL_TIME_BASIS = 205


def _panel_mean(condition) -> F.Column:
    """The wage panel's mean over the rows of a group that meet ``condition``."""
    return staged_mean(F.when(condition, F.col("value")), F.when(condition, F.col("payroll_year")), 0)


def wage_basis_gap(payroll: DataFrame, branches: DataFrame) -> DataFrame:
    """Mean wage per head and per full-time job, and how much higher the latter is.

    A wide gap shows a branch where part-time work lowers pay per head.
    """
    basis = F.col("calculation_code")
    rows = branch_rows(payroll, branches).filter(
        basis.isin(HEAD_COUNT_BASIS, FULL_TIME_BASIS) & F.col("branch").isNotNull() & F.col("payroll_year").isNotNull())
    return (rows.groupBy("branch", "payroll_year")
            .agg(_panel_mean(basis == HEAD_COUNT_BASIS).alias("wage_per_head"),
                 _panel_mean(basis == FULL_TIME_BASIS).alias("wage_full_time"))
            .withColumn("gap_pct", pct_change("wage_full_time", "wage_per_head")))


def wage_revision_impact(payroll: DataFrame, branches: DataFrame) -> DataFrame:
    """The wage panel from first published figures beside the one from current figures.

    One aggregate by id finds both versions. A revision may move a figure to another branch or year: it counts
    in its old group first and in its new group now.
    """
    row = F.struct("value", "value_type_code", "industry_branch_code", "payroll_year")
    ends = payroll.groupBy("id").agg(
        F.min_by(row, "published_at").alias("old"), F.max_by(row, "published_at").alias("new"),
        (F.min("published_at") < F.max("published_at")).alias("revised"))
    versions = ends.select("revised", F.posexplode(F.array("old", "new")).alias("current", "r")).select(
        "revised", (F.col("current") == 1).alias("current"), "r.*")
    rows = branch_rows(versions, branches).filter(F.col("branch").isNotNull() & F.col("payroll_year").isNotNull())
    return (rows.groupBy("branch", "payroll_year")
            .agg(_panel_mean(~F.col("current")).alias("wage_first"), _panel_mean(F.col("current")).alias("wage_current"),
                 F.count_if(F.col("current") & F.col("revised")).alias("n_revised"))
            .select("branch", "payroll_year", "wage_first", "wage_current",
                    pct_change("wage_current", "wage_first").alias("change_pct"), "n_revised"))


def matched_outlet_price_change(food_prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Yearly price ratio per food over outlets observed in both years, each outlet and code counting once.

    New and closed outlets have no influence, so a changing set of outlets doesn't pass for inflation.
    """
    seen = latest_observations(food_prices.select(*PRICE_KEY, "value", "loaded_at", "id"))
    names = categories.select(F.col("code").alias("category_code"), F.col("name").alias("food"))
    means = (seen.filter(F.col("value").isNotNull())
             .groupBy("outlet_id", "category_code", F.year("date_from").alias("year"))
             .agg((F.sum("value").cast("double") / F.count("value")).alias("price")))
    pairs = prior(means, ["outlet_id", "category_code"], "year", ["price"]).filter("price > 0 and prev_price > 0")
    return (pairs.join(names, "category_code").groupBy("food", "year")
            .agg(F.count(F.lit(1)).alias("n_matches"), F.exp(F.avg(F.log(F.col("price") / F.col("prev_price")))).alias("price_ratio")))


def national_figures_reconciliation(payroll: DataFrame, food_prices: DataFrame, categories: DataFrame,
                                    wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Figures reported for the whole country beside the national means derived from branches and regions.

    Reported rows carry no branch or region code, so the panels leave them out.
    """
    none = F.lit(None)

    def side(df: DataFrame, kind: str, item, year: str, reported, derived) -> DataFrame:
        return df.filter(F.col(year).isNotNull()).select(
            F.lit(kind).alias("kind"), item.cast("string").alias("item"), F.col(year).alias("year"),
            reported.cast(decimal(2)).alias("reported"), derived.cast(decimal(2)).alias("derived"))

    whole = (payroll.filter((F.col("value_type_code") == WAGE_VALUE_TYPE) & F.col("industry_branch_code").isNull())
             .groupBy("payroll_year").agg(staged_mean("value", "payroll_year", 0).alias("figure")))
    names = categories.select(F.col("code").alias("category_code"), F.col("name").alias("food"))
    priced = (food_prices.filter(F.col("region_code").isNull()).join(names, "category_code")
              .groupBy("food", F.year("date_from").alias("year")).agg(staged_mean("value", F.year("date_from"), 2).alias("figure")))
    both = (side(whole, "wage", none, "payroll_year", F.col("figure"), none)
            .unionByName(side(wages.groupBy("payroll_year").agg(mean(WAGE, 0).alias("figure")), "wage", none, "payroll_year", none, F.col("figure")))
            .unionByName(side(priced, "price", F.col("food"), "year", F.col("figure"), none))
            .unionByName(side(prices.filter(F.col("foodstuff").isNotNull()), "price", F.col("foodstuff"), "year", none, F.col(PRICE))))
    return (both.groupBy("kind", "item", "year").agg(F.max("reported").alias("reported"), F.max("derived").alias("derived"))
            .withColumn("diff_pct", pct_change("derived", "reported")))


def price_region_convergence(regional: DataFrame) -> DataFrame:
    """Relative spread of each food's regional prices per year, and whether it narrows over the years.

    ``narrows`` is the direction of the least-squares line of the spread over all years of the food.
    """
    price = F.col("avg_price").cast("double")
    spread = (regional.filter(F.col("food").isNotNull() & F.col("year").isNotNull() & F.col("avg_price").isNotNull())
              .groupBy("food", "year")
              .agg(F.count(F.lit(1)).alias("n_regions"), F.stddev_pop(price).alias("_sd"), F.avg(price).alias("_mean"))
              .select("food", "year", "n_regions",
                      F.when((F.col("n_regions") > 1) & (F.col("_mean") > 0), F.col("_sd") / F.col("_mean")).alias("cv")))
    food = Window.partitionBy("food")
    slope = F.regr_slope("cv", (F.col("year") - 2000).cast("double")).over(food)
    return spread.withColumn("narrows", F.when(F.count("cv").over(food) > 1, slope < -1e-9))


def forecast_backtest(wages: DataFrame, prices: DataFrame, min_years: int = 3) -> DataFrame:
    """Mean error of linear forecasts in past years, beside that of repeating the last value.

    Each year is forecast from earlier years only. Years without a figure the year before, or with fewer than
    ``min_years`` earlier figures, are no trials.
    """
    priced = prices.filter(F.col("foodstuff").isNotNull() & F.col("year").isNotNull() & F.col(PRICE).isNotNull())
    series = (ranked_wages(wages).select(F.lit("wage").alias("kind"), F.col("branch").alias("name"), F.col("payroll_year").alias("year"),
                                         F.col(WAGE).cast("double").alias("v"))
              .unionByName(priced.select(F.lit("price").alias("kind"), F.col("foodstuff").alias("name"), "year",
                                         F.col(PRICE).cast("double").alias("v"))))
    years = Window.partitionBy("kind", "name").orderBy("year")
    before, last = years.rowsBetween(Window.unboundedPreceding, -1), years.rangeBetween(-1, -1)
    x = (F.col("year") - 2000).cast("double")
    trials = series.select(
        "kind", "name", "v", F.count("v").over(before).alias("n"), F.first("v").over(last).alias("naive"),
        (F.regr_intercept("v", x).over(before) + F.regr_slope("v", x).over(before) * x).alias("trend"),
    ).filter((F.col("v") != 0) & F.col("naive").isNotNull() & (F.col("n") >= min_years))

    def error(forecast: str) -> F.Column:
        return F.round(F.avg(F.abs(F.col(forecast) - F.col("v")) * 100 / F.abs("v")), 2).cast(decimal(2))

    return trials.groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("n_trials"), error("trend").alias("trend_error_pct"), error("naive").alias("naive_error_pct"))


# Reference SQL (DuckDB).

def _panel_mean_sql(condition: str) -> str:
    return round_div(f"sum(CAST(value * 100 AS HUGEINT)) FILTER (WHERE {condition})",
                     f"100 * count(payroll_year) FILTER (WHERE {condition})", 0)


_NAMED = """b.name IS NOT NULL AND payroll_year IS NOT NULL AND value_type_code = 5958"""

WAGE_BASIS_GAP_SQL = f"""
WITH g AS (SELECT b.name AS branch, payroll_year, {_panel_mean_sql('calculation_code = 100')} AS wage_per_head,
                  {_panel_mean_sql('calculation_code = 205')} AS wage_full_time
           FROM payroll p JOIN industry_branches b ON p.industry_branch_code = b.code
           WHERE {_NAMED} AND calculation_code IN (100, 205) GROUP BY b.name, payroll_year)
SELECT *, {pct('wage_full_time', 'wage_per_head', 0)} AS gap_pct FROM g
"""

WAGE_REVISION_IMPACT_SQL = f"""
WITH d AS (SELECT DISTINCT id, published_at, value, value_type_code, industry_branch_code, payroll_year FROM payroll),
m AS (SELECT *, min(published_at) OVER (PARTITION BY id) AS a, max(published_at) OVER (PARTITION BY id) AS z FROM d),
g AS (SELECT b.name AS branch, payroll_year, {_panel_mean_sql('published_at = a')} AS wage_first,
             {_panel_mean_sql('published_at = z')} AS wage_current,
             count(*) FILTER (WHERE published_at = z AND a < z) AS n_revised
      FROM m JOIN industry_branches b ON m.industry_branch_code = b.code
      WHERE {_NAMED} AND published_at IN (a, z) GROUP BY b.name, payroll_year)
SELECT branch, payroll_year, wage_first, wage_current, {pct('wage_current', 'wage_first', 0)} AS change_pct, n_revised FROM g
"""

MATCHED_OUTLET_PRICE_CHANGE_SQL = f"""
WITH o AS ({PRICES_INCREMENTAL_MERGE_SQL}),
m AS (SELECT outlet_id, category_code, year(date_from) AS y, avg(CAST(value AS DOUBLE)) AS price
      FROM o WHERE value IS NOT NULL GROUP BY ALL)
SELECT c.name AS food, CAST(n.y AS INTEGER) AS year, count(*) AS n_matches, exp(avg(ln(n.price / l.price))) AS price_ratio
FROM m n JOIN m l ON n.outlet_id = l.outlet_id AND n.category_code = l.category_code AND n.y - 1 = l.y
JOIN food_categories c ON c.code = n.category_code
WHERE n.price > 0 AND l.price > 0 GROUP BY c.name, n.y
"""

NATIONAL_FIGURES_RECONCILIATION_SQL = f"""
WITH w AS ({WAGE_BY_BRANCH_YEAR_SQL}), p AS ({PRICE_BY_YEAR_SQL}),
r AS (SELECT 'wage' AS kind, NULL AS item, payroll_year AS year,
             {round_div('sum(CAST(value * 100 AS HUGEINT))', '100 * count(payroll_year)', 0)} AS figure
      FROM payroll WHERE industry_branch_code IS NULL AND value_type_code = 5958 GROUP BY payroll_year
      UNION ALL
      SELECT 'price', c.name, year(date_from), {round_div('sum(CAST(value * 100 AS HUGEINT))', '100 * count(*)', 2)}
      FROM food_prices f JOIN food_categories c ON f.category_code = c.code WHERE region_code IS NULL GROUP BY c.name, year(date_from)),
d AS (SELECT 'wage' AS kind, NULL AS item, payroll_year AS year,
             {round_div('sum(CAST(avg_wage_per_branch AS HUGEINT))', 'count(avg_wage_per_branch)', 0)} AS figure FROM w GROUP BY payroll_year
      UNION ALL SELECT 'price', foodstuff, year, avg_price_year FROM p WHERE foodstuff IS NOT NULL),
b AS (SELECT coalesce(r.kind, d.kind) AS kind, coalesce(r.item, d.item) AS item, CAST(coalesce(r.year, d.year) AS INTEGER) AS year,
             CAST(r.figure AS DECIMAL(18,2)) AS reported, CAST(d.figure AS DECIMAL(18,2)) AS derived
      FROM r FULL JOIN d ON r.kind = d.kind AND r.item IS NOT DISTINCT FROM d.item AND r.year = d.year)
SELECT *, {pct('derived', 'reported')} AS diff_pct FROM b WHERE year IS NOT NULL
"""

PRICE_REGION_CONVERGENCE_SQL = f"""
WITH g AS (SELECT food, year, count(*) AS n_regions,
                  CASE WHEN count(*) > 1 AND avg(avg_price) > 0
                       THEN stddev_pop(CAST(avg_price AS DOUBLE)) / avg(CAST(avg_price AS DOUBLE)) END AS cv
           FROM ({PRICE_BY_REGION_YEAR_SQL}) WHERE food IS NOT NULL AND year IS NOT NULL AND avg_price IS NOT NULL
           GROUP BY food, year),
s AS (SELECT food, count(cv) AS n, regr_slope(cv, CAST(year - 2000 AS DOUBLE)) AS slope FROM g GROUP BY food)
SELECT g.*, CASE WHEN s.n > 1 THEN s.slope < -1e-9 END AS narrows FROM g JOIN s ON g.food = s.food
"""

FORECAST_BACKTEST_SQL = f"""
WITH s AS (SELECT 'wage' AS kind, branch AS name, payroll_year AS year, CAST(avg_wage_per_branch AS DOUBLE) AS v FROM ({WAGE_BY_BRANCH_YEAR_SQL})
           UNION ALL SELECT 'price', foodstuff, year, CAST(avg_price_year AS DOUBLE) FROM ({PRICE_BY_YEAR_SQL})),
t AS (SELECT a.kind, a.name, a.v, count(*) AS n, max(b.v) FILTER (WHERE b.year = a.year - 1) AS naive,
             regr_intercept(b.v, CAST(b.year - a.year AS DOUBLE)) AS trend
      FROM s a JOIN s b ON a.kind = b.kind AND a.name = b.name AND b.year < a.year AND b.v IS NOT NULL
      WHERE a.v <> 0 GROUP BY a.kind, a.name, a.year, a.v)
SELECT kind, name, count(*) AS n_trials, CAST(round(avg(abs(trend - v) * 100 / abs(v)), 2) AS DECIMAL(18,2)) AS trend_error_pct,
       CAST(round(avg(abs(naive - v) * 100 / abs(v)), 2) AS DECIMAL(18,2)) AS naive_error_pct
FROM t WHERE n >= 3 AND naive IS NOT NULL GROUP BY kind, name
"""
