"""The annual panels and the two marts.

``wage_by_branch_year`` (W), ``price_by_region_year`` and ``price_by_year`` (P)
collapse the two large, growing tables early: each is a partial aggregate on
the executors, one shuffle of a few rows per group, and a final aggregate.
Dimension tables are fixed code lists; the joins to them are equi-joins that
Spark broadcasts when their measured size is below the broadcast threshold
and shuffles otherwise. Everything downstream reads the small panels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.functions.columns import contains_none, decimal, equals_ignore_case, pct_change, staged_mean
from wagebasket.functions.sqltext import cents, pct, round_div

WAGE_VALUE_TYPE = 5958
HEADCOUNT_VALUE_TYPE = 316
ELIGIBLE_YEARS = (2000, 2021)
EXCLUDED_GOVERNMENTS = ("Territory", "of", "administrated", "occupied")


def branch_rows(payroll: DataFrame, branches: DataFrame, value_type: int = WAGE_VALUE_TYPE) -> DataFrame:
    """Payroll rows of one value type with a branch code, named by exact code.

    Unknown codes get a NULL ``branch``; codes sharing a name later merge.
    """
    rows = payroll.filter((F.col("value_type_code") == value_type) & F.col("industry_branch_code").isNotNull())
    names = branches.select(F.col("code").alias("industry_branch_code"), F.col("name").alias("branch"))
    return rows.join(names, "industry_branch_code", "left")


def wage_by_branch_year(payroll: DataFrame, branches: DataFrame, value_type: int = WAGE_VALUE_TYPE) -> DataFrame:
    """W: mean gross wage per branch name and year, in whole units."""
    return (branch_rows(payroll, branches, value_type)
            .groupBy("branch", "payroll_year")
            .agg(staged_mean("value", "payroll_year", 0).alias("avg_wage_per_branch")))


def priced_rows(food_prices: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Price rows with a food name (NULL if unknown) in a region that has a name."""
    foods = categories.select(F.col("code").alias("category_code"), F.col("name").alias("food"))
    named = regions.filter(F.col("name").isNotNull()).select(
        F.col("code").alias("region_code"), F.col("name").alias("region"))
    return (food_prices.join(foods, "category_code", "left")
            .join(named, "region_code", "inner")
            .withColumn("year", F.year("date_from")))


def price_by_region_year(food_prices: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean price per food, calendar year and region, to two places."""
    return (priced_rows(food_prices, categories, regions)
            .groupBy("food", "year", "region")
            .agg(staged_mean("value", "year", 2).alias("avg_price")))


def price_by_year(regional: DataFrame) -> DataFrame:
    """P: the unweighted mean of the rounded regional means per food and year."""
    return (regional.filter(F.col("region").isNotNull())
            .groupBy(F.col("food").alias("foodstuff"), "year")
            .agg(staged_mean("avg_price", "year", 2).alias("avg_price_year")))


def price_panel(food_prices: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """P straight from the raw price rows."""
    return price_by_year(price_by_region_year(food_prices, categories, regions))


def wage_years(wages: DataFrame) -> DataFrame:
    """The distinct non-NULL years of the wage panel, as ``year``."""
    return wages.select(F.col("payroll_year").alias("year")).filter(F.col("year").isNotNull()).distinct()


def prices_in_wage_years(prices: DataFrame, wages: DataFrame) -> DataFrame:
    """P limited to years that have wages: a price year without wages reaches no answer."""
    return prices.join(wage_years(wages), "year", "left_semi")


def wage_price_mart(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Primary mart: each wage beside every national price of its year.

    A wage year without prices keeps one row with NULL food and price.
    """
    p = prices.select(F.col("year").alias("payroll_year"), "foodstuff", "avg_price_year")
    return (wages.join(p, "payroll_year", "left")
            .select("branch", "payroll_year", "avg_wage_per_branch", "foodstuff", "avg_price_year"))


def eligible_economies(economies: DataFrame, countries: DataFrame, years: Sequence[int] = ELIGIBLE_YEARS,
                       exclude: Sequence[str] = EXCLUDED_GOVERNMENTS) -> DataFrame:
    """Country-years with known GDP in ``years``, of countries not dependent, occupied or administered."""
    c = countries.filter(contains_none("government_type", exclude)).select(
        F.lower("country").alias("_key"), "continent")
    e = economies.filter(F.col("gdp").isNotNull() & F.col("year").between(years[0], years[1]))
    return (e.withColumn("_key", F.lower("country")).join(c, "_key", "inner")
            .select("country", "year", "gdp", "gini", "population", "continent"))


def gdp_growth_mart(eligible: DataFrame, continent: str | None = "Europe", max_year: int = ELIGIBLE_YEARS[1]) -> DataFrame:
    """Secondary mart: year-on-year GDP growth per country.

    Every pair of a country-year with the same country's previous year counts,
    so a repeated country-year multiplies rows; nothing is de-duplicated.
    Growth uses the unrounded GDP; the output GDP is rounded.
    """
    cur = eligible.filter(F.col("year") <= max_year)
    if continent is not None:
        cur = cur.filter(equals_ignore_case("continent", continent))
    cur = cur.select(F.lower("country").alias("_key"), "country", "year", "gdp", "population", "gini")
    prev = eligible.select(F.lower("country").alias("_pkey"), F.col("year").alias("year_prev"),
                           F.col("gdp").alias("_pgdp"))
    pairs = cur.join(prev, (cur["_key"] == prev["_pkey"]) & (cur["year"] - 1 == prev["year_prev"]), "inner")
    return pairs.select(
        "country",
        F.round("gdp", 0).cast(decimal(0, 20)).alias("gdp"),
        F.col("year").alias("cur_year"),
        "year_prev",
        pct_change("gdp", "_pgdp").alias("gdp_growth"),
        F.col("population").alias("population_cur_y"),
        "gini",
    )


def booms(growth: DataFrame, country: str, min_growth: float = 5) -> DataFrame:
    """Distinct boom years of one country: GDP growth strictly above ``min_growth``."""
    return (growth.filter(equals_ignore_case("country", country) & (F.col("gdp_growth") > min_growth))
            .select("cur_year", "gdp", "gdp_growth").distinct())


# Reference SQL (DuckDB) of the panels, written from the definitions above.

WAGE_BY_BRANCH_YEAR_SQL = f"""
SELECT b.name AS branch, p.payroll_year,
       {round_div(f"sum({cents('p.value')})", "100 * count(p.payroll_year)", 0)} AS avg_wage_per_branch
FROM payroll p LEFT JOIN industry_branches b ON p.industry_branch_code = b.code
WHERE p.value_type_code = 5958 AND p.industry_branch_code IS NOT NULL
GROUP BY b.name, p.payroll_year
"""

PRICE_BY_REGION_YEAR_SQL = f"""
SELECT c.name AS food, CAST(year(p.date_from) AS INTEGER) AS year, r.name AS region,
       {round_div(f"sum({cents('p.value')})", "100 * count(year(p.date_from))", 2)} AS avg_price
FROM food_prices p
LEFT JOIN food_categories c ON p.category_code = c.code
JOIN price_regions r ON p.region_code = r.code
WHERE r.name IS NOT NULL
GROUP BY c.name, r.name, year(p.date_from)
"""

PRICE_BY_YEAR_SQL = f"""
WITH regional AS ({PRICE_BY_REGION_YEAR_SQL})
SELECT food AS foodstuff, year,
       {round_div(f"sum({cents('avg_price')})", "100 * count(year)", 2)} AS avg_price_year
FROM regional WHERE region IS NOT NULL
GROUP BY food, year
"""

PRIMARY_MART_SQL = f"""
WITH w AS ({WAGE_BY_BRANCH_YEAR_SQL}), p AS ({PRICE_BY_YEAR_SQL})
SELECT w.branch, w.payroll_year, w.avg_wage_per_branch, p.foodstuff, p.avg_price_year
FROM w LEFT JOIN p ON w.payroll_year = p.year
"""

ELIGIBLE_ECONOMIES_SQL = """
SELECT e.country, e.year, e.gdp, e.gini, e.population, c.continent
FROM economies e JOIN countries c ON lower(e.country) = lower(c.country)
WHERE c.government_type IS NOT NULL
  AND c.government_type NOT ILIKE '%Territory%' AND c.government_type NOT ILIKE '%of%'
  AND c.government_type NOT ILIKE '%administrated%' AND c.government_type NOT ILIKE '%occupied%'
  AND e.gdp IS NOT NULL AND e.year BETWEEN 2000 AND 2021
"""

SECONDARY_MART_SQL = f"""
WITH e AS ({ELIGIBLE_ECONOMIES_SQL})
SELECT c.country,
       {round_div(cents('c.gdp'), '100', 0, 20)} AS gdp,
       c.year AS cur_year, p.year AS year_prev,
       {pct('c.gdp', 'p.gdp')} AS gdp_growth,
       c.population AS population_cur_y, c.gini
FROM e c JOIN e p ON lower(c.country) = lower(p.country) AND c.year - 1 = p.year
WHERE c.year <= 2021 AND lower(c.continent) = 'europe'
"""

# The primary mart rows of one branch; ``{branch}`` is filled with the name, quotes doubled.
PRIMARY_MART_SQL_FOR_BRANCH = "SELECT * FROM (" + PRIMARY_MART_SQL.replace("{", "{{").replace("}", "}}") + \
    ") WHERE branch = '{branch}'"
