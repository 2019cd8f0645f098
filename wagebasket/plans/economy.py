"""Question 5 and the country panels: does strong GDP growth show in wages or prices?

Boom years come from the GDP growth mart. Booms, yearly national wage sums and
the price pairs are all small (one row per year, or per food and year), so the
joins between them are cheap whatever the size of the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.functions.columns import contains_none, decimal, div_round, equals_ignore_case, growth_of_means, mean, pct_change
from wagebasket.functions.sqltext import cents, pct, round_div
from wagebasket.operators.panel import prior
from wagebasket.plans.marts import (EXCLUDED_GOVERNMENTS, ELIGIBLE_YEARS, PRICE_BY_YEAR_SQL, SECONDARY_MART_SQL,
                                    WAGE_BY_BRANCH_YEAR_SQL, booms)
from wagebasket.plans.wages import national_wage_sums

HOME_COUNTRY = "Czech republic"
MIN_GROWTH = 5


def _wage_growth_by_year(wages: DataFrame) -> DataFrame:
    """Per year with wages: the unrounded national mean and its growth from the previous year.

    Years without a previous year with wages keep NULL growth.
    """
    sums = national_wage_sums(wages)
    prev = sums.select(F.col("year").alias("_py"), F.col("wage_sum").alias("_ps"), F.col("wage_n").alias("_pn"))
    joined = sums.join(prev, sums["year"] - 1 == prev["_py"], "left")
    return joined.select(
        "year", "wage_sum", "wage_n", F.col("_py").isNotNull().alias("has_prev"),
        div_round("wage_sum", "wage_n", 0).alias("avg_salary"),
        growth_of_means(F.col("wage_sum"), F.col("wage_n"), F.col("_ps"), F.col("_pn")).alias("salary_raise_pct"),
        F.when(F.col("_pn") > 0, F.try_divide(
            (F.col("wage_sum") * F.col("_pn") - F.col("_ps") * F.col("wage_n")).cast("double"),
            (F.col("_ps") * F.col("wage_n")).cast("double"))).alias("salary_growth"))


def boom_years(growth: DataFrame, country: str = HOME_COUNTRY, min_growth: float = MIN_GROWTH) -> DataFrame:
    """Years in which the country's GDP grew strictly faster than ``min_growth`` percent."""
    return booms(growth, country, min_growth).select(F.lit(country).alias("country"), "cur_year", "gdp", "gdp_growth")


def gdp_wage_same_year(wages: DataFrame, growth: DataFrame, country: str = HOME_COUNTRY,
                       min_growth: float = MIN_GROWTH) -> DataFrame:
    """National wage growth in each boom year against the boom's GDP growth."""
    b = booms(growth, country, min_growth)
    w = _wage_growth_by_year(wages).filter("has_prev")
    out = b.join(w, b["cur_year"] == w["year"], "inner")
    return out.select(
        "year", "avg_salary", "gdp", "salary_raise_pct", F.col("gdp_growth").alias("gdp_raise_pct"),
        (F.col("salary_raise_pct") - F.col("gdp_growth")).cast(decimal(2)).alias("diff"))


def gdp_wage_next_year(wages: DataFrame, growth: DataFrame, country: str = HOME_COUNTRY,
                       min_growth: float = MIN_GROWTH) -> DataFrame:
    """National wage growth in the year after each boom; kept when the boom year has no wages."""
    b = booms(growth, country, min_growth)
    w = _wage_growth_by_year(wages)
    out = b.join(w, b["cur_year"] + 1 == w["year"], "inner")
    return out.select(
        "year", F.col("avg_salary").alias("avg_salary_year"), "salary_raise_pct",
        F.col("cur_year").alias("gdp_year"), "gdp", F.col("gdp_growth").alias("gdp_raise_pct"),
        (F.col("salary_raise_pct") - F.col("gdp_growth")).cast(decimal(2)).alias("diff"))


def _price_pairs(prices_with_wages: DataFrame) -> DataFrame:
    pairs = prior(prices_with_wages, ["foodstuff"], "year", ["avg_price_year"])
    return pairs.select("year", "foodstuff",
                        pct_change("avg_price_year", "prev_avg_price_year").alias("price_raise_pct"))


def gdp_price_same_year(prices_with_wages: DataFrame, growth: DataFrame, country: str = HOME_COUNTRY,
                        min_growth: float = MIN_GROWTH) -> DataFrame:
    """Each food's price growth in a boom year against the boom's GDP growth."""
    b = booms(growth, country, min_growth)
    p = _price_pairs(prices_with_wages)
    return (p.join(b, p["year"] == b["cur_year"], "inner")
            .select("year", "foodstuff", "price_raise_pct", F.col("gdp_growth").alias("gdp_raise_pct"),
                    (F.col("price_raise_pct") - F.col("gdp_growth")).cast(decimal(2)).alias("diff"))
            .distinct())


def gdp_price_next_year(prices_with_wages: DataFrame, growth: DataFrame, country: str = HOME_COUNTRY,
                        min_growth: float = MIN_GROWTH) -> DataFrame:
    """Each food's price growth in the year after a boom, against the boom's GDP growth."""
    b = booms(growth, country, min_growth)
    p = _price_pairs(prices_with_wages)
    return (p.join(b, p["year"] - 1 == b["cur_year"], "inner")
            .select(F.col("year").alias("price_year"), "foodstuff", "price_raise_pct",
                    F.col("cur_year").alias("gdp_year"), F.col("gdp_growth").alias("gdp_raise_pct"),
                    (F.col("price_raise_pct") - F.col("gdp_growth")).cast(decimal(2)).alias("difference"))
            .distinct()
            .orderBy("foodstuff"))


def _country_names(countries: DataFrame) -> DataFrame:
    """Countries keyed by their lower-case name; the first spelling wins if two differ only in case."""
    return (countries.groupBy(F.lower("country").alias("_key"))
            .agg(F.min("country").alias("_country"),
                 F.min_by(F.struct("continent", "government_type"), "country").alias("_c")))


def economies_dedup(economies: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per country and year, names aligned to the country list, conflicts flagged.

    A figure is kept when the group's non-NULL values agree and set to NULL
    when they disagree; ``conflict`` marks the latter.
    """
    names = _country_names(countries).select("_key", "_country")
    e = economies.withColumn("_key", F.lower("country")).join(names, "_key", "left")
    e = e.withColumn("country", F.coalesce("_country", "country"))

    def agreed(c: str) -> list[Column]:
        return [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]

    g = e.groupBy("country", "year").agg(F.count(F.lit(1)).alias("n_rows"),
                                          *agreed("gdp"), *agreed("population"), *agreed("gini"))

    def value(c: str) -> Column:
        return F.when(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.col(f"_min_{c}")).alias(c)

    def differs(c: str) -> Column:
        return F.coalesce(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(False))

    return g.select("country", "year", "n_rows", value("gdp"), value("population"), value("gini"),
                    (differs("gdp") | differs("population") | differs("gini")).alias("conflict"))


def economies_conflicts(conformed: DataFrame) -> DataFrame:
    """Country-years whose merged rows disagree, for review."""
    return conformed.filter("conflict")


def _matched(conformed: DataFrame, countries: DataFrame) -> DataFrame:
    names = _country_names(countries)
    return (conformed.withColumn("_key", F.lower("country")).join(names, "_key", "inner")
            .withColumn("country", F.col("_country"))
            .withColumn("continent", F.col("_c.continent"))
            .withColumn("government_type", F.col("_c.government_type"))
            .drop("_key", "_country", "_c"))


def gdp_growth_all_countries(conformed: DataFrame, countries: DataFrame, years: Sequence[int] = ELIGIBLE_YEARS,
                             exclude: Sequence[str] = EXCLUDED_GOVERNMENTS) -> DataFrame:
    """Year-on-year GDP growth of every eligible country on every continent."""
    e = (_matched(conformed, countries)
         .filter(F.col("gdp").isNotNull() & F.col("year").between(years[0], years[1])
                 & contains_none("government_type", exclude)))
    pairs = prior(e, ["country"], "year", ["gdp"])
    return pairs.select("country", "continent", "year", "gdp", pct_change("gdp", "prev_gdp").alias("gdp_growth"))


def gdp_growth_by_continent(all_growth: DataFrame, min_growth: float = MIN_GROWTH) -> DataFrame:
    """Mean GDP growth per continent and year, with the number of countries and of booms."""
    rows = all_growth.filter(F.col("gdp_growth").isNotNull())
    return rows.groupBy(F.lower(F.trim("continent")).alias("continent"), "year").agg(
        F.count(F.lit(1)).alias("n_countries"),
        mean("gdp_growth", 2).alias("mean_growth"),
        F.count_if(F.col("gdp_growth") > min_growth).alias("n_booms"))


def gdp_per_capita_panel(conformed: DataFrame, countries: DataFrame) -> DataFrame:
    """GDP per inhabitant per country and year, and its growth from the previous year.

    Growth compares the unrounded per-capita values, cross-multiplied:
    ``100 * (g1 * p0 - g0 * p1) / (g0 * p1)``.
    """
    rows = (_matched(conformed, countries)
            .filter(F.col("gdp").isNotNull() & (F.col("population") > 0)))
    pairs = prior(rows, ["country"], "year", ["gdp", "population"])
    pairs = rows.join(pairs.select("country", "year", "prev_gdp", "prev_population"), ["country", "year"], "left")
    g1, p1 = F.col("gdp").cast(T.DecimalType(38, 2)), F.col("population").cast(T.DecimalType(38, 0))
    g0, p0 = F.col("prev_gdp").cast(T.DecimalType(38, 2)), F.col("prev_population").cast(T.DecimalType(38, 0))
    growth = exact_ratio_round((g1 * p0 - g0 * p1) * 100, g0 * p1, 2)
    return pairs.select("country", "year", div_round("gdp", "population", 2, precision=20).alias("gdp_per_capita"),
                        growth.alias("growth_pct"))


def exact_ratio_round(num: Column, den: Column, places: int) -> Column:
    """``round(num / den, places)`` half away from zero, exact for wide decimal operands.

    Spark keeps only six fractional digits when dividing 38-digit decimals, so
    the quotient is first rounded from that candidate and then corrected by
    at most one unit with an exact test on ``num - q * den`` (no division).
    """
    unit = F.lit(10 ** -places).cast(T.DecimalType(places + 1, places)) if places else F.lit(1)
    q = F.round(F.try_divide(num, den), places)
    # 2 * |num - q * den| must not exceed |den| * unit; otherwise step towards the exact quotient.
    r2 = (num - q * den) * 2 * F.signum(den).cast("int")
    lim = F.abs(den) * unit
    q = (F.when(r2 > lim, q + unit).when(r2 < -lim, q - unit).otherwise(q))
    # Exactly half-way: take the value farther from zero.
    r2 = (num - q * den) * 2 * F.signum(den).cast("int")
    q = F.when((r2 == lim) & (q >= 0), q + unit).when((r2 == -lim) & (q <= 0), q - unit).otherwise(q)
    return F.when(den != 0, q.cast(T.DecimalType(18, places)))


def gini_change_by_country(conformed: DataFrame, countries: DataFrame) -> DataFrame:
    """Change in the Gini index between a country's first and last year with a figure."""
    rows = _matched(conformed, countries).filter(F.col("gini").isNotNull())
    g = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("_n"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("gini", "year").alias("gini_first"), F.max_by("gini", "year").alias("gini_last"))
    return (g.filter(F.col("_n") >= 2)
            .select("country", "first_year", "last_year", "gini_first", "gini_last",
                    (F.col("gini_last") - F.col("gini_first")).alias("gini_change")))


def country_match_report(economies: DataFrame, countries: DataFrame) -> DataFrame:
    """Economies names without an exact country match, and their match ignoring case."""
    exact = countries.select(F.col("country").alias("_exact"))
    names = _country_names(countries).select("_key", F.col("_country").alias("case_match"))
    missing = economies.join(exact, economies["country"] == exact["_exact"], "left_anti")
    counts = missing.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts.withColumn("_key", F.lower("country")).join(names, "_key", "left")
            .select("country", "n_rows", "case_match"))


def _gdp_growth_of(all_growth: DataFrame, country: str) -> DataFrame:
    return (all_growth.filter(equals_ignore_case("country", country) & F.col("gdp_growth").isNotNull())
            .select(F.col("year").alias("g_year"), (F.col("gdp_growth").cast("double") / 100).alias("g")))


def _lagged_pairs(g: DataFrame, series: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    lags = g.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("lag"))
    return lags.join(series, series["year"] == lags["g_year"] + lags["lag"], "inner").filter(
        F.col(value).isNotNull()).select(*keys, "lag", "g", value)


def _fit_columns(y: str, x: str = "g") -> list[Column]:
    return [F.count(F.lit(1)).alias("n_pairs"),
            F.corr(x, y).alias("_r"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
            F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"),
            F.regr_r2(y, x).alias("_r2")]


def _both_lags(spark, per_lag: DataFrame) -> DataFrame:
    lags = spark.range(2).select(F.col("id").cast("int").alias("lag"))
    return lags.join(per_lag, "lag", "left").withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)))


def gdp_wage_correlation(wages: DataFrame, all_growth: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Pearson correlation of GDP growth with national wage growth the same and the next year."""
    s = _wage_growth_by_year(wages).select("year", F.col("salary_growth").alias("s"))
    pairs = _lagged_pairs(_gdp_growth_of(all_growth, country), s, "s")
    fit = pairs.groupBy("lag").agg(*_fit_columns("s"))
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return _both_lags(wages.sparkSession, fit).select(
        "lag", "n_pairs", F.when(ok, F.col("_r")).alias("pearson_r")).orderBy("lag")


def gdp_wage_elasticity(wages: DataFrame, all_growth: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Least-squares line of national wage growth on GDP growth, same and next year."""
    s = _wage_growth_by_year(wages).select("year", F.col("salary_growth").alias("s"))
    pairs = _lagged_pairs(_gdp_growth_of(all_growth, country), s, "s")
    fit = pairs.groupBy("lag").agg(*_fit_columns("s"))
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0)
    return _both_lags(wages.sparkSession, fit).select(
        "lag", "n_pairs", F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"), F.when(ok, F.col("_r2")).alias("r_squared")).orderBy("lag")


def gdp_price_lag_correlation(prices: DataFrame, all_growth: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Per food, Pearson correlation of GDP growth with its price growth the same and the next year."""
    pairs = prior(prices, ["foodstuff"], "year", ["avg_price_year"])
    p = pairs.filter(F.col("prev_avg_price_year") != 0).select(
        "foodstuff", "year",
        F.try_divide((F.col("avg_price_year") - F.col("prev_avg_price_year")).cast("double"),
                     F.col("prev_avg_price_year").cast("double")).alias("p"))
    matched = _lagged_pairs(_gdp_growth_of(all_growth, country), p, "p", keys=["foodstuff"])
    fit = matched.groupBy("foodstuff", "lag").agg(*_fit_columns("p"))
    foods = prices.filter(F.col("foodstuff").isNotNull()).select("foodstuff").distinct()
    grid = foods.select("foodstuff", F.explode(F.array(F.lit(0), F.lit(1))).alias("lag"))
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return (grid.join(fit, ["foodstuff", "lag"], "left")
            .select("foodstuff", "lag", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
                    F.when(ok, F.col("_r")).alias("pearson_r")))


# Reference SQL (DuckDB).

_W = f"w AS ({WAGE_BY_BRANCH_YEAR_SQL})"
_NAT = ("nat AS (SELECT payroll_year AS year, sum(" + cents("avg_wage_per_branch", 0)
        + ") AS s, count(avg_wage_per_branch) AS n FROM w WHERE payroll_year IS NOT NULL GROUP BY payroll_year)")
_BOOMS = (f"g AS ({SECONDARY_MART_SQL}), "
          "b AS (SELECT DISTINCT cur_year, gdp, gdp_growth FROM g WHERE lower(country) = 'czech republic' AND gdp_growth > 5)")
_GROWTH = ("CASE WHEN c.n > 0 AND p.n > 0 THEN "
           + round_div("(c.s * p.n - p.s * c.n) * 100", "p.s * c.n", 2) + " END")

BOOM_YEARS_SQL = f"WITH {_BOOMS} SELECT 'Czech republic' AS country, cur_year, gdp, gdp_growth FROM b"

GDP_WAGE_SAME_YEAR_SQL = f"""
WITH {_W}, {_NAT}, {_BOOMS},
x AS (SELECT c.year, {round_div('c.s', 'c.n', 0)} AS avg_salary, {_GROWTH} AS salary_raise_pct
      FROM nat c JOIN nat p ON c.year - 1 = p.year)
SELECT x.year, x.avg_salary, b.gdp, x.salary_raise_pct, b.gdp_growth AS gdp_raise_pct,
       CAST(x.salary_raise_pct - b.gdp_growth AS DECIMAL(18,2)) AS diff
FROM x JOIN b ON b.cur_year = x.year
"""

GDP_WAGE_NEXT_YEAR_SQL = f"""
WITH {_W}, {_NAT}, {_BOOMS},
x AS (SELECT c.year, {round_div('c.s', 'c.n', 0)} AS avg_salary_year, {_GROWTH} AS salary_raise_pct
      FROM nat c LEFT JOIN nat p ON c.year - 1 = p.year)
SELECT x.year, x.avg_salary_year, x.salary_raise_pct, b.cur_year AS gdp_year, b.gdp, b.gdp_growth AS gdp_raise_pct,
       CAST(x.salary_raise_pct - b.gdp_growth AS DECIMAL(18,2)) AS diff
FROM x JOIN b ON b.cur_year = x.year - 1
"""

_PP = (f"{_W}, p0 AS ({PRICE_BY_YEAR_SQL}), "
       "p AS (SELECT * FROM p0 WHERE year IN (SELECT payroll_year FROM w WHERE payroll_year IS NOT NULL)), "
       f"pp AS (SELECT c.year, c.foodstuff, {pct('c.avg_price_year', 'b.avg_price_year')} AS price_raise_pct "
       "FROM p c JOIN p b ON c.foodstuff = b.foodstuff AND c.year - 1 = b.year)")

GDP_PRICE_SAME_YEAR_SQL = f"""
WITH {_PP}, {_BOOMS}
SELECT DISTINCT pp.year, pp.foodstuff, pp.price_raise_pct, b.gdp_growth AS gdp_raise_pct,
       CAST(pp.price_raise_pct - b.gdp_growth AS DECIMAL(18,2)) AS diff
FROM pp JOIN b ON b.cur_year = pp.year
"""

GDP_PRICE_NEXT_YEAR_SQL = f"""
WITH {_PP}, {_BOOMS}
SELECT DISTINCT pp.year AS price_year, pp.foodstuff, pp.price_raise_pct, b.cur_year AS gdp_year,
       b.gdp_growth AS gdp_raise_pct, CAST(pp.price_raise_pct - b.gdp_growth AS DECIMAL(18,2)) AS difference
FROM pp JOIN b ON b.cur_year = pp.year - 1
"""

_NAMES = "nm AS (SELECT lower(country) AS k, min(country) AS cname FROM countries GROUP BY lower(country))"

ECONOMIES_DEDUP_SQL = f"""
WITH {_NAMES},
e AS (SELECT coalesce(nm.cname, e.country) AS country, e.year, e.gdp, e.population, e.gini
      FROM economies e LEFT JOIN nm ON nm.k = lower(e.country))
SELECT country, year, count(*) AS n_rows,
       CASE WHEN min(gdp) = max(gdp) THEN min(gdp) END AS gdp,
       CASE WHEN min(population) = max(population) THEN min(population) END AS population,
       CASE WHEN min(gini) = max(gini) THEN min(gini) END AS gini,
       coalesce(min(gdp) <> max(gdp), false) OR coalesce(min(population) <> max(population), false)
         OR coalesce(min(gini) <> max(gini), false) AS conflict
FROM e GROUP BY country, year
"""

_CONFORMED = (f"d AS ({ECONOMIES_DEDUP_SQL}), "
              "cm AS (SELECT d.*, c.continent, c.government_type FROM d JOIN countries c ON lower(c.country) = lower(d.country))")

GDP_GROWTH_ALL_COUNTRIES_SQL = f"""
WITH {_CONFORMED},
el AS (SELECT * FROM cm WHERE gdp IS NOT NULL AND year BETWEEN 2000 AND 2021 AND government_type IS NOT NULL
       AND government_type NOT ILIKE '%Territory%' AND government_type NOT ILIKE '%of%'
       AND government_type NOT ILIKE '%administrated%' AND government_type NOT ILIKE '%occupied%')
SELECT c.country, c.continent, c.year, c.gdp, {pct('c.gdp', 'p.gdp')} AS gdp_growth
FROM el c JOIN el p ON c.country = p.country AND c.year - 1 = p.year
"""

GDP_GROWTH_BY_CONTINENT_SQL = f"""
WITH a AS ({GDP_GROWTH_ALL_COUNTRIES_SQL})
SELECT lower(trim(continent)) AS continent, year, count(*) AS n_countries,
       {round_div(f"sum({cents('gdp_growth')})", "100 * count(*)", 2)} AS mean_growth,
       count(*) FILTER (WHERE gdp_growth > 5) AS n_booms
FROM a WHERE gdp_growth IS NOT NULL GROUP BY lower(trim(continent)), year
"""

GDP_PER_CAPITA_PANEL_SQL = f"""
WITH {_CONFORMED},
x AS (SELECT country, year, {cents('gdp')} AS g, CAST(population AS HUGEINT) AS pop FROM cm
      WHERE gdp IS NOT NULL AND population > 0)
SELECT c.country, c.year, {round_div('c.g', 'c.pop * 100', 2, 20)} AS gdp_per_capita,
       CASE WHEN p.year IS NOT NULL THEN {round_div('(c.g * p.pop - p.g * c.pop) * 100', 'p.g * c.pop', 2)} END AS growth_pct
FROM x c LEFT JOIN x p ON c.country = p.country AND c.year - 1 = p.year
"""

GINI_CHANGE_BY_COUNTRY_SQL = f"""
WITH {_CONFORMED}
SELECT country, min(year) AS first_year, max(year) AS last_year, arg_min(gini, year) AS gini_first,
       arg_max(gini, year) AS gini_last, arg_max(gini, year) - arg_min(gini, year) AS gini_change
FROM cm WHERE gini IS NOT NULL GROUP BY country HAVING count(*) >= 2
"""

COUNTRY_MATCH_REPORT_SQL = f"""
WITH {_NAMES}
SELECT e.country, count(*) AS n_rows, min(nm.cname) AS case_match
FROM economies e LEFT JOIN nm ON nm.k = lower(e.country)
WHERE e.country NOT IN (SELECT country FROM countries)
GROUP BY e.country
"""

_SALARY_GROWTH = f"""{_W}, {_NAT},
s AS (SELECT c.year, CAST(c.s * p.n - p.s * c.n AS DOUBLE) / CAST(p.s * c.n AS DOUBLE) AS s
      FROM nat c JOIN nat p ON c.year - 1 = p.year WHERE c.n > 0 AND p.n > 0 AND p.s <> 0),
ag AS ({GDP_GROWTH_ALL_COUNTRIES_SQL}),
gg AS (SELECT year AS g_year, CAST(gdp_growth AS DOUBLE) / 100 AS g FROM ag
       WHERE lower(country) = 'czech republic' AND gdp_growth IS NOT NULL),
lags AS (SELECT * FROM (VALUES (0), (1)) l(lag)),
pr AS (SELECT lags.lag, gg.g, s.s FROM gg CROSS JOIN lags JOIN s ON s.year = gg.g_year + lags.lag),
f AS (SELECT lag, count(*) AS n, corr(s, g) AS r, var_pop(g) AS vx, var_pop(s) AS vy,
             regr_slope(s, g) AS slope, regr_intercept(s, g) AS intercept, regr_r2(s, g) AS r2 FROM pr GROUP BY lag)"""

GDP_WAGE_CORRELATION_SQL = f"""
WITH {_SALARY_GROWTH}
SELECT CAST(lags.lag AS INTEGER) AS lag, coalesce(f.n, 0) AS n_pairs,
       CASE WHEN f.n >= 3 AND f.vx > 0 AND f.vy > 0 THEN f.r END AS pearson_r
FROM lags LEFT JOIN f ON f.lag = lags.lag
"""

GDP_WAGE_ELASTICITY_SQL = f"""
WITH {_SALARY_GROWTH}
SELECT CAST(lags.lag AS INTEGER) AS lag, coalesce(f.n, 0) AS n_pairs,
       CASE WHEN f.n >= 3 AND f.vx > 0 THEN f.slope END AS slope,
       CASE WHEN f.n >= 3 AND f.vx > 0 THEN f.intercept END AS intercept,
       CASE WHEN f.n >= 3 AND f.vx > 0 THEN f.r2 END AS r_squared
FROM lags LEFT JOIN f ON f.lag = lags.lag
"""
