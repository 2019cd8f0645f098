"""The five research questions in one short table, answered from the stored marts alone.

The primary mart repeats each branch wage once per food and each price once per branch, so its distinct halves
are the wage and price panels again, and no answer needs the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.functions.columns import decimal, mean
from wagebasket.plans import affordability, economy, prices, wages


def panels_of(mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The wage panel, and the price panel of years with wages, from primary-mart rows."""
    paid = mart.select("branch", "payroll_year", "avg_wage_per_branch").distinct()
    priced = (mart.filter(F.col("foodstuff").isNotNull())
              .select("foodstuff", F.col("payroll_year").alias("year"), "avg_price_year").distinct())
    return paid, priced


def research_summary(w: DataFrame, p: DataFrame, growth: DataFrame, declines: DataFrame, item_year: DataFrame,
                     items: Sequence[str] = affordability.PURCHASING_POWER_ITEMS,
                     years: Sequence[int] = affordability.PURCHASING_POWER_YEARS,
                     country: str = economy.HOME_COUNTRY, min_growth: float = economy.MIN_GROWTH) -> DataFrame:
    """One row per finding: question, measure, subject, year and value.

    1: declines per branch. 2: units of each item a wage buys. 3: the smallest price change. 4: food inflation
    less wage growth per year. 5: mean difference of wage or price growth to GDP growth in and after booms.
    """
    none = F.lit(None)

    def rows(df: DataFrame, question: int, measure: str, subject, year, value) -> DataFrame:
        return df.select(F.lit(question).alias("question"), F.lit(measure).alias("measure"), subject.cast("string").alias("subject"),
                         year.cast("int").alias("year"), value.cast(decimal(2)).alias("value"))

    compared = wages.wage_yoy_trend(w).select("branch").distinct()
    falls = compared.join(wages.wage_declines_per_branch(declines), "branch", "left")
    lowest = prices.price_lowest_yoy(p)
    out = (rows(falls, 1, "declines", F.col("branch"), none, F.coalesce("frequency_of_salary_decrease_in_branch", F.lit(0)))
           .unionByName(rows(affordability.purchasing_power(w, p, items, years), 2, "units", F.col("foodstuff"), F.col("payroll_year"), F.col("units")))
           .unionByName(rows(lowest, 3, "price_change_pct", F.col("foodstuff"), F.col("end_year"), F.col("price_decrease_pct")))
           .unionByName(rows(affordability.food_inflation_by_year(item_year), 4, "price_wage_gap", none, F.col("year"), F.col("gap"))))
    for name, panel, diff in (("gdp_wage_same_year", w, "diff"), ("gdp_wage_next_year", w, "diff"),
                              ("gdp_price_same_year", p, "diff"), ("gdp_price_next_year", p, "difference")):
        found = getattr(economy, name)(panel, growth, country, min_growth).agg(mean(diff, 2).alias("v"))
        out = out.unionByName(rows(found, 5, name, none, none, F.col("v")))
    return out


# Reference SQL (DuckDB), from the raw tables.

def _mean_sql(name: str, sql: str, diff: str = "diff") -> str:
    return (f"SELECT 5, '{name}', NULL, NULL, CAST(round(CAST(avg(CAST({diff} AS DOUBLE)) AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) "
            f"FROM ({sql})")


RESEARCH_SUMMARY_SQL = f"""
SELECT 1 AS question, 'declines' AS measure, branch AS subject, CAST(NULL AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE salary_increase_pct < 0) AS DECIMAL(18,2)) AS value
FROM ({wages.WAGE_YOY_TREND_SQL}) GROUP BY branch
UNION ALL SELECT 2, 'units', foodstuff, payroll_year, units FROM ({affordability.PURCHASING_POWER_SQL})
UNION ALL SELECT 3, 'price_change_pct', foodstuff, end_year, price_decrease_pct FROM ({prices.PRICE_LOWEST_YOY_SQL})
UNION ALL SELECT 4, 'price_wage_gap', NULL, year, gap FROM ({affordability.FOOD_INFLATION_BY_YEAR_SQL})
UNION ALL {_mean_sql('gdp_wage_same_year', economy.GDP_WAGE_SAME_YEAR_SQL)}
UNION ALL {_mean_sql('gdp_wage_next_year', economy.GDP_WAGE_NEXT_YEAR_SQL)}
UNION ALL {_mean_sql('gdp_price_same_year', economy.GDP_PRICE_SAME_YEAR_SQL)}
UNION ALL {_mean_sql('gdp_price_next_year', economy.GDP_PRICE_NEXT_YEAR_SQL, 'difference')}
"""
