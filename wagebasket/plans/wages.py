"""Question 1: do wages rise in every branch, or fall in some?

All analyses read the wage panel W (one row per branch and year), never the
branch x food mart: the mart repeats each wage once per food, and a self-join
on it would multiply that fan-out. Pairing a year with the previous one uses
the calendar-aware ``prior`` window, partitioned by branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.columns import div_round, growth_of_means, mean, pct_change, trend_label
from wagebasket.functions.sqltext import cents, pct, round_div
from wagebasket.operators.panel import prior
from wagebasket.plans.marts import WAGE_BY_BRANCH_YEAR_SQL

WAGE = "avg_wage_per_branch"


def national_wage_sums(wages: DataFrame) -> DataFrame:
    """Per year: sum and count of the non-NULL branch wages, all branches included.

    Carrying sum and count keeps the national mean unrounded until a ratio of
    two of them is taken.
    """
    return (wages.filter(F.col("payroll_year").isNotNull())
            .groupBy(F.col("payroll_year").alias("year"))
            .agg(F.sum(WAGE).alias("wage_sum"), F.count(WAGE).alias("wage_n")))


def wage_growth_national_lead(wages: DataFrame, limit: int = 21) -> DataFrame:
    """Rounded national mean per year and its growth to the next listed year.

    ``current_year`` is always the year plus one, even when the next listed
    year is later. The window has no partition: it runs over one row per year.
    """
    yearly = (wages.filter(F.col("payroll_year").isNotNull())
              .groupBy("payroll_year").agg(mean(WAGE, 0).alias("m")))
    nxt = F.lead("m", 1).over(Window.orderBy("payroll_year"))
    out = yearly.select(
        F.col("payroll_year").alias("prev_year"),
        F.col("m").alias("avg_salary_prev_year"),
        (F.col("payroll_year") + 1).alias("current_year"),
        nxt.alias("avg_salary_current_year"),
    ).withColumn("salary_raise_pct", pct_change("avg_salary_current_year", "avg_salary_prev_year"))
    return out.orderBy("prev_year").limit(limit)


def wage_growth_national_matched(wages: DataFrame) -> DataFrame:
    """National growth over branches present in both years, from unrounded means."""
    pairs = prior(wages, ["branch"], "payroll_year", [WAGE])
    sums = pairs.groupBy(F.col("prev_payroll_year").alias("prev_year"), F.col("payroll_year").alias("current_year")).agg(
        F.sum(WAGE).alias("sc"), F.count(WAGE).alias("nc"),
        F.sum(f"prev_{WAGE}").alias("sp"), F.count(f"prev_{WAGE}").alias("np"))
    return sums.select(
        "prev_year",
        div_round("sp", "np", 0).alias("avg_salary_prev_year"),
        "current_year",
        div_round("sc", "nc", 0).alias("avg_salary_current_year"),
        growth_of_means(F.col("sc"), F.col("nc"), F.col("sp"), F.col("np")).alias("salary_raise_pct"),
    )


def wage_growth_span(wages: DataFrame, span: int = 21) -> DataFrame:
    """Total growth per branch between years ``span`` apart, largest first."""
    pairs = prior(wages, ["branch"], "payroll_year", [WAGE], offset=span)
    return pairs.select(
        "branch",
        F.col("prev_payroll_year").alias("year_start"),
        F.col("payroll_year").alias("year_end"),
        F.col(f"prev_{WAGE}").alias("salary_start"),
        F.col(WAGE).alias("salary_end"),
        pct_change(WAGE, f"prev_{WAGE}").alias("total_salary_increase_pct"),
    ).orderBy(F.desc("total_salary_increase_pct"), "branch", "year_end")


def _yoy(wages: DataFrame) -> DataFrame:
    pairs = prior(wages, ["branch"], "payroll_year", [WAGE])
    return pairs.select(
        "branch",
        F.col("prev_payroll_year").alias("prev_year"),
        F.col(f"prev_{WAGE}").alias("salary_prev_year"),
        F.col("payroll_year").alias("cur_year"),
        F.col(WAGE).alias("salary_cur_year"),
        pct_change(WAGE, f"prev_{WAGE}").alias("salary_increase_pct"),
    )


def wage_yoy_trend(wages: DataFrame) -> DataFrame:
    """Year-on-year change per branch, labelled by the sign of the rounded change."""
    return (_yoy(wages)
            .withColumn("increase_decrease_of_salary", trend_label("salary_increase_pct"))
            .orderBy("branch", "cur_year"))


def wage_declines(wages: DataFrame) -> DataFrame:
    """Branch-years whose rounded wage change is negative."""
    return (_yoy(wages).filter(F.col("salary_increase_pct") < 0)
            .select("branch", "cur_year", "salary_cur_year", "prev_year", "salary_prev_year",
                    F.col("salary_increase_pct").alias("salary_decrease_pct"),
                    F.lit("Decrease").alias("salary_decrease"))
            .orderBy("cur_year", "salary_decrease_pct", "branch"))


def wage_declines_ranked(declines: DataFrame) -> DataFrame:
    """All declines, steepest first, then by branch and year."""
    return (declines.select("branch", F.col("cur_year").alias("year"), "salary_decrease_pct")
            .orderBy("salary_decrease_pct", "branch", "year"))


def wage_declines_per_year(declines: DataFrame) -> DataFrame:
    """Number of declining branches per year; years without a decline are absent."""
    return (declines.groupBy(F.col("cur_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("count_of_branches_with_salary_decrease")))


def wage_declines_per_branch(declines: DataFrame) -> DataFrame:
    """Number of declines per branch, most frequent first."""
    return (declines.groupBy("branch")
            .agg(F.count(F.lit(1)).alias("frequency_of_salary_decrease_in_branch"))
            .orderBy(F.desc("frequency_of_salary_decrease_in_branch")))


def wage_decline_streaks(declines: DataFrame) -> DataFrame:
    """Runs of consecutive decline years per branch, longest first.

    Consecutive years share ``year - row_number``; a missing year starts a new
    run. The run's start wage is the first decline's previous-year wage.
    """
    run = F.col("cur_year") - F.row_number().over(Window.partitionBy("branch").orderBy("cur_year"))
    runs = (declines.withColumn("_run", run)
            .groupBy("branch", "_run")
            .agg(F.min("cur_year").alias("first_year"), F.max("cur_year").alias("last_year"),
                 F.min_by("salary_prev_year", "cur_year").alias("_start"),
                 F.max_by("salary_cur_year", "cur_year").alias("_end")))
    return (runs.select("branch", "first_year", "last_year",
                        (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("years"),
                        pct_change("_end", "_start").alias("total_decline_pct"))
            .orderBy(F.desc("years"), "branch", "first_year"))


def wage_growth_cagr(wages: DataFrame, span: int = 21) -> DataFrame:
    """Compound yearly growth per branch between years ``span`` apart."""
    pairs = prior(wages, ["branch"], "payroll_year", [WAGE], offset=span)
    pairs = pairs.filter((F.col(WAGE) > 0) & (F.col(f"prev_{WAGE}") > 0))
    ratio = F.col(WAGE).cast("double") / F.col(f"prev_{WAGE}").cast("double")
    return pairs.select(
        "branch",
        F.col("prev_payroll_year").alias("year_start"),
        F.col("payroll_year").alias("year_end"),
        ((F.pow(ratio, F.lit(1.0 / span)) - 1) * 100).alias("cagr_pct"),
    )


def ranked_wages(wages: DataFrame) -> DataFrame:
    """W rows with a branch, a year and a wage: the rows that can be ranked and compared."""
    return wages.filter(F.col("branch").isNotNull() & F.col("payroll_year").isNotNull() & F.col(WAGE).isNotNull())


def wage_rank_by_year(wages: DataFrame) -> DataFrame:
    """Rank of each branch by wage within its year, and the change from last year."""
    ranked = ranked_wages(wages).withColumn(
        "wage_rank", F.rank().over(Window.partitionBy("payroll_year").orderBy(F.desc(WAGE))).cast("int"))
    last_year = Window.partitionBy("branch").orderBy("payroll_year").rangeBetween(-1, -1)
    return ranked.select(
        "branch", "payroll_year", WAGE, "wage_rank",
        (F.first("wage_rank").over(last_year) - F.col("wage_rank")).cast("int").alias("rank_change"))


def wage_dispersion_by_year(wages: DataFrame) -> DataFrame:
    """Spread of branch wages within each year."""
    w = F.col(WAGE)
    stats = ranked_wages(wages).groupBy("payroll_year").agg(
        F.count(w).alias("n_branches"), F.max(w).alias("max_wage"), F.min(w).alias("min_wage"),
        F.stddev_pop(w.cast("double")).alias("_sd"), F.avg(w.cast("double")).alias("_mean"))
    return stats.select(
        "payroll_year", "n_branches", "max_wage", "min_wage",
        F.when(F.col("min_wage") != 0, F.col("max_wage").cast("double") / F.col("min_wage").cast("double"))
        .alias("top_bottom_ratio"),
        F.when(F.col("_mean") != 0, F.col("_sd") / F.col("_mean")).alias("cv"))


def wage_trend_forecast(wages: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares wage trend per branch and its value one year past the last."""
    y, x = F.col(WAGE).cast("double"), F.col("payroll_year").cast("double")
    fits = ranked_wages(wages).groupBy("branch").agg(
        F.count(F.lit(1)).alias("n_years"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), (F.max("payroll_year") + 1).alias("forecast_year"))
    return (fits.filter(F.col("n_years") >= min_years)
            .withColumn("forecast", F.col("intercept") + F.col("slope") * F.col("forecast_year")))


# Reference SQL (DuckDB), in the self-join form of the original questions.

_W = f"w AS ({WAGE_BY_BRANCH_YEAR_SQL})"

_YEARLY_MEAN = round_div(f"sum({cents('avg_wage_per_branch', 0)})", "count(avg_wage_per_branch)", 0)

WAGE_GROWTH_NATIONAL_LEAD_SQL = f"""
WITH {_W},
y AS (SELECT payroll_year, {_YEARLY_MEAN} AS m FROM w WHERE payroll_year IS NOT NULL GROUP BY payroll_year),
l AS (SELECT payroll_year, m, lead(m) OVER (ORDER BY payroll_year) AS nxt FROM y)
SELECT payroll_year AS prev_year, m AS avg_salary_prev_year, payroll_year + 1 AS current_year,
       nxt AS avg_salary_current_year, {pct('nxt', 'm', 0)} AS salary_raise_pct
FROM l ORDER BY payroll_year LIMIT 21
"""

_SC, _SP = cents("c.avg_wage_per_branch", 0), cents("p.avg_wage_per_branch", 0)

WAGE_GROWTH_NATIONAL_MATCHED_SQL = f"""
WITH {_W},
s AS (SELECT p.payroll_year AS prev_year, c.payroll_year AS current_year,
             sum({_SC}) AS sc, count(c.avg_wage_per_branch) AS nc,
             sum({_SP}) AS sp, count(p.avg_wage_per_branch) AS np
      FROM w c JOIN w p ON c.branch = p.branch AND c.payroll_year - 1 = p.payroll_year
      GROUP BY p.payroll_year, c.payroll_year)
SELECT prev_year, {round_div('sp', 'np', 0)} AS avg_salary_prev_year, current_year,
       {round_div('sc', 'nc', 0)} AS avg_salary_current_year,
       CASE WHEN nc > 0 AND np > 0 THEN {round_div('(sc * np - sp * nc) * 100', 'sp * nc', 2)} END AS salary_raise_pct
FROM s
"""

WAGE_GROWTH_SPAN_SQL = f"""
WITH {_W}
SELECT c.branch, p.payroll_year AS year_start, c.payroll_year AS year_end,
       p.avg_wage_per_branch AS salary_start, c.avg_wage_per_branch AS salary_end,
       {pct('c.avg_wage_per_branch', 'p.avg_wage_per_branch', 0)} AS total_salary_increase_pct
FROM w c JOIN w p ON c.branch = p.branch AND c.payroll_year - 21 = p.payroll_year
"""

_YOY_SQL = f"""
WITH {_W}
SELECT c.branch, p.payroll_year AS prev_year, p.avg_wage_per_branch AS salary_prev_year,
       c.payroll_year AS cur_year, c.avg_wage_per_branch AS salary_cur_year,
       {pct('c.avg_wage_per_branch', 'p.avg_wage_per_branch', 0)} AS salary_increase_pct
FROM w c JOIN w p ON c.branch = p.branch AND c.payroll_year - 1 = p.payroll_year
"""

WAGE_YOY_TREND_SQL = f"""
WITH t AS ({_YOY_SQL})
SELECT *, CASE WHEN salary_increase_pct > 0 THEN 'Increase' WHEN salary_increase_pct = 0 THEN 'No change'
               WHEN salary_increase_pct < 0 THEN 'Decrease' END AS increase_decrease_of_salary
FROM t
"""

WAGE_DECLINES_SQL = f"""
WITH t AS ({_YOY_SQL})
SELECT branch, cur_year, salary_cur_year, prev_year, salary_prev_year,
       salary_increase_pct AS salary_decrease_pct, 'Decrease' AS salary_decrease
FROM t WHERE salary_increase_pct < 0
"""

WAGE_DECLINES_RANKED_SQL = f"""
WITH v AS ({WAGE_DECLINES_SQL})
SELECT branch, cur_year AS year, salary_decrease_pct FROM v
"""

WAGE_DECLINES_PER_YEAR_SQL = f"""
WITH v AS ({WAGE_DECLINES_SQL})
SELECT cur_year AS year, count(*) AS count_of_branches_with_salary_decrease FROM v GROUP BY cur_year
"""

WAGE_DECLINES_PER_BRANCH_SQL = f"""
WITH v AS ({WAGE_DECLINES_SQL})
SELECT branch, count(*) AS frequency_of_salary_decrease_in_branch FROM v GROUP BY branch
"""

WAGE_DECLINE_STREAKS_SQL = f"""
WITH v AS ({WAGE_DECLINES_SQL}),
r AS (SELECT *, cur_year - row_number() OVER (PARTITION BY branch ORDER BY cur_year) AS run FROM v),
g AS (SELECT branch, min(cur_year) AS first_year, max(cur_year) AS last_year,
             arg_min(salary_prev_year, cur_year) AS s, arg_max(salary_cur_year, cur_year) AS e
      FROM r GROUP BY branch, run)
SELECT branch, first_year, last_year, CAST(last_year - first_year + 1 AS INTEGER) AS years,
       {pct('e', 's', 0)} AS total_decline_pct
FROM g
"""

WAGE_RANK_BY_YEAR_SQL = f"""
WITH {_W},
r AS (SELECT branch, payroll_year, avg_wage_per_branch,
             CAST(rank() OVER (PARTITION BY payroll_year ORDER BY avg_wage_per_branch DESC) AS INTEGER) AS wage_rank
      FROM w WHERE branch IS NOT NULL AND payroll_year IS NOT NULL AND avg_wage_per_branch IS NOT NULL)
SELECT c.branch, c.payroll_year, c.avg_wage_per_branch, c.wage_rank,
       CAST(p.wage_rank - c.wage_rank AS INTEGER) AS rank_change
FROM r c LEFT JOIN r p ON c.branch = p.branch AND c.payroll_year - 1 = p.payroll_year
"""

WAGE_DISPERSION_BY_YEAR_SQL = f"""
WITH {_W}
SELECT payroll_year, count(*) AS n_branches, max(avg_wage_per_branch) AS max_wage,
       min(avg_wage_per_branch) AS min_wage,
       CASE WHEN min(avg_wage_per_branch) <> 0
            THEN CAST(max(avg_wage_per_branch) AS DOUBLE) / CAST(min(avg_wage_per_branch) AS DOUBLE) END AS top_bottom_ratio,
       CASE WHEN avg(CAST(avg_wage_per_branch AS DOUBLE)) <> 0
            THEN stddev_pop(CAST(avg_wage_per_branch AS DOUBLE)) / avg(CAST(avg_wage_per_branch AS DOUBLE)) END AS cv
FROM w WHERE branch IS NOT NULL AND payroll_year IS NOT NULL AND avg_wage_per_branch IS NOT NULL
GROUP BY payroll_year
"""

WAGE_GROWTH_CAGR_SQL = f"""
WITH {_W}
SELECT c.branch, p.payroll_year AS year_start, c.payroll_year AS year_end,
       (pow(CAST(c.avg_wage_per_branch AS DOUBLE) / CAST(p.avg_wage_per_branch AS DOUBLE), 1.0 / 21) - 1) * 100 AS cagr_pct
FROM w c JOIN w p ON c.branch = p.branch AND c.payroll_year - 21 = p.payroll_year
WHERE c.avg_wage_per_branch > 0 AND p.avg_wage_per_branch > 0
"""

WAGE_TREND_FORECAST_SQL = f"""
WITH {_W},
f AS (SELECT branch, count(*) AS n_years,
             regr_slope(CAST(avg_wage_per_branch AS DOUBLE), CAST(payroll_year AS DOUBLE)) AS slope,
             regr_intercept(CAST(avg_wage_per_branch AS DOUBLE), CAST(payroll_year AS DOUBLE)) AS intercept,
             max(payroll_year) + 1 AS forecast_year
      FROM w WHERE branch IS NOT NULL AND payroll_year IS NOT NULL AND avg_wage_per_branch IS NOT NULL
      GROUP BY branch)
SELECT branch, n_years, slope, intercept, CAST(forecast_year AS INTEGER) AS forecast_year,
       intercept + slope * forecast_year AS forecast
FROM f WHERE n_years >= 3
"""
