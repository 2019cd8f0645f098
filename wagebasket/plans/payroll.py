"""Payroll detail: quarters, headcounts, wage bills, spreads, coverage and revisions.

These read the raw payroll rows. Each is an aggregate whose partial step runs
before the shuffle, so the employer that files a large share of all rows adds
only one partial row per task and group. Revision handling groups by record
id, a key with no hot values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.columns import decimal, mean, staged_mean
from wagebasket.functions.sqltext import cents, round_div
from wagebasket.plans.marts import HEADCOUNT_VALUE_TYPE, WAGE_BY_BRANCH_YEAR_SQL, WAGE_VALUE_TYPE, branch_rows


def wage_by_branch_quarter(payroll: DataFrame, branches: DataFrame) -> DataFrame:
    """Mean gross wage per branch, year, quarter and calculation basis, to two places."""
    rows = branch_rows(payroll, branches).filter(
        F.col("payroll_year").isNotNull() & F.col("payroll_quarter").isNotNull())
    return rows.groupBy("branch", "payroll_year", "payroll_quarter", "calculation_code").agg(
        mean("value", 2).alias("avg_wage"), F.count(F.lit(1)).alias("n_rows"))


def headcount_by_branch_year(payroll: DataFrame, branches: DataFrame) -> DataFrame:
    """Mean reported headcount (thousands of persons) per branch and year."""
    return (branch_rows(payroll, branches, HEADCOUNT_VALUE_TYPE)
            .groupBy("branch", "payroll_year")
            .agg(staged_mean("value", "payroll_year", 2).alias("avg_headcount")))


def payroll_bill_by_branch_year(wages: DataFrame, headcount: DataFrame) -> DataFrame:
    """Estimated yearly wage bill: mean wage x mean headcount x 1000 persons x 12 months."""
    w = wages.filter(F.col("branch").isNotNull() & F.col("payroll_year").isNotNull())
    h = headcount.filter(F.col("branch").isNotNull() & F.col("payroll_year").isNotNull())
    bill = (F.col("avg_wage_per_branch") * F.col("avg_headcount") * 1000 * 12).cast(decimal(2, 38))
    return w.join(h, ["branch", "payroll_year"], "inner").select(
        "branch", "payroll_year", "avg_wage_per_branch", "avg_headcount", bill.alias("wage_bill"))


def wage_quantiles_approx(payroll: DataFrame, branches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of reported wages per branch and year.

    ``percentile_approx`` merges fixed-size sketches, so a branch-year with a
    very large number of rows still fits in bounded memory; its rank error is
    at most n / accuracy.
    """
    rows = branch_rows(payroll, branches).filter(F.col("value").isNotNull() & F.col("payroll_year").isNotNull())
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    stats = rows.groupBy("branch", "payroll_year").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return stats.select("branch", "payroll_year", "n_values",
                        *[F.col("_q")[i].cast(decimal(2)).alias(c) for i, c in enumerate(["p10", "p50", "p90"])])


def reporter_count_approx(payroll: DataFrame, branches: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate number of distinct reporting employers per branch and year.

    A mergeable HyperLogLog sketch per group with 2^lg_k slots: relative
    standard error 1.04 / sqrt(2^lg_k) (0.8 % at the default), and small sets
    are kept as exact lists of hashed values, so small counts come out exact.
    """
    rows = branch_rows(payroll, branches).filter(F.col("payroll_year").isNotNull())
    return rows.groupBy("branch", "payroll_year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_estimate(F.hll_sketch_agg("reporter_id", lg_k)).alias("n_reporters"))


def branch_code_coverage(payroll: DataFrame, branches: DataFrame) -> DataFrame:
    """Payroll branch codes with no branch name, with their row counts and year range."""
    rows = payroll.filter(F.col("industry_branch_code").isNotNull())
    known = branches.select(F.col("code").alias("industry_branch_code"))
    unknown = rows.join(known, "industry_branch_code", "left_anti")
    return unknown.groupBy(F.col("industry_branch_code").alias("code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value_type_code") == WAGE_VALUE_TYPE).alias("n_wage_rows"),
        F.min("payroll_year").alias("first_year"), F.max("payroll_year").alias("last_year"))


def payroll_duplicate_report(payroll: DataFrame) -> DataFrame:
    """Per year: rows, exact re-deliveries, superseded revisions and current records.

    Rows equal in id and ``published_at`` are re-deliveries of one version; a
    version is superseded when its id also appears with a later
    ``published_at``; the current record of an id is its latest version.

    Copies collapse where they are read, by an aggregate with a partial step
    that carries three columns. The window then sees one row per version.
    """
    versions = payroll.groupBy("id", "published_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.any_value("payroll_year").alias("payroll_year"))
    marked = versions.withColumn("_latest", F.max("published_at").over(Window.partitionBy("id")))
    return marked.groupBy("payroll_year").agg(
        F.sum("_copies").alias("n_rows"),
        F.sum(F.col("_copies") - 1).alias("n_redelivered"),
        F.count_if(F.col("published_at") < F.col("_latest")).alias("n_superseded"),
        F.count_if(F.col("published_at") == F.col("_latest")).alias("n_current"))


def latest_versions(payroll: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per record id: its version with the greatest ``published_at``.

    ``within`` names columns that follow from the id; rows already grouped by them aren't shuffled again.

    Rows equal in id and ``published_at`` are copies, so any of them will do.
    One aggregate by id, with a partial step before the shuffle.
    """
    keys = [*within, "id"]
    cols = [c for c in payroll.columns if c not in keys]
    best = payroll.groupBy(*keys).agg(F.max_by(F.struct(*cols), "published_at").alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*payroll.columns)


# Reference SQL (DuckDB).

_BR = """x AS (SELECT b.name AS branch, p.* FROM payroll p LEFT JOIN industry_branches b ON p.industry_branch_code = b.code
       WHERE p.value_type_code = 5958 AND p.industry_branch_code IS NOT NULL)"""

WAGE_BY_BRANCH_QUARTER_SQL = f"""
WITH {_BR}
SELECT branch, payroll_year, payroll_quarter, calculation_code,
       {round_div(f"sum({cents('value')})", "100 * count(value)", 2)} AS avg_wage, count(*) AS n_rows
FROM x WHERE payroll_year IS NOT NULL AND payroll_quarter IS NOT NULL
GROUP BY ALL
"""

HEADCOUNT_BY_BRANCH_YEAR_SQL = f"""
SELECT b.name AS branch, p.payroll_year,
       {round_div(f"sum({cents('p.value')})", "100 * count(p.payroll_year)", 2)} AS avg_headcount
FROM payroll p LEFT JOIN industry_branches b ON p.industry_branch_code = b.code
WHERE p.value_type_code = 316 AND p.industry_branch_code IS NOT NULL
GROUP BY b.name, p.payroll_year
"""

PAYROLL_BILL_BY_BRANCH_YEAR_SQL = f"""
WITH w AS ({WAGE_BY_BRANCH_YEAR_SQL}), h AS ({HEADCOUNT_BY_BRANCH_YEAR_SQL})
SELECT w.branch, w.payroll_year, w.avg_wage_per_branch, h.avg_headcount,
       CAST(CAST(w.avg_wage_per_branch AS DECIMAL(38,0)) * h.avg_headcount * 12000 AS DECIMAL(38,2)) AS wage_bill
FROM w JOIN h ON w.branch = h.branch AND w.payroll_year = h.payroll_year
"""

BRANCH_CODE_COVERAGE_SQL = """
SELECT industry_branch_code AS code, count(*) AS n_rows, count(*) FILTER (WHERE value_type_code = 5958) AS n_wage_rows,
       min(payroll_year) AS first_year, max(payroll_year) AS last_year
FROM payroll WHERE industry_branch_code IS NOT NULL
  AND industry_branch_code NOT IN (SELECT code FROM industry_branches)
GROUP BY industry_branch_code
"""

PAYROLL_DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT id, value, value_type_code, unit_code, calculation_code, industry_branch_code, payroll_year,
                  payroll_quarter, reporter_id, published_at, count(*) AS copies FROM payroll GROUP BY ALL),
m AS (SELECT *, max(published_at) OVER (PARTITION BY id) AS latest FROM d)
SELECT payroll_year, sum(copies) AS n_rows, sum(copies - 1) AS n_redelivered,
       count(*) FILTER (WHERE published_at < latest) AS n_superseded,
       count(*) FILTER (WHERE published_at = latest) AS n_current
FROM m GROUP BY payroll_year
"""

LATEST_VERSIONS_SQL = """
SELECT DISTINCT * FROM payroll p
WHERE published_at = (SELECT max(published_at) FROM payroll q WHERE q.id = p.id)
"""

WAGE_BY_BRANCH_YEAR_CURRENT_SQL = f"""
WITH cur AS ({LATEST_VERSIONS_SQL})
SELECT b.name AS branch, p.payroll_year,
       {round_div(f"sum({cents('p.value')})", "100 * count(p.payroll_year)", 0)} AS avg_wage_per_branch
FROM cur p LEFT JOIN industry_branches b ON p.industry_branch_code = b.code
WHERE p.value_type_code = 5958 AND p.industry_branch_code IS NOT NULL
GROUP BY b.name, p.payroll_year
"""
