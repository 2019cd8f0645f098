"""Building, storing and publishing the marts and the research answers.

Each build writes its intermediate stages as staging tables below the
target, reads them back for the next stage (which cuts the lineage, so a lost
executor recomputes from the last written stage, not from the raw tables),
publishes the mart as a new table version, and removes the staging tables it
wrote. A rerun writes the same staging paths and the same next version, so a
run stopped part way and started again ends in the same state.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.plans import affordability, economy, marts, prices, wages
from wagebasket.plans.merge import PRICES_INCREMENTAL_MERGE_SQL
from wagebasket.session import shared_dir
from wagebasket.sources.tables import Sources
from wagebasket.storage.retention import RunLog
from wagebasket.storage.tables import read_table, replace_table, too_long

MART_BRANCH_LENGTH = 70
ANSWER_WRITERS = 4


def default_target(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where the jobs of one source folder keep their stored tables, below the shared folder."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/wagebasket/{name}/{key}"


def branch_name_length_check(branches: DataFrame, max_length: int = MART_BRANCH_LENGTH) -> DataFrame:
    """Branch names longer than ``max_length`` characters (not bytes)."""
    return branches.filter(too_long("name", max_length)).select(
        "code", "name", F.char_length("name").cast("int").alias("name_length"))


class _Staging:
    """Staging tables of one build; removed once the build has published."""

    def __init__(self, spark: SparkSession, root: str, log: RunLog | None = None):
        self.spark = spark
        self.root = root
        self.log = log or RunLog(spark)
        self.paths: list[str] = []

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/_staging/{name}"
        self.paths.append(path)
        self.log.staging[path] = f"{self.root}/_staging"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def clean(self) -> None:
        self.log.clear_staging(self.paths)


def build_primary_mart(src: Sources, target: str, log: RunLog | None = None) -> DataFrame:
    """Build and store the primary mart under ``target``; return the stored rows.

    Stages: wage panel, regional prices, national prices; then the mart, laid
    out by branch. Branch names too long for the mart's bounded branch column
    are written to ``branch_name_report`` and kept whole in the mart. ``log`` notes what is written.
    """
    spark, log = src.spark, log or RunLog(src.spark)
    staging = _Staging(spark, target, log)
    w = staging.stage("wage_by_branch_year", marts.wage_by_branch_year(src.payroll, src.industry_branches))
    regional = staging.stage("price_by_region_year",
                             marts.price_by_region_year(src.food_prices, src.food_categories, src.price_regions))
    p = staging.stage("price_by_year", marts.price_by_year(regional))
    log.replace(branch_name_length_check(src.industry_branches), f"{target}/branch_name_report")
    log.replace(marts.wage_price_mart(w, p), f"{target}/primary", cluster_by="branch")
    staging.clean()
    return read_table(spark, f"{target}/primary")


def build_secondary_mart(src: Sources, target: str, log: RunLog | None = None) -> DataFrame:
    """Build and store the secondary mart under ``target``; return the stored rows. ``log`` notes what is written."""
    spark, log = src.spark, log or RunLog(src.spark)
    staging = _Staging(spark, target, log)
    eligible = staging.stage("eligible_economies", marts.eligible_economies(src.economies, src.countries))
    log.replace(marts.gdp_growth_mart(eligible), f"{target}/secondary")
    staging.clean()
    return read_table(spark, f"{target}/secondary")


def _counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_marts(src: Sources, target: str, log: RunLog | None = None) -> DataFrame:
    """Build both marts; one row per stored table with its row count."""
    primary = build_primary_mart(src, target, log)
    secondary = build_secondary_mart(src, target, log)
    return _counts({"primary": primary, "secondary": secondary}, "table_name")


def retain_marts(log: RunLog, target: str, keep: int = 2) -> DataFrame:
    """Keep the newest ``keep`` versions of both marts under ``target``, and remove older ones and leftover staging tables.

    Only what ``log`` notes is removed. One row per mart: the complete versions stored now, and the rows of the current one.
    """
    left = log.prune(keep)
    counts = _counts({name: read_table(log.spark, f"{target}/{name}") for name in ("primary", "secondary")}, "table_name")
    kept = F.create_map(*[F.lit(x) for name in ("primary", "secondary") for x in (name, left[f"{target}/{name}"])])
    return counts.select("table_name", kept[F.col("table_name")].cast("long").alias("versions_kept"), "row_count")


def lookup_branch(spark: SparkSession, target: str, branch: str | None) -> DataFrame:
    """All stored primary-mart rows of one branch; the mart is clustered by branch for this."""
    mart = read_table(spark, f"{target}/primary")
    if branch is None:
        return mart.limit(0)
    return mart.filter(F.col("branch") == F.lit(branch))


def answer_research_questions(src: Sources, target: str) -> DataFrame:
    """Answer the five questions; store the sixteen answers and two views under ``target``.

    The panels are staged once and shared by all answers. The two views
    (``wage_declines`` and ``wage_price_by_item_year``) are stored as tables
    and registered as temporary views over the stored rows. Returns one row
    per stored output with its row count.
    """
    spark = src.spark
    staging = _Staging(spark, target)
    w = staging.stage("wage_by_branch_year", marts.wage_by_branch_year(src.payroll, src.industry_branches))
    regional = marts.price_by_region_year(src.food_prices, src.food_categories, src.price_regions)
    p = staging.stage("price_by_year", marts.price_by_year(regional))
    pw = marts.prices_in_wage_years(p, w)
    growth = staging.stage("secondary", marts.gdp_growth_mart(marts.eligible_economies(src.economies, src.countries)))

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{target}/answers/{name}"
        replace_table(df, path)
        return read_table(spark, path)

    declines = store("wage_declines", wages.wage_declines(w))
    declines.createOrReplaceTempView("wage_declines")
    item_year = store("wage_price_by_item_year", affordability.wage_price_by_item_year(w, p))
    item_year.createOrReplaceTempView("wage_price_by_item_year")
    outputs = {
        "wage_growth_national_lead": wages.wage_growth_national_lead(w),
        "wage_growth_national_matched": wages.wage_growth_national_matched(w),
        "wage_growth_span": wages.wage_growth_span(w),
        "wage_yoy_trend": wages.wage_yoy_trend(w),
        "wage_declines_ranked": wages.wage_declines_ranked(declines),
        "wage_declines_per_year": wages.wage_declines_per_year(declines),
        "wage_declines_per_branch": wages.wage_declines_per_branch(declines),
        "purchasing_power": affordability.purchasing_power(w, p),
        "price_lowest_yoy": prices.price_lowest_yoy(pw),
        "price_growth_span": prices.price_growth_span(pw),
        "price_wage_gap": affordability.price_wage_gap(item_year),
        "price_wage_gap_by_branch": affordability.price_wage_gap_by_branch(w, p),
        "gdp_wage_same_year": economy.gdp_wage_same_year(w, growth),
        "gdp_wage_next_year": economy.gdp_wage_next_year(w, growth),
        "gdp_price_same_year": economy.gdp_price_same_year(pw, growth),
        "gdp_price_next_year": economy.gdp_price_next_year(pw, growth),
    }
    # The answers are independent small jobs; submitting them from a few threads lets Spark run them
    # side by side instead of paying each job's start-up in turn.
    with ThreadPoolExecutor(max_workers=ANSWER_WRITERS) as pool:
        futures = {name: pool.submit(store, name, df) for name, df in outputs.items()}
        stored = {name: f.result() for name, f in futures.items()}
    stored["wage_declines"] = declines
    stored["wage_price_by_item_year"] = item_year
    staging.clean()
    return _counts(stored, "answer")


# Reference SQL (DuckDB).

BRANCH_NAME_LENGTH_CHECK_SQL = """
SELECT code, name, CAST(length(name) AS INTEGER) AS name_length FROM industry_branches WHERE length(name) > 70
"""

MARTS_PUBLISH_SQL = f"""
SELECT 'primary' AS table_name, count(*) AS row_count FROM ({marts.PRIMARY_MART_SQL})
UNION ALL
SELECT 'secondary', count(*) FROM ({marts.SECONDARY_MART_SQL})
"""


def _answer_counts_sql() -> str:
    answers = {
        "wage_growth_national_lead": wages.WAGE_GROWTH_NATIONAL_LEAD_SQL,
        "wage_growth_national_matched": wages.WAGE_GROWTH_NATIONAL_MATCHED_SQL,
        "wage_growth_span": wages.WAGE_GROWTH_SPAN_SQL,
        "wage_yoy_trend": wages.WAGE_YOY_TREND_SQL,
        "wage_declines": wages.WAGE_DECLINES_SQL,
        "wage_declines_ranked": wages.WAGE_DECLINES_RANKED_SQL,
        "wage_declines_per_year": wages.WAGE_DECLINES_PER_YEAR_SQL,
        "wage_declines_per_branch": wages.WAGE_DECLINES_PER_BRANCH_SQL,
        "purchasing_power": affordability.PURCHASING_POWER_SQL,
        "price_lowest_yoy": prices.PRICE_LOWEST_YOY_SQL,
        "price_growth_span": prices.PRICE_GROWTH_SPAN_SQL,
        "wage_price_by_item_year": affordability.WAGE_PRICE_BY_ITEM_YEAR_SQL,
        "price_wage_gap": affordability.PRICE_WAGE_GAP_SQL,
        "price_wage_gap_by_branch": affordability.PRICE_WAGE_GAP_BY_BRANCH_SQL,
        "gdp_wage_same_year": economy.GDP_WAGE_SAME_YEAR_SQL,
        "gdp_wage_next_year": economy.GDP_WAGE_NEXT_YEAR_SQL,
        "gdp_price_same_year": economy.GDP_PRICE_SAME_YEAR_SQL,
        "gdp_price_next_year": economy.GDP_PRICE_NEXT_YEAR_SQL,
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS answer, count(*) AS row_count FROM ({sql})"
                                for name, sql in answers.items())


CURRENT_MART_SQL = f"""
WITH valid_payroll AS (
  SELECT p.* FROM main.payroll p WHERE p.value_type_code IN (SELECT code FROM payroll_codes WHERE kind = 'value_type')
    AND p.payroll_year IS NOT NULL AND p.payroll_quarter BETWEEN 1 AND 4 AND NOT coalesce(p.value < 0, false)),
valid_prices AS (
  SELECT f.* FROM main.food_prices f WHERE f.category_code IN (SELECT code FROM food_categories)
    AND NOT coalesce(f.date_to < f.date_from, false) AND NOT coalesce(f.value < 0, false)),
payroll AS (SELECT DISTINCT * FROM valid_payroll p
            WHERE published_at = (SELECT max(published_at) FROM valid_payroll q WHERE q.id = p.id)),
food_prices AS ({PRICES_INCREMENTAL_MERGE_SQL.replace("FROM food_prices", "FROM valid_prices")})
SELECT * FROM ({marts.PRIMARY_MART_SQL})
"""

# After three runs on the same input, with two versions kept.
MARTS_RETENTION_SQL = f"SELECT table_name, 2 AS versions_kept, row_count FROM ({MARTS_PUBLISH_SQL})"

RESEARCH_ANSWERS_RUN_SQL = _answer_counts_sql()
