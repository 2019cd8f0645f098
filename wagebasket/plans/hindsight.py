"""Prices beside what was known about wages when they were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.columns import DAY_SECONDS, div_round
from wagebasket.functions.sqltext import cents, round_div
from wagebasket.plans.marts import WAGE_VALUE_TYPE

FIGURE = ("payroll_year", "payroll_quarter", "published_at", "id", "value")


def wage_known_at_price(payroll: DataFrame, food_prices: DataFrame) -> DataFrame:
    """Each positive price with the newest national wage figure published by the start (UTC) of its first day.

    The newest figure is that of the latest quarter, then of the latest publication, then of the greatest id. Prices
    older than every figure have none.

    What is known changes at most once a day, so the figures are reduced to the best new one of each day, and those to
    the best so far: a table with a row per day, whatever the number of figures. Prices then meet it by their date, and
    no date, branch or outlet has to be sorted or gathered in one task.
    """
    national = payroll.where((F.col("value_type_code") == WAGE_VALUE_TYPE) & F.col("industry_branch_code").isNull() & (F.col("value") > 0)
                             & F.col("payroll_year").isNotNull() & F.col("payroll_quarter").isNotNull())
    seconds = F.unix_micros("published_at") / (DAY_SECONDS * 1_000_000)
    daily = national.groupBy(F.date_from_unix_date(F.ceil(seconds).cast("int")).alias("day")).agg(F.max(F.struct(*FIGURE)).alias("figure"))
    prices = food_prices.where("value > 0").select("id", "date_from", F.col("value").alias("_price"))
    dates = prices.select(F.col("date_from").alias("day")).distinct()
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = (daily.join(dates, "day", "full").select("day", F.max("figure").over(so_far).alias("figure"))
             .where("figure is not null").withColumnRenamed("day", "date_from"))
    wage = F.col("figure.value")
    return prices.join(known, "date_from", "left").select(
        "id", F.col("figure.id").alias("payroll_id"), "figure.payroll_year", "figure.payroll_quarter", wage.alias("wage"),
        div_round(wage, "_price", 0).alias("units"))


# Reference SQL (DuckDB): every figure is compared with every date.

WAGE_KNOWN_AT_PRICE_SQL = f"""
WITH w AS (SELECT * FROM payroll WHERE value_type_code = 5958 AND industry_branch_code IS NULL AND value > 0
           AND payroll_year IS NOT NULL AND payroll_quarter IS NOT NULL),
d AS (SELECT DISTINCT date_from FROM food_prices),
k AS (SELECT d.date_from, w.*, row_number() OVER (PARTITION BY d.date_from
             ORDER BY payroll_year DESC, payroll_quarter DESC, published_at DESC, id DESC) AS rn
      FROM d JOIN w ON w.published_at <= CAST(d.date_from AS TIMESTAMP) AT TIME ZONE 'UTC')
SELECT p.id, k.id AS payroll_id, k.payroll_year, k.payroll_quarter, k.value AS wage,
       {round_div(cents('k.value'), cents('p.value'), 0)} AS units
FROM food_prices p LEFT JOIN k ON p.date_from = k.date_from AND k.rn = 1 WHERE p.value > 0
"""
