"""A primary mart that is refreshed year by year as new payroll and price rows arrive.

The mart is stored as a partitioned table by ``payroll_year`` (see
``wagebasket.storage.partitioned``). A refresh recomputes only the years that
new rows touch, from all rows of those years (a mean changes when a late row
arrives, so the year is rebuilt whole), and replaces just those partitions.
Readers see the mart before or after a refresh, never a mix, and a refresh
stopped part way is repeated safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.plans import marts
from wagebasket.storage.partitioned import partitions, read_partitions, write_partitions

MART_SCHEMA = T.StructType([
    T.StructField("branch", T.StringType()),
    T.StructField("payroll_year", T.IntegerType()),
    T.StructField("avg_wage_per_branch", T.DecimalType(18, 0)),
    T.StructField("foodstuff", T.StringType()),
    T.StructField("avg_price_year", T.DecimalType(18, 2)),
])


def build(wages: DataFrame, prices: DataFrame, target: str) -> None:
    """Store the full mart."""
    write_partitions(marts.wage_price_mart(wages, prices), target, "payroll_year", "payroll_year")


def read(spark: SparkSession, target: str) -> DataFrame:
    """The mart as of the latest committed refresh."""
    return read_partitions(spark, target, "payroll_year", MART_SCHEMA).select(*MART_SCHEMA.fieldNames())


def _years_of(df: DataFrame, year) -> list[int | None]:
    return [r[0] for r in df.select(year.alias("y")).distinct().collect()]


def refresh(payroll: DataFrame, branches: DataFrame, food_prices: DataFrame, categories: DataFrame,
            regions: DataFrame, new_payroll: DataFrame, new_prices: DataFrame, target: str) -> list[int | None]:
    """Bring the stored mart up to date with ``new_payroll`` and ``new_prices``; return the years rebuilt.

    ``payroll`` and ``food_prices`` are the full tables, new rows included.
    The set of touched years is small (one entry per calendar year), so it is
    collected to the driver to build the year filters, which Spark pushes
    down to the Parquet scans as ranges.
    """
    years = sorted(set(_years_of(new_payroll, F.col("payroll_year")))
                   | set(_years_of(new_prices, F.year("date_from"))), key=lambda y: (y is None, y))
    if not years:
        return []
    known = [y for y in years if y is not None]
    in_years = F.col("payroll_year").isin(known)
    if None in years:
        in_years = in_years | F.col("payroll_year").isNull()
    price_ranges = F.lit(False)
    for y in known:
        price_ranges = price_ranges | F.col("date_from").between(dt.date(y, 1, 1), dt.date(y, 12, 31))
    w = marts.wage_by_branch_year(payroll.filter(in_years), branches)
    p = marts.price_panel(food_prices.filter(price_ranges), categories, regions)
    write_partitions(marts.wage_price_mart(w, p), target, "payroll_year", "payroll_year")
    return years
