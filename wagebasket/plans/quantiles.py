"""Low, middle and high prices of any period, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.functions.columns import decimal
from wagebasket.storage.partitioned import read_partitions, write_partitions

# Values a summary keeps at least. Ranks are then off by about 0.2 % of the rows, however many summaries are combined.
SUMMARY_SIZE = 2048
SUMMARY = T.StructType([T.StructField("category_code", T.IntegerType()), T.StructField("region_code", T.StringType()),
                        T.StructField("n_values", T.LongType()), T.StructField("sketch", T.BinaryType()), T.StructField("month", T.IntegerType())])


def month_number(date) -> F.Column:
    """Months since the year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def store_summaries(food_prices: DataFrame, target: str) -> list[int]:
    """Summarise prices per food, region and month below ``target``; returns the months written.

    A month is summarised when it has prices that its stored summary lacks: if it is new, or late rows came for it. A
    summary is a quantile sketch of the prices in cents, whose size hardly depends on the number of rows.
    """
    rows = food_prices.where("value is not null").withColumn("month", month_number("date_from"))
    counts = rows.groupBy("month").agg(F.count("*").alias("n"))
    stored = summaries(food_prices.sparkSession, target).groupBy(F.col("month").alias("_month")).agg(F.sum("n_values").alias("_n"))
    todo = [r.month for r in counts.join(stored, F.col("month") == F.col("_month"), "left").where("_n is null or _n != n").collect()]
    if not todo:
        return []
    found = rows.where(F.col("month").isin(todo)).groupBy("category_code", "region_code", "month").agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_bigint((F.col("value") * 100).cast("long"), F.lit(SUMMARY_SIZE)).alias("sketch"))
    return write_partitions(found, target, "month", "month")


def summaries(spark: SparkSession, target: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The stored summaries, or only those from month ``first`` to ``last``."""
    only = None if first is None else list(range(first, last + 1))
    return read_partitions(spark, target, "month", SUMMARY, only=only)


def combined(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of values and 5th, 50th and 95th percentile of all summaries with the same ``keys``."""
    merged = rows.groupBy(*keys).agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_bigint("sketch", F.lit(SUMMARY_SIZE)).alias("_sketch"))
    at = [(F.kll_sketch_get_quantile_bigint("_sketch", F.lit(q)) / F.lit(100).cast("decimal(3, 0)")).cast(decimal(2)).alias(name)
          for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))]
    return merged.select(*keys, "n_values", *at)


def price_quantiles_rolling(spark: SparkSession, target: str, categories: DataFrame, months: int = 12) -> DataFrame:
    """For every food and month with prices: the quantiles of that month and the ``months`` - 1 before it.

    Each summary goes into the periods it belongs to, so no price is read again.
    """
    names = categories.select(F.col("code").alias("category_code"), F.col("name").alias("food")).where("food is not null")
    rows = summaries(spark, target).join(names, "category_code")
    ends = rows.select("food", "month").distinct()
    periods = rows.withColumn("month", F.explode(F.sequence(F.col("month"), F.col("month") + months - 1))).join(ends, ["food", "month"])
    found = combined(periods, "food", "month")
    return found.withColumn("month", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
