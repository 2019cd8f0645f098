"""A mart of current, valid figures that each delivery moves by what it brings, with a log of every figure that moved.

Below ``target`` lie the current state of both raw tables (see ``wagebasket.plans.merge``), the mart, and a folder per
delivery with

* ``wage_before`` and ``price_before``: each group's sum and counts over the current rows of the touched partitions;
* ``wage_moves`` and ``price_moves``: what the delivery adds to each group's sum and counts, less what the rows it
  replaces had added;
* ``wage_totals`` and ``price_totals``: the sums and counts after it, from which both panels and the mart follow;
* ``log``: the panel rows that changed.

The sums before are stored before the current state changes; the moves are what they differ by from the same sums after.
A delivery that stopped part way is repeated: it finds its stored sums, merging the same rows once more changes nothing,
and the rest is computed again. The log comes last and marks the delivery as done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.functions.columns import decimal, div_round
from wagebasket.plans import marts
from wagebasket.plans.merge import current_observations, current_payroll, merge_payroll_revisions, merge_price_observations
from wagebasket.sources.ingest import classify_payroll, classify_prices
from wagebasket.sources.tables import Sources
from wagebasket.storage.tables import exists, read_table, replace_table

WAGE_GROUP = ("industry_branch_code", "payroll_year")
PRICE_GROUP = ("category_code", "region_code", "year")
SUMS = ("total", "n_values", "n_rows")
LOG = T.StructType([T.StructField("delivery", T.IntegerType()), T.StructField("panel", T.StringType()), T.StructField("name", T.StringType()),
                    T.StructField("year", T.IntegerType()), T.StructField("change", T.StringType()),
                    T.StructField("old_value", decimal(2)), T.StructField("new_value", decimal(2))])


def _sums(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each group's sum of values, number of known values and number of rows."""
    return rows.groupBy(*group).agg(F.coalesce(F.sum("value"), F.lit(0)).cast(decimal(2, 38)).alias("total"), F.count("value").alias("n_values"),
                                    F.count(F.lit(1)).alias("n_rows"))


def _moves(before: DataFrame, after: DataFrame, group: Sequence[str]) -> DataFrame:
    """By how much the groups' sums and counts differ; groups that stayed as they were are left out."""
    taken = before.select(*group, *[(-F.col(c)).cast(before.schema[c].dataType).alias(c) for c in SUMS])
    moved = after.unionByName(taken).groupBy(*group).agg(*[F.sum(c).cast(after.schema[c].dataType).alias(c) for c in SUMS])
    return moved.where("total != 0 or n_values != 0 or n_rows != 0")


def _added(tables: Sequence[DataFrame], group: Sequence[str]) -> DataFrame:
    """The sums and counts of all tables together; groups without rows are gone."""
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    sums = rows.groupBy(*group).agg(*[F.sum(c).cast(decimal(2, 38) if c == "total" else "long").alias(c) for c in SUMS])
    return sums.where("n_rows > 0")


def _mean(places: int):
    """Aggregate over stored sums: the panels' mean, where a missing value counts as zero unless all are missing."""
    return F.when(F.sum("n_values") > 0, div_round(F.sum("total"), F.sum("n_rows"), places)).cast(decimal(places))


def panels(wage_totals: DataFrame, price_totals: DataFrame, branches: DataFrame, categories: DataFrame,
           regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The wage panel and the price panel, from sums and counts by code and year."""
    named = wage_totals.join(branches.select(F.col("code").alias("industry_branch_code"), F.col("name").alias("branch")), "industry_branch_code", "left")
    w = named.groupBy("branch", "payroll_year").agg(_mean(0).alias("avg_wage_per_branch"))
    foods = categories.select(F.col("code").alias("category_code"), F.col("name").alias("food"))
    places = regions.where("name is not null").select(F.col("code").alias("region_code"), F.col("name").alias("region"))
    regional = (price_totals.join(foods, "category_code", "left").join(places, "region_code")
                .groupBy("food", "year", "region").agg(_mean(2).alias("avg_price")))
    return w, marts.price_by_year(regional)


def _as_rows(w: DataFrame, p: DataFrame) -> DataFrame:
    """Both panels in one table: panel, name, year, value."""
    wage = w.select(F.lit("wage").alias("panel"), F.col("branch").alias("name"), F.col("payroll_year").alias("year"),
                    F.col("avg_wage_per_branch").cast(decimal(2)).alias("value"))
    return wage.unionByName(p.select(F.lit("price").alias("panel"), F.col("foodstuff").alias("name"), "year", F.col("avg_price_year").alias("value")))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Panel rows that were added or removed, or whose value changed. Missing names and years are groups like others."""
    sides = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    both = sides.groupBy("panel", "name", "year").agg(
        F.bool_or("_new").alias("_after"), F.bool_or(~F.col("_new")).alias("_before"),
        F.max(F.when(~F.col("_new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("_new"), F.col("value"))).alias("new_value"))
    change = (F.when(~F.col("_before"), "added").when(~F.col("_after"), "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed"))
    return both.withColumn("change", change).where("change is not null").select("panel", "name", "year", "change", "old_value", "new_value")


def apply_delivery(src: Sources, target: str, number: int, payroll: DataFrame, food_prices: DataFrame) -> DataFrame:
    """Bring the mart under ``target`` up to date with delivery ``number`` (1, 2, ...); returns the figures that moved.

    ``src`` has the code lists; ``payroll`` and ``food_prices`` are the delivery's rows. Invalid ones are left out. Of
    earlier deliveries only the current rows in the touched partitions are looked up, to take out what is replaced. A
    delivery that was applied before is not applied again.
    """
    spark, here, last = src.spark, f"{target}/delivery={number}", f"{target}/delivery={number - 1}"
    if number > 1 and not exists(spark, f"{last}/log"):
        raise ValueError(f"delivery {number - 1} has not been applied to {target}")
    if not exists(spark, f"{here}/log"):
        paid = classify_payroll(payroll, src.payroll_codes).where("reason is null").drop("reason")
        priced = classify_prices(food_prices, src.food_categories).where("reason is null").drop("reason")
        wage_rows = lambda rows: rows.where((F.col("value_type_code") == marts.WAGE_VALUE_TYPE) & F.col("industry_branch_code").isNotNull()).select(
            "value", *WAGE_GROUP)
        price_rows = lambda rows: rows.where("region_code is not null").withColumn("year", F.year("date_from")).select("value", *PRICE_GROUP)
        sums = {"wage": lambda: _sums(wage_rows(current_payroll(f"{target}/payroll", paid)), WAGE_GROUP),
                "price": lambda: _sums(price_rows(current_observations(f"{target}/prices", priced)), PRICE_GROUP)}
        for name, current in sums.items():
            if not exists(spark, f"{here}/{name}_before"):
                replace_table(current(), f"{here}/{name}_before")
        merge_payroll_revisions(f"{target}/payroll", paid)
        merge_price_observations(f"{target}/prices", priced)
        for name, group in (("wage", WAGE_GROUP), ("price", PRICE_GROUP)):
            replace_table(_moves(read_table(spark, f"{here}/{name}_before"), sums[name](), group), f"{here}/{name}_moves")
            parts = [read_table(spark, f"{here}/{name}_moves"), *([read_table(spark, f"{last}/{name}_totals")] if number > 1 else [])]
            replace_table(_added(parts, group), f"{here}/{name}_totals")
        w, p = stored_panels(src, target, number)
        replace_table(marts.wage_price_mart(w, p), f"{target}/primary", cluster_by="branch")
        before = _as_rows(*stored_panels(src, target, number - 1)) if number > 1 else _as_rows(w, p).limit(0)
        replace_table(changes(before, _as_rows(w, p)), f"{here}/log")
    return _log(spark, target, number)


def stored_panels(src: Sources, target: str, number: int) -> tuple[DataFrame, DataFrame]:
    """Both panels as they stood after delivery ``number``."""
    totals = [read_table(src.spark, f"{target}/delivery={number}/{name}_totals") for name in ("wage", "price")]
    return panels(*totals, src.industry_branches, src.food_categories, src.price_regions)


def _log(spark: SparkSession, target: str, number: int) -> DataFrame:
    rows = read_table(spark, f"{target}/delivery={number}/log").withColumn("delivery", F.lit(number))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in LOG])


def change_log(spark: SparkSession, target: str, deliveries: int) -> DataFrame:
    """Every figure that moved in the first ``deliveries`` deliveries. Replayed in order, it gives the panels after any."""
    log = spark.createDataFrame([], LOG)
    for number in range(1, deliveries + 1):
        log = log.unionByName(_log(spark, target, number))
    return log
