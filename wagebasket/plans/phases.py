"""The years in which each branch's wage growth changed pace."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.functions.columns import decimal, div_round
from wagebasket.operators.joins import measured

SHORTEST = 3
# A run's fit is its squared sum over its length. Times this number it is whole for runs of up to 40 years, so fits compare exactly.
_WHOLE = math.lcm(*range(1, 41))


def wage_growth_phases(trend: DataFrame, phases: int = 3) -> DataFrame:
    """Each branch's years with known growth (``salary_increase_pct``), split into the runs that fit their means best.

    There are ``phases`` runs of at least three years, fewer where a branch has too few years. Of splits that fit equally
    well the one whose second run starts earliest is taken, then the third, and so on.

    The best split that ends in a given year is the best split up to some earlier year and one more run. So each step
    joins the best splits so far with the runs that can follow: at most one row per branch and pair of years.
    """
    by_year = Window.partitionBy("branch").orderBy("cur_year")
    rows = trend.where("salary_increase_pct is not null").select("branch", "cur_year", (F.col("salary_increase_pct") * 100).cast("decimal(20, 0)").alias("x"))
    rows = measured(rows.select("*", F.row_number().over(by_year).alias("i"), F.sum("x").over(by_year).alias("upto"),
                                F.count("*").over(Window.partitionBy("branch")).alias("years")))
    first = rows.select("branch", F.col("i").alias("start"), (F.col("upto") - F.col("x")).alias("before"))
    runs = rows.join(first, "branch").where("start <= i").select(
        "branch", "start", F.col("i").alias("end"), "years", (F.col("upto") - F.col("before")).cast("decimal(12, 0)").alias("total"))
    length = F.col("end") - F.col("start") + 1
    fit = (F.col("total") * F.col("total")).cast("decimal(22, 0)") * F.expr(f"cast({_WHOLE}bd as decimal(16, 0)) div cast(end - start + 1 as decimal(2, 0))").cast("decimal(16, 0)")
    runs = measured(runs.withColumn("fit", fit.cast("decimal(38, 0)")).where((length >= SHORTEST) | ((F.col("start") == 1) & (F.col("end") == F.col("years")))))
    wanted = F.greatest(F.lit(1), F.least(F.lit(phases), F.floor(F.col("years") / SHORTEST)))
    split = F.struct((-F.col("fit")).alias("cost"), F.array("start").alias("starts"))
    best = runs.where("start = 1").select("branch", "years", "end", split.alias("split"))
    found = best.where((F.col("end") == F.col("years")) & (wanted == 1))
    for number in range(2, phases + 1):
        earlier = best.select("branch", (F.col("end") + 1).alias("start"), F.col("split").alias("_split"))
        longer = runs.join(earlier, ["branch", "start"])
        split = F.struct((F.col("_split.cost") - F.col("fit")).cast("decimal(38, 0)").alias("cost"), F.concat("_split.starts", F.array("start")).alias("starts"))
        best = measured(longer.groupBy("branch", "years", "end").agg(F.min(split).alias("split")))
        found = found.unionByName(best.where((F.col("end") == F.col("years")) & (wanted == number)))
    starts = found.select("branch", "split.starts")
    placed = rows.join(starts, "branch").select(
        "branch", "cur_year", "x", F.size(F.filter("starts", lambda s: s <= F.col("i"))).alias("phase"))
    return placed.groupBy("branch", "phase").agg(
        F.min("cur_year").alias("first_year"), F.max("cur_year").alias("last_year"), F.count("*").alias("n_years"),
        div_round(F.sum("x") / 100, F.count("*"), 2).cast(decimal(2)).alias("mean_growth_pct"))
