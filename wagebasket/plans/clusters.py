"""Grouping branches whose wage paths over the years are alike.

A branch's path is its vector of year-on-year wage growth, one component per
calendar year of the panel (0 where the branch has no pair for that year), so
branches are compared on the shape of their wage development, not its level.
Spark ML's k-means groups the vectors; the panel has one row per branch, so
the fit is small whatever the size of the raw payroll table.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.operators.panel import prior
from wagebasket.plans.wages import WAGE


def branch_wage_clusters(wages: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """One row per named branch: its cluster, the years it has growth for, and its mean growth."""
    pairs = prior(wages.filter(F.col("branch").isNotNull()), ["branch"], "payroll_year", [WAGE])
    growth = pairs.filter(F.col(WAGE).isNotNull() & (F.col(f"prev_{WAGE}") > 0)).select(
        "branch", "payroll_year",
        (F.col(WAGE).cast("double") / F.col(f"prev_{WAGE}").cast("double") - 1).alias("g"))
    years = sorted(r[0] for r in growth.select("payroll_year").distinct().collect())
    if not years:
        return wages.sparkSession.createDataFrame(
            [], "branch string, cluster int, n_years bigint, mean_growth_pct double")
    wide = growth.groupBy("branch").pivot("payroll_year", years).agg(F.first("g")).na.fill(0.0)
    stats = growth.groupBy("branch").agg(F.count(F.lit(1)).alias("n_years"),
                                         (F.avg("g") * 100).alias("mean_growth_pct"))
    vectors = VectorAssembler(inputCols=[str(y) for y in years], outputCol="features").transform(wide)
    n_branches = vectors.count()
    model = KMeans(k=max(1, min(k, n_branches)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    labelled = model.transform(vectors).select("branch", F.col("cluster").cast("int"))
    return labelled.join(stats, "branch").select("branch", "cluster", "n_years", "mean_growth_pct")
