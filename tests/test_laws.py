"""Laws the analyses must obey on the dirty tables, whatever the exact values."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_root
from wagebasket import jobs
from wagebasket.sources.tables import Sources


def test_every_economies_row_falls_in_exactly_one_conformed_group(spark):
    folder = f"{data_root()}/odd"
    conformed = jobs.economies_dedup(spark, folder)
    assert conformed.agg(F.sum("n_rows")).first()[0] == Sources(spark, folder).economies.count()
    assert conformed.groupBy("country", "year").count().filter("count > 1").count() == 0


def test_units_order_like_wages_for_a_fixed_food_and_year(spark):
    panel = jobs.affordability_panel(spark, f"{data_root()}/odd")
    w = jobs.wage_by_branch_year(spark, f"{data_root()}/odd")
    rows = panel.join(w, ["branch", "payroll_year"])
    by_wage = Window.partitionBy("foodstuff", "payroll_year").orderBy("avg_wage_per_branch")
    prev = rows.withColumn("_prev_units", F.lag("units").over(by_wage))
    assert prev.filter(F.col("units") < F.col("_prev_units")).count() == 0


def test_chained_index_ratio_equals_price_ratio(spark):
    folder = f"{data_root()}/odd"
    idx = jobs.chained_price_index(spark, folder)
    p = jobs.price_by_year(spark, folder)
    rows = idx.join(p, ["foodstuff", "year"]).collect()
    chains = {}
    for r in rows:
        chains.setdefault((r.foodstuff, r.chain_start), []).append(r)
    for members in chains.values():
        first = min(members, key=lambda r: r.year)
        assert first.price_index == 100.0
        for r in members:
            assert math.isclose(r.price_index / first.price_index,
                                float(r.avg_price_year) / float(first.avg_price_year), rel_tol=1e-9)
        years = sorted(r.year for r in members)
        assert years == list(range(years[0], years[0] + len(years)))


def test_trimmed_cells_keep_at_least_one_value(spark):
    got = jobs.price_outlier_trim_iterative(spark, f"{data_root()}/sf0.001")
    assert got.filter((F.col("n_kept") < 1) | (F.col("n_kept") > F.col("n_obs"))).count() == 0
