"""Stored tables, reruns, ingest, merges, refresh and streams: outcomes that must not depend on retries."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from compare import data_root
from wagebasket import jobs
from wagebasket.plans import marts, merge, publish, refresh
from wagebasket.sources import ingest
from wagebasket.sources.schemas import FOOD_PRICES, PAYROLL
from wagebasket.sources.tables import Sources, table_path
from wagebasket.storage.tables import committed_versions, read_table, replace_table
from wagebasket.streaming import panels


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wagebasket-test-", dir="/tmp")


def test_replace_table_switches_versions_and_ignores_unfinished_writes(spark, scratch):
    target = f"{scratch}/t"
    replace_table(spark.range(3), target)
    replace_table(spark.range(5), target)
    assert committed_versions(spark, target) == [1, 2]
    os.makedirs(f"{target}/v=3")  # a write that stopped before it committed
    spark.range(7).write.parquet(f"{target}/v=3/part")
    assert read_table(spark, target).count() == 5


def test_publish_is_idempotent_and_leaves_no_staging(spark, scratch):
    src = Sources(spark, f"{data_root()}/sf0.001")
    first = {r.table_name: r.row_count for r in publish.publish_marts(src, scratch).collect()}
    second = {r.table_name: r.row_count for r in publish.publish_marts(src, scratch).collect()}
    assert first == second and set(first) == {"primary", "secondary"}
    assert not os.path.exists(f"{scratch}/_staging")
    assert first["primary"] == marts.wage_price_mart(
        marts.wage_by_branch_year(src.payroll, src.industry_branches),
        marts.price_panel(src.food_prices, src.food_categories, src.price_regions)).count()


def test_research_run_stores_eighteen_outputs(spark, scratch):
    src = Sources(spark, f"{data_root()}/sf0.001")
    counts = {r.answer: r.row_count for r in publish.answer_research_questions(src, scratch).collect()}
    assert len(counts) == 18
    assert counts["wage_declines"] == counts["wage_declines_ranked"]
    assert spark.table("wage_declines").count() == counts["wage_declines"]


def test_ingest_twice_adds_nothing(spark, scratch):
    folder = f"{data_root()}/odd"
    src = Sources(spark, folder)
    files = [table_path(folder, "payroll")]
    first = ingest.ingest_payroll(spark, files, src.payroll_codes, scratch)
    n_rejected = first.count()
    second = ingest.ingest_payroll(spark, files, src.payroll_codes, scratch)
    assert second.count() == n_rejected
    clean = ingest.clean_rows(spark, scratch, PAYROLL).count()
    assert clean + n_rejected == src.payroll.count()


def test_ingest_rejects_files_that_do_not_fit(spark, scratch):
    # A made-up file with a single BIGINT column named like a payroll column.
    spark.range(3).withColumnRenamed("id", "value").write.parquet(f"{scratch}/bad")
    src = Sources(spark, f"{data_root()}/sf0.001")
    with pytest.raises(ingest.SchemaMismatch):
        ingest.ingest_payroll(spark, [f"{scratch}/bad"], src.payroll_codes, f"{scratch}/out")


def test_revision_merge_ignores_batch_order(spark, scratch):
    src = Sources(spark, f"{data_root()}/odd")
    cut = F.col("published_at") < F.lit("2012-01-01").cast("timestamp")
    early, late = src.payroll.filter(cut), src.payroll.filter(~cut)
    merge.merge_payroll_revisions(f"{scratch}/a", late)
    a = merge.merge_payroll_revisions(f"{scratch}/a", early)
    b = merge.merge_payroll_revisions(f"{scratch}/b", src.payroll)
    b = merge.merge_payroll_revisions(f"{scratch}/b", src.payroll)
    assert spark_rows(a) == spark_rows(b)
    assert a.count() == src.payroll.select("id").distinct().count()


def test_price_merge_in_batches_equals_one_batch(spark, scratch):
    src = Sources(spark, f"{data_root()}/sf0.001")
    cut = F.col("loaded_at") < F.lit("2012-01-01").cast("timestamp")
    merge.merge_price_observations(f"{scratch}/a", src.food_prices.filter(cut))
    a = merge.merge_price_observations(f"{scratch}/a", src.food_prices.filter(~cut))
    b = merge.merge_price_observations(f"{scratch}/b", src.food_prices)
    assert spark_rows(a) == spark_rows(b)


def test_refresh_rerun_gives_the_full_build(spark, scratch):
    src = Sources(spark, f"{data_root()}/odd")
    cut = F.lit("2014-01-01").cast("timestamp")
    old_pay, new_pay = src.payroll.filter(F.col("published_at") <= cut), src.payroll.filter(F.col("published_at") > cut)
    old_fp, new_fp = src.food_prices.filter(F.col("loaded_at") <= cut), src.food_prices.filter(F.col("loaded_at") > cut)
    refresh.build(marts.wage_by_branch_year(old_pay, src.industry_branches),
                  marts.price_panel(old_fp, src.food_categories, src.price_regions), scratch)
    args = (src.payroll, src.industry_branches, src.food_prices, src.food_categories, src.price_regions, new_pay, new_fp)
    years = refresh.refresh(*args, scratch)
    assert years and len(years) < 25
    once = spark_rows(refresh.read(spark, scratch))
    refresh.refresh(*args, scratch)
    full = jobs.primary_mart(spark, f"{data_root()}/odd")
    assert once == spark_rows(refresh.read(spark, scratch)) == spark_rows(full)


def test_stream_resumes_without_double_counting(spark, scratch):
    folder = f"{data_root()}/odd"
    src = Sources(spark, folder)
    cut = F.col("published_at") < F.lit("2011-01-01").cast("timestamp")
    src.payroll.filter(cut).write.mode("append").parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(PAYROLL).parquet(f"{scratch}/landing")
    panels.start_wage_panel(stream, src.industry_branches, f"{scratch}/panel", f"{scratch}/ckpt").awaitTermination()
    half = panels.read_wage_panel(spark, f"{scratch}/panel").count()
    src.payroll.filter(~cut).write.mode("append").parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(PAYROLL).parquet(f"{scratch}/landing")
    panels.start_wage_panel(stream, src.industry_branches, f"{scratch}/panel", f"{scratch}/ckpt").awaitTermination()
    got = spark_rows(panels.read_wage_panel(spark, f"{scratch}/panel"))
    assert 0 < half <= sum(got.values())
    assert same_rows(got, spark_rows(jobs.wage_by_branch_year(spark, folder)))


def test_price_stream_ignores_arrival_order(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    src = Sources(spark, folder)
    newest_first = src.food_prices.orderBy(F.desc("loaded_at"))
    for i, part in enumerate(newest_first.randomSplit([0.5, 0.5], seed=3)):
        part.write.mode("append").parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(FOOD_PRICES).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/landing")
    panels.start_price_panel(stream, src.food_categories, src.price_regions, f"{scratch}/panel",
                             f"{scratch}/ckpt").awaitTermination()
    assert spark_rows(panels.read_price_panel(spark, f"{scratch}/panel")) == spark_rows(
        jobs.price_by_region_year(spark, folder))


def test_price_merge_rewrites_only_touched_years(spark, scratch):
    from wagebasket.storage.partitioned import partitions
    src = Sources(spark, f"{data_root()}/sf0.001")
    merge.merge_price_observations(scratch, src.food_prices)
    before = dict(partitions(spark, scratch))
    late = src.food_prices.filter(F.year("date_from") == 2010).limit(5).withColumn("id", F.col("id") + 10**9)
    merge.merge_price_observations(scratch, late.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")))
    after = dict(partitions(spark, scratch))
    assert after[2010] == before[2010] + 1
    assert all(after[y] == w for y, w in before.items() if y != 2010)


def test_merge_refuses_another_bucket_layout(spark, scratch):
    from wagebasket.storage.partitioned import LayoutMismatch
    src = Sources(spark, f"{data_root()}/sf0.001")
    merge.merge_payroll_revisions(scratch, src.payroll, buckets=8)
    with pytest.raises(LayoutMismatch):
        merge.merge_payroll_revisions(scratch, src.payroll, buckets=4)


def test_ingest_a_folder_of_deliveries_file_by_file(spark, scratch):
    src = Sources(spark, f"{data_root()}/odd")
    cut = F.col("published_at") < F.lit("2012-01-01").cast("timestamp")
    src.payroll.filter(cut).coalesce(1).write.parquet(f"{scratch}/in/part_a")
    first = ingest.ingest_payroll(spark, ingest.files_under(spark, f"{scratch}/in"), src.payroll_codes,
                                  f"{scratch}/out")
    n_first = first.count()
    src.payroll.filter(~cut).coalesce(1).write.parquet(f"{scratch}/in/part_b")
    files = ingest.files_under(spark, f"{scratch}/in")
    assert len(files) == 2
    both = ingest.ingest_payroll(spark, files, src.payroll_codes, f"{scratch}/out")
    assert both.count() >= n_first
    assert ingest.clean_rows(spark, f"{scratch}/out", PAYROLL).count() + both.count() == src.payroll.count()


def test_length_check_rejects_a_71_character_name(spark, scratch):
    from pyspark.errors import PySparkException
    from wagebasket.storage.tables import enforce_max_length
    ok = spark.createDataFrame([("A", "x" * 70)], "code string, name string")
    enforce_max_length(ok, "name").write.parquet(f"{scratch}/ok")
    bad = spark.createDataFrame([("B", "Ž" * 71)], "code string, name string")  # made up: 71 characters
    with pytest.raises(PySparkException):
        enforce_max_length(bad, "name").write.parquet(f"{scratch}/bad")


def test_branch_lookup_reads_only_that_branch(spark, scratch):
    src = Sources(spark, f"{data_root()}/sf0.001")
    mart = publish.build_primary_mart(src, scratch)
    name = jobs.LOOKUP_BRANCH
    got = publish.lookup_branch(spark, scratch, name)
    assert got.count() == mart.filter(F.col("branch") == name).count() > 0
    assert {r.branch for r in got.collect()} == {name}
    assert publish.lookup_branch(spark, scratch, "no such branch").count() == 0
    assert publish.lookup_branch(spark, scratch, None).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(branch," in plan
