"""Jobs that reuse what earlier runs have stored."""

from __future__ import annotations

import os
import shutil

from wagebasket import jobs
from wagebasket.__main__ import parameter
from wagebasket.sources.ingest import clean_rows, ingest_payroll
from wagebasket.sources.tables import Sources


def test_a_file_delivered_again_with_a_new_time_adds_nothing(spark, sf001, tmp_path):
    file = str(tmp_path / "payroll.parquet")
    shutil.copyfile(f"{sf001}/payroll.parquet", file)
    codes, target = Sources(spark, sf001).payroll_codes, str(tmp_path / "loaded")
    ingest_payroll(spark, [file], codes, target)
    rows = clean_rows(spark, target).count()
    os.utime(file, (10**9, 10**9))
    ingest_payroll(spark, [file], codes, target)
    assert rows and clean_rows(spark, target).count() == rows


def test_lookup_and_summary_read_the_stored_marts_only(spark, sf001, tmp_path):
    source = str(tmp_path / "tables")
    shutil.copytree(sf001, source, copy_function=shutil.copyfile)
    branch = jobs.primary_mart_build(spark, source).where("branch is not null").first()["branch"]
    before = jobs.research_summary(spark, source).collect()
    os.chmod(source, 0o755)
    os.rename(f"{source}/payroll.parquet", f"{source}/payroll.away")
    assert jobs.mart_branch_lookup(spark, source, branch=branch).count()
    assert sorted(map(str, jobs.research_summary(spark, source).collect())) == sorted(map(str, before))
    assert [view.count() >= 0 for view in jobs.stored_views(spark, source)] == [True, True]


def test_parameters_are_json_or_text():
    assert parameter("min_growth=3") == ("min_growth", 3)
    assert parameter("country=Slovakia") == ("country", "Slovakia")
