"""Joins whose method Spark picks by the measured size of their small side."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagebasket.session import run_dir


def measured(small: DataFrame) -> DataFrame:
    """``small`` written to the shared folder and read back.

    Catalyst cannot size an aggregate before it runs, so a join to per-group results would shuffle the
    large side. Written, the small side is computed once and has a size in bytes, by which Spark decides.
    """
    path = run_dir(small.sparkSession, "join-side")
    small.write.parquet(path)
    return small.sparkSession.read.schema(small.schema).parquet(path)
