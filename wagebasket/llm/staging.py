"""Intermediate tables in the shared folder, so that long jobs keep short lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagebasket.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    A lost executor then costs a reread, not a recomputation, and Spark knows the table's size when it
    picks a join.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
