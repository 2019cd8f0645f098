"""Panels kept current while rows arrive as a stream.

The streaming aggregate keeps the running sum and count of every panel cell
in Spark's state store, checkpointed with the query, and emits the cells a
micro-batch changed (``update`` mode). Each emitted batch is upserted into a
stored table by key; the table is partitioned by year (see
``wagebasket.storage.partitioned``), so a micro-batch reads and rewrites
only the years it touches. Because the upsert writes totals, not increments,
replaying a batch after a restart writes the same rows again, so nothing is
counted twice, and rows arriving in any order or batch split end in the same
totals. No watermark is set: a late row for an old year updates that year.
State holds one entry per panel cell, so it grows with branches x years (or
foods x regions x years), not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wagebasket.functions.columns import div_round
from wagebasket.plans.marts import WAGE_VALUE_TYPE, branch_rows, priced_rows
from wagebasket.storage.partitioned import read_partitions, upsert_partitions

# Partition column of the stream-maintained tables: the calendar year of a row's key.
PART = "part_year"

WAGE_PANEL = T.StructType([
    T.StructField("branch", T.StringType()), T.StructField("payroll_year", T.IntegerType()),
    T.StructField("avg_wage_per_branch", T.DecimalType(18, 0))])
PRICE_PANEL = T.StructType([
    T.StructField("food", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("region", T.StringType()), T.StructField("avg_price", T.DecimalType(18, 2))])


def _start(totals: DataFrame, target: str, checkpoint: str, keys: Sequence[str], year: Column, finish,
           trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is used twice (touched years, rows); keep it instead of recomputing it.
        batch.persist()
        try:
            upsert_partitions(target, finish(batch).withColumn(PART, year), keys, PART, "year")
        finally:
            batch.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_wage_panel(stream: DataFrame, branches: DataFrame, target: str, checkpoint: str,
                     value_type: int = WAGE_VALUE_TYPE, trigger: dict | None = None) -> StreamingQuery:
    """Keep the branch wage panel under ``target`` current from a stream of payroll rows."""
    totals = (branch_rows(stream, branches, value_type)
              .groupBy("branch", "payroll_year")
              .agg(F.sum("value").alias("value_sum"), F.count("payroll_year").alias("year_n")))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("avg_wage_per_branch", div_round("value_sum", "year_n", 0))

    return _start(totals, target, checkpoint, ["branch", "payroll_year"], F.col("payroll_year"), finish, trigger)


def read_wage_panel(spark: SparkSession, target: str) -> DataFrame:
    """The stream-maintained wage panel as it stands."""
    return read_partitions(spark, target, PART, WAGE_PANEL).select(*WAGE_PANEL.fieldNames())


def start_price_panel(stream: DataFrame, categories: DataFrame, regions: DataFrame, target: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the regional food price panel under ``target`` current from a stream of observations."""
    totals = (priced_rows(stream, categories, regions)
              .groupBy("food", "year", "region")
              .agg(F.sum("value").alias("value_sum"), F.count("year").alias("year_n")))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("avg_price", div_round("value_sum", "year_n", 2))

    return _start(totals, target, checkpoint, ["food", "year", "region"], F.col("year"), finish, trigger)


def read_price_panel(spark: SparkSession, target: str) -> DataFrame:
    """The stream-maintained regional price panel as it stands."""
    return read_partitions(spark, target, PART, PRICE_PANEL).select(*PRICE_PANEL.fieldNames())
