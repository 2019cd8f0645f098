"""Loading raw payroll and price files: valid rows to the clean table, invalid ones to quarantine.

Each input file is one batch, identified by its path and its rows, so a file
delivered again unchanged is the same batch. Clean and quarantined rows are written partitioned by batch, with
dynamic partition overwrite, so loading a file again rewrites exactly its own
partition: reloading the same files adds nothing twice, and a load stopped
part way is repaired by running it again. Files whose batch already committed
are not loaded again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagebasket.operators.joins import measured
from wagebasket.sources.schemas import FOOD_PRICES, PAYROLL
from wagebasket.storage.tables import filesystem


class SchemaMismatch(ValueError):
    """A raw file whose columns do not fit the declared schema."""


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when ``path`` lacks a declared column or stores it with another type."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    for field in declared:
        if field.name not in found:
            raise SchemaMismatch(f"{path}: missing column {field.name}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(f"{path}: column {field.name} is {found[field.name].simpleString()}, "
                                 f"expected {field.dataType.simpleString()}")


def payroll_reason(codes: DataFrame) -> tuple[DataFrame, Column]:
    """The value-type codes, and the first rule a payroll row breaks (NULL if valid)."""
    types = codes.filter(F.col("kind") == "value_type").select(F.col("code").alias("_type_code")).distinct()
    reason = (F.when(F.col("_type_code").isNull(), "value_type")
              .when(F.col("payroll_year").isNull(), "year")
              .when(F.col("payroll_quarter").isNull() | ~F.col("payroll_quarter").between(1, 4), "quarter")
              .when(F.col("value") < 0, "value"))
    return types, reason


def classify_payroll(payroll: DataFrame, codes: DataFrame) -> DataFrame:
    """Payroll rows with ``reason``: the first rule broken, or NULL for a valid row."""
    types, reason = payroll_reason(codes)
    joined = payroll.join(types, payroll["value_type_code"] == types["_type_code"], "left")
    return joined.withColumn("reason", reason).drop("_type_code")


def classify_prices(food_prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Price rows with ``reason``: the first rule broken, or NULL for a valid row."""
    known = categories.select(F.col("code").alias("_cat")).distinct()
    joined = food_prices.join(known, food_prices["category_code"] == known["_cat"], "left")
    reason = (F.when(F.col("_cat").isNull(), "category")
              .when(F.col("date_to") < F.col("date_from"), "period")
              .when(F.col("value") < 0, "value"))
    return joined.withColumn("reason", reason).drop("_cat")


def files_under(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """``path`` itself if it is a file, else every data file below it (hidden files and folders skipped)."""
    fs, root, _ = filesystem(spark, path)
    if fs.getFileStatus(root).isFile():
        return [path]
    found, todo = [], [root]
    while todo:
        for status in fs.listStatus(todo.pop()):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                todo.append(status.getPath())
            elif name.endswith(suffix):
                found.append(str(status.getPath()))
    return sorted(found)


def _with_file(spark: SparkSession, files: Sequence[str], declared: T.StructType) -> DataFrame:
    return spark.read.schema(declared).parquet(*files).withColumn("_file", F.col("_metadata.file_path"))


def _batches(spark: SparkSession, files: Sequence[str], declared: T.StructType) -> DataFrame:
    """The batch of each file, named by its path and rows: a file delivered again unchanged keeps its batch."""
    rows = _with_file(spark, files, declared).select("_file", F.xxhash64(*declared.names).alias("h"))
    content = rows.groupBy("_file").agg(F.count("*").alias("n"), F.bit_xor("h").alias("x"), F.sum(F.shiftright("h", 32)).alias("s"))
    return content.select("_file", F.substring(F.sha1(F.concat_ws("|", "_file", "n", "x", "s")), 1, 16).alias("batch"))


def _committed_batches(spark: SparkSession, folder: str) -> set[str]:
    fs, p, _ = filesystem(spark, folder)
    if not fs.exists(p):
        return set()
    return {s.getPath().getName()[len("batch="):] for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith("batch=")}


def _load(spark: SparkSession, files: Sequence[str], declared: T.StructType, target: str, classify,
          keep: Sequence[str]) -> DataFrame:
    for f in files:
        check_schema(spark, f, declared)
    batches = measured(_batches(spark, files, declared)) if files else None
    wanted = [r["batch"] for r in batches.select("batch").collect()] if files else []
    todo = sorted(set(wanted) - _committed_batches(spark, f"{target}/_loaded"))
    if todo:
        new = batches.filter(F.col("batch").isin(todo))
        raw = _with_file(spark, files, declared).join(new, "_file").drop("_file")
        classified = classify(raw)
        dynamic = {"partitionOverwriteMode": "dynamic"}
        (classified.filter(F.col("reason").isNull()).drop("reason")
         .write.mode("overwrite").options(**dynamic).partitionBy("batch").parquet(f"{target}/clean"))
        (classified.filter(F.col("reason").isNotNull()).select(*keep, "reason", "batch")
         .write.mode("overwrite").options(**dynamic).partitionBy("batch").parquet(f"{target}/quarantine"))
        marks = new.select("batch", F.col("_file").alias("file"))
        marks.write.mode("overwrite").options(**dynamic).partitionBy("batch").parquet(f"{target}/_loaded")
    fields = [declared[c] for c in keep] + [T.StructField("reason", T.StringType()),
                                            T.StructField("batch", T.StringType())]
    quarantine = spark.read.schema(T.StructType(fields)).parquet(f"{target}/quarantine")
    return quarantine.filter(F.col("batch").isin(wanted)).select(*keep, "reason")


def ingest_payroll(spark: SparkSession, files: Sequence[str], codes: DataFrame, target: str) -> DataFrame:
    """Load payroll files into ``target``; return the rejected rows (id, published_at, reason)."""
    return _load(spark, files, PAYROLL, target, lambda df: classify_payroll(df, codes), ["id", "published_at"])


def ingest_prices(spark: SparkSession, files: Sequence[str], categories: DataFrame, target: str) -> DataFrame:
    """Load price observation files into ``target``; return the rejected rows (id, reason)."""
    return _load(spark, files, FOOD_PRICES, target, lambda df: classify_prices(df, categories), ["id"])


def clean_rows(spark: SparkSession, target: str, declared: T.StructType = PAYROLL) -> DataFrame:
    """All valid rows loaded into ``target`` so far."""
    schema = T.StructType(list(declared) + [T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(f"{target}/clean").drop("batch")


def validation_summary(payroll: DataFrame, codes: DataFrame, food_prices: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Rejected rows per table and reason, with their share of the table's input rows.

    One count per table and reason, valid rows included, also gives the totals.
    """
    p = classify_payroll(payroll, codes).select(F.lit("payroll").alias("table_name"), "reason")
    f = classify_prices(food_prices, categories).select(F.lit("food_prices").alias("table_name"), "reason")
    counts = p.unionByName(f).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("table_name"))
    return counts.select("table_name", "reason", "n_rows", (F.col("n_rows") / total).alias("share")).filter(
        F.col("reason").isNotNull())


VALIDATION_SUMMARY_SQL = """
WITH p AS (SELECT CASE WHEN c.code IS NULL THEN 'value_type' WHEN p.payroll_year IS NULL THEN 'year'
                       WHEN p.payroll_quarter IS NULL OR p.payroll_quarter NOT BETWEEN 1 AND 4 THEN 'quarter'
                       WHEN p.value < 0 THEN 'value' END AS reason
           FROM payroll p LEFT JOIN (SELECT DISTINCT code FROM payroll_codes WHERE kind = 'value_type') c
           ON p.value_type_code = c.code),
f AS (SELECT CASE WHEN c.code IS NULL THEN 'category' WHEN f.date_to < f.date_from THEN 'period'
                  WHEN f.value < 0 THEN 'value' END AS reason
      FROM food_prices f LEFT JOIN (SELECT DISTINCT code FROM food_categories) c ON f.category_code = c.code),
r AS (SELECT 'payroll' AS table_name, reason FROM p UNION ALL SELECT 'food_prices', reason FROM f)
SELECT table_name, reason, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM r r2 WHERE r2.table_name = r.table_name) AS share
FROM r WHERE reason IS NOT NULL GROUP BY table_name, reason
"""

PAYROLL_INGEST_SQL = """
SELECT p.id, p.published_at,
       CASE WHEN c.code IS NULL THEN 'value_type' WHEN p.payroll_year IS NULL THEN 'year'
            WHEN p.payroll_quarter IS NULL OR p.payroll_quarter NOT BETWEEN 1 AND 4 THEN 'quarter'
            WHEN p.value < 0 THEN 'value' END AS reason
FROM payroll p LEFT JOIN (SELECT DISTINCT code FROM payroll_codes WHERE kind = 'value_type') c
ON p.value_type_code = c.code
WHERE c.code IS NULL OR p.payroll_year IS NULL OR p.payroll_quarter IS NULL
   OR p.payroll_quarter NOT BETWEEN 1 AND 4 OR p.value < 0
"""

PRICES_INGEST_SQL = """
SELECT f.id, CASE WHEN c.code IS NULL THEN 'category' WHEN f.date_to < f.date_from THEN 'period'
                  WHEN f.value < 0 THEN 'value' END AS reason
FROM food_prices f LEFT JOIN (SELECT DISTINCT code FROM food_categories) c ON f.category_code = c.code
WHERE c.code IS NULL OR f.date_to < f.date_from OR f.value < 0
"""
