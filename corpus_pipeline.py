"""From raw documents to training data: quality, language, near copies, benchmark passages, pieces.

``python corpus_pipeline.py SOURCE_DIR OUTPUT`` runs all stages and stores the encoded documents.

Every stage takes any further columns along unchanged, whatever their names, and turns an empty table into an empty one.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagebasket.llm import divergence, language_id, near_duplicates, phrase_index, pieces
from wagebasket.llm.staging import stage
from wagebasket.session import build_session
from wagebasket.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are unlike their language.

    Null and empty texts are too short. Repeated rows are judged alike.
    """
    return divergence.quality_verdicts(docs, keep=docs.columns).where("kept").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which no language outweighs all others together.

    Null texts and texts without a letter have no language. A null ``lang`` only means that the row teaches nothing.
    """
    own = {c: f"_own_{c}" for c in docs.columns if c in ("lang_pred", "score")}
    found = language_id.predict_languages(docs.withColumnsRenamed(own), learn=F.lit(True))
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") > 0.5))
    return known.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and every document without an id."""
    groups = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text")))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    single = rows.join(groups, "doc_id").withColumn("copy", first).where("copy = 1").select("row.*")
    return single.unionByName(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item.

    Null texts repeat nothing and stay. A document without an id goes if any such document repeats an item.
    """
    items = spark.read.parquet(table_path(source_dir, "benchmark"))
    found = phrase_index.contaminated_words(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_hit")), "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document; null and empty texts have none."""
    return pieces.encode_documents(docs, pieces.PieceTable.read(pieces.model_path()))


STAGES = [("quality", good_documents), ("language", known_language), ("near copies", without_copies),
          ("benchmarks", without_benchmarks), ("pieces", encoded)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages on the documents of ``source_dir``, each reading what the one before has written."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
