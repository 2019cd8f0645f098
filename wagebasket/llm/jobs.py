"""Runnable corpus jobs: each takes a session and the folder of the source tables and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm import attention, byte_pairs, collocations, divergence, hilbert, language_id, main_content, near_duplicates, phrase_index, pieces, vector_codes, warc
from wagebasket.llm.staging import stage
from wagebasket.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies of every document, linked from 85 % of shared 5-word shingles on."""
    return near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"), percent=85)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base counts and verdict of every document, by its distance from its language's reference."""
    found = divergence.quality_verdicts(_table(spark, source_dir, "documents"))
    return found.select("row.doc_id", *found.columns[2:])


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts along a Hilbert curve."""
    placed = hilbert.shard_documents(_table(spark, source_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "hilbert")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items."""
    found = phrase_index.contaminated_words(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = language_id.predict_languages(docs, learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web archive records of all pages, written to compressed archives and read back."""
    number = lambda c: F.expr(f"nullif(substring({c}, {len('urn:page:') + 1}), '')").cast("long")
    return warc.archive_pages(_table(spark, source_dir, "pages")).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"), "uri")


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page as one line of text."""
    found = main_content.extract_main_text(_table(spark, source_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subword piece ids of every document, checked by decoding them."""
    return pieces.encode_documents(_table(spark, source_dir, "documents"), pieces.PieceTable.read(pieces.model_path()))


def document_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a count model and an attention model of six sevenths of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    with open(pieces.model_path(), "rb") as f:
        found = attention.score_texts(docs, learn=~held_out, model=f.read())
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the byte-pair token ids of every document, and of the text they give back."""
    vocabulary = byte_pairs.Vocabulary.read(pieces.model_path("byte_bpe_50k.json"))
    encoded = byte_pairs.encode_documents(_table(spark, source_dir, "documents"), vocabulary)
    found = byte_pairs.packed_digest(byte_pairs.decode_documents(encoded, vocabulary))
    return found.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def vector_code_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code of every vector, with its error, the error of its label's vectors and a digest of the codebooks."""
    found, books = vector_codes.compress_vectors(_table(spark, source_dir, "embeddings"))
    found = stage(found, "vector-codes")
    totals = stage(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = "" if books is None else hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return found.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    return collocations.mine_phrases(_table(spark, source_dir, "documents"), least=100, top=2000)
