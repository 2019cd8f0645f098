"""The stages from raw documents to training data, on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, score string, lang_pred string, kept int, words int, _copy int"
WORDS = {"en": "the and with from house water light river stone garden morning people always under between",
         "de": "der und mit aus haus wasser licht fluss stein garten morgen leute immer unter zwischen"}


def text(seed: int, lang: str, n: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    item = " ".join(text(500, "en").split()[20:40])
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def rows(*some):
    """Documents with further columns whose names the stages use themselves."""
    return [(i, t, lang, None, f"own {i}", "own", 7, 8, 9) for i, t, lang in some]


def kept(spark, stage, source, documents):
    found = stage(spark, spark.createDataFrame(documents, COLUMNS), source)
    assert found.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    found = found.collect()
    assert set(map(tuple, found)) <= set(documents)
    return sorted(r.doc_id if r.doc_id is not None else -1 for r in found)


def test_quality_drops_short_and_repetitive_texts(spark, source):
    good = [(i, text(i, "en"), "en") for i in range(20)]
    bad = [(30, None, "en"), (31, "", None), (32, "too short", "en"), (33, "again and again " * 40, "en")]
    assert kept(spark, corpus_pipeline.good_documents, source, rows(*good, good[0], *bad)) == [0, *range(20)]


def test_language_drops_texts_without_one(spark, source):
    good = [(i, text(i, lang), lang) for i, lang in enumerate(["en", "de"] * 10)] + [(20, text(20, "de"), None), (None, text(21, "en"), "en")]
    bad = [(30, None, "en"), (31, "", "de"), (32, "12 34 !?", "en")]
    assert kept(spark, corpus_pipeline.known_language, source, rows(*good, good[0], *bad)) == [-1, 0, *range(21)]


def test_one_document_of_each_group_of_copies_stays(spark, source):
    base = text(1, "en", 300)
    some = rows((5, base, "en"), (6, base + " end", "en"), (7, text(2, "en"), "en"), (7, text(2, "en"), "en"), (8, None, "en"), (None, base, "en"))
    assert kept(spark, corpus_pipeline.without_copies, source, some) == [-1, 5, 7, 8]


def test_documents_with_benchmark_passages_go(spark, source):
    some = rows((1, text(500, "en"), "en"), (2, text(2, "en"), "en"), (2, text(2, "en"), "en"), (3, None, None), (None, text(4, "de"), "de"))
    assert kept(spark, corpus_pipeline.without_benchmarks, source, some) == [-1, 2, 2, 3]


def test_empty_tables_pass_every_stage(spark, source):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), source).collect() == []
