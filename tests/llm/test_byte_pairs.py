"""Byte-pair encoding against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagebasket.llm import byte_pairs, lexicon, pieces

SIGNS = [*" '  \n\t\r  stmdrevlaZ09!?<|>é漢字🙂\U000105c0́½", "<|endoftext|>", "'re", "'s", " 'll", "n't", " the", " stone"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(SIGNS, k=rng.randrange(60))) for _ in range(1500)]
    return [*made, None, "", " ", "a" * 5000, "ACGT" * 2000, "the stone " * 300, made[0], made[0], "<|endoftext|>", "ends in <|endoftext|>"]


def test_ids_equal_the_librarys_and_give_the_text_back(spark, texts):
    path = pieces.model_path("byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), byte_pairs.Vocabulary.read(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"ids": F.lit(1), "word": F.lit("x")})
    encoded = byte_pairs.encode_documents(docs.repartition(3), vocabulary, frequent=100)
    found = {r.doc_id: r for r in byte_pairs.decode_documents(encoded, vocabulary).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode(text or "", add_special_tokens=False).ids, text
        assert found[i].text == (text or "")
    digests = byte_pairs.packed_digest(byte_pairs.decode_documents(encoded, vocabulary)).where("doc_id = 0").collect()[0]
    assert digests.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in found[0].ids)).hexdigest()


def test_empty_table_and_foreign_ids(spark):
    vocabulary = byte_pairs.Vocabulary.read(pieces.model_path("byte_bpe_50k.json"))
    assert byte_pairs.encode_documents(spark.createDataFrame([], "doc_id string, text string"), vocabulary).collect() == []
    half = vocabulary.letters[0xC3]
    odd = spark.createDataFrame([(1, [int(half)]), (2, None)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in byte_pairs.decode_documents(odd, vocabulary).collect()} == {1: "�", 2: ""}


def test_lexicon_shares_endings_and_finds_only_its_words():
    words = sorted(a + b for a in (b"walk", b"talk", b"jump", b"walk-talk") for b in (b"", b"ed", b"ing", b"s"))
    table = lexicon.Lexicon(lexicon.compile_words(words, np.ones(len(words), dtype=np.int64), np.arange(len(words))))
    assert len(table.keys) < 30  # the words have 107 letters
    asked = [*words, b"wal", b"walke", b"walkeds", b"", b"zebra", b"ed"]
    size = np.array([len(w) for w in asked])
    found = table.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(size) - size, np.cumsum(size))
    assert found.tolist() == [*range(len(words)), -1, -1, -1, -1, -1, -1]
