"""Phrases whose words stand together more often than chance, mined from all texts of each language.

Counting goes from short to long. Words are counted first, then pairs of frequent words. Every place in a text where
frequent pairs follow each other is a suffix: its next words, as far as they can be part of a frequent phrase. Suffixes
travel by their first three words to tasks that sort them word by word, with three-way partitions; the size of an equal
partition is the count of the phrase that its suffixes share, and partitions that are too small aren't sorted further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.staging import stage
from wagebasket.llm.words import mix, runs_at, slices, words_of

BREAKS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 5
SUFFIX = [f"w{i}" for i in range(1, LONGEST + 1)]
_BLOCK = 1 << 15  # bits of one row of a filter
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _place(first: Column | np.ndarray, second: Column | np.ndarray | None = None, bits: int = 24):
    """The bit that stands for a word or a pair of words in a filter of 2**bits bits."""
    if isinstance(first, Column):
        mixed = first if second is None else first.bitwiseXOR(F.shiftrightunsigned(second, 64 - bits))
        return mixed.bitwiseAND(F.lit((1 << bits) - 1))
    mixed = first.view(np.uint64)
    if second is not None:
        mixed = mixed ^ (second.view(np.uint64) >> np.uint64(64 - bits))
    return (mixed & np.uint64((1 << bits) - 1)).astype(np.int64)


class Filter:
    """A set of words or pairs in a fixed number of bits. What was put in is always found; little else is."""

    def __init__(self, rows: DataFrame, *columns: str, bits: int = 24):
        place = _place(*[F.col(c) for c in columns], bits=bits)
        blocks = rows.select(place.alias("place")).groupBy(F.floor(F.col("place") / _BLOCK).alias("block")).agg(
            F.bitmap_construct_agg(F.col("place") % _BLOCK).alias("bits"))
        self.bits = bits
        self.data = np.zeros(max(1 << bits, _BLOCK) // 8, dtype=np.uint8)
        for block, found in blocks.collect():
            self.data[block * _BLOCK // 8:(block + 1) * _BLOCK // 8] = np.frombuffer(found, np.uint8)

    def has(self, first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
        place = _place(first, second, self.bits)
        return (self.data[place >> 3] >> (place & 7) & 1).astype(bool)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, object]:
    """Each word's hash, which depends on the language, and whether the next word follows it without a break."""
    words = words_of(batch.column("text"), BREAKS + b" \t")
    tongue = batch.column("tongue").to_numpy().view(np.uint64)
    hashes = mix(words.hashes ^ np.repeat(tongue, words.counts)).view(np.int64)
    breaks = np.concatenate(([0], np.cumsum(np.isin(words.data, np.frombuffer(BREAKS, np.uint8)))))
    follows = np.zeros(len(hashes) + LONGEST, dtype=bool)
    follows[: max(len(hashes) - 1, 0)] = breaks[words.start[1:]] == breaks[words.end[:-1]]
    follows[words.first[1:][words.first[1:] > 0] - 1] = False
    return hashes, follows, words


def _counted(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of ``columns`` first occurs, and how often it occurs."""
    key = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column.view(np.uint64) + np.uint64(1))
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return at, n


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, h, n): how often each word occurs in each language, and the hash that stands for it elsewhere."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, _, words = _words(batch)
            at, n = _counted([hashes])
            size = words.end[at] - words.start[at]
            offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            text = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(_LOWER[words.data[runs_at(size, words.start[at])]]))
            row = np.searchsorted(words.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row)), text, pa.array(hashes[at]), pa.array(n)], ["lang", "word", "h", "n"])

    found = docs.mapInArrow(count, "lang string, word string, h long, n long")
    return found.groupBy("lang", "word").agg(F.max("h").alias("h"), F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, words: Filter) -> DataFrame:
    """(w1, w2, n): how often each pair of frequent words occurs."""
    known = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, follows, _ = _words(batch)
            often = known.value.has(hashes)
            i = np.flatnonzero(follows[: len(hashes)] & often & np.append(often[1:], False)[: len(hashes)])
            at, n = _counted([hashes[i], hashes[i + 1]])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[i[at]]), pa.array(hashes[i[at] + 1]), pa.array(n)], ["w1", "w2", "n"])

    return docs.select("text", "tongue").mapInArrow(count, "w1 long, w2 long, n long").groupBy("w1", "w2").agg(F.sum("n").alias("n"))


def suffixes(docs: DataFrame, pairs: Filter) -> DataFrame:
    """(w1 to w5, n): runs of three to five words whose neighbours are all frequent pairs; 0 where a run is shorter.

    One begins at every word that can start a longer phrase. Equal ones within a megabyte of text are counted together.
    """
    known = docs.sparkSession.sparkContext.broadcast(pairs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, follows, _ = _words(batch)
            hashes = np.append(hashes, np.zeros(LONGEST, dtype=np.int64))
            follows[:-1] &= known.value.has(hashes[:-1], hashes[1:])
            i = np.flatnonzero(follows[:-1] & follows[1:])
            goes_on, columns = np.ones(len(i), dtype=bool), [hashes[i]]
            for k in range(1, LONGEST):
                goes_on = goes_on & follows[i + k - 1]
                columns.append(np.where(goes_on, hashes[i + k], 0))
            at, n = _counted(columns)
            yield pa.RecordBatch.from_arrays([*[pa.array(c[at]) for c in columns], pa.array(n)], [*SUFFIX, "n"])

    return docs.select("text", "tongue").mapInArrow(cut, ", ".join(f"{w} long" for w in SUFFIX) + ", n long")


def sorted_sizes(keys: np.ndarray, counts: np.ndarray, least: int, known: int = 2) -> Iterator[tuple[int, int, int]]:
    """(row, length, size) of every prefix longer than ``known`` that rows of ``keys`` with ``counts`` share ``least`` times.

    Three-way quicksort of pointers to the rows, one word after the other. A partition with fewer is left unsorted,
    since no prefix in it can reach ``least``.
    """
    todo = [(np.arange(len(counts)), 0)]
    while todo:
        rows, depth = todo.pop()
        words = keys[depth][rows]
        pivot = words[len(words) // 2]
        for part in (rows[words < pivot], rows[words > pivot]):
            if len(part) and counts[part].sum() >= least:
                todo.append((part, depth))
        equal = rows[words == pivot]
        size = int(counts[equal].sum())
        if pivot == 0 or size < least:
            continue
        if depth >= known:
            yield int(equal[0]), depth + 1, size
        if depth + 1 < len(keys):
            todo.append((equal, depth + 1))


def long_phrases(rows: DataFrame, least: int, per_task: int = 1 << 18) -> DataFrame:
    """(words, n): phrases of three to five words that occur ``least`` times, from their ``suffixes``.

    Suffixes that begin alike go to one task. Where more than a task's share begin alike, they stay where they are, and
    the counts of all their beginnings are added up instead.
    """
    total = rows.count()
    route = F.pmod(F.xxhash64(*SUFFIX[:3]), F.lit(max(total // 64, 1 << 12))).alias("route")
    rows = rows.select("*", route)
    share = min(per_task, max(total // 256, 1 << 10))
    hot = stage(rows.groupBy("route").agg(F.count("*").alias("rows")).where(F.col("rows") > share).select("route"), "hot-routes")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.select([*SUFFIX, "n"]) for batch in batches if batch.num_rows]
        if parts:
            *keys, counts = (c.to_numpy() for c in pa.Table.from_batches(parts).columns)
            found = [([int(k[row]) for k in keys[:length]], size) for row, length, size in sorted_sizes(keys, counts, least)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.int64())], ["words", "n"])

    usual = rows.join(hot, "route", "left_anti").repartition(total // per_task + 1, "route").mapInArrow(sort, "words array<long>, n long")
    prefixes = F.explode(F.transform(F.sequence(F.lit(3), F.lit(LONGEST)), lambda k: F.slice(F.array(*SUFFIX), 1, k))).alias("words")
    added = (rows.join(hot, "route", "left_semi").select(prefixes, "n").where(~F.array_contains("words", 0))
             .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return usual.unionByName(added)


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with lang, l, r and score of their weakest cut; those that only occur inside a longer one are left out.

    The score of a cut compares a phrase's count with what the counts of the two sides would give by chance, in
    thousandths. ``words`` are the frequent words with the total ``all`` of their language.
    """
    counts = phrases.unionByName(words.select(F.array("h").alias("words"), "n"))
    shorter = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words")
    inside = phrases.where(F.size("words") > 2).select(shorter, "n").groupBy("words").agg(F.max("n").alias("_longer"))
    free = phrases.join(inside, "words", "left").where("_longer is null or _longer < n").select("words", F.col("n").alias("a"))
    cuts = free.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "words", "a", "k", F.expr("slice(words, 1, k)").alias("_left"), F.expr("slice(words, k + 1, size(words) - k)").alias("_right"))
    cuts = (cuts.join(counts.select(F.col("words").alias("_left"), F.col("n").alias("l")), "_left")
            .join(counts.select(F.col("words").alias("_right"), F.col("n").alias("r")), "_right")
            .join(words.select("lang", "all", F.col("h").alias("_h")), F.col("words")[0] == F.col("_h")))
    score = F.expr("(cast(a as decimal(16, 0)) * 1000bd * cast(all as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("words", "a", "lang", "all").agg(weakest).select("words", "lang", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score")


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, as (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has text and lang. Words are in lower case (A-Z only) and lie between spaces and tabs; a phrase of two to
    five words doesn't cross a sentence mark or line end and occurs ``least`` times. Null languages are "und", null
    texts empty. Repeated rows count each time, other columns are ignored, and an empty table gives an empty one.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("tongue"))
    every = stage(word_counts(docs), "words")
    totals = every.groupBy("lang").agg(F.sum("n").alias("all"))
    words = stage(every.where(F.col("n") >= least).join(F.broadcast(totals), "lang"), "frequent-words")
    pairs = stage(pair_counts(docs, Filter(words, "h")).where(F.col("n") >= least), "frequent-pairs")
    longer = long_phrases(stage(suffixes(docs, Filter(pairs, "w1", "w2")), "suffixes"), least)
    phrases = stage(pairs.select(F.array("w1", "w2").alias("words"), "n").unionByName(longer), "phrases")
    scored = stage(score_phrases(phrases, words), "scored-phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = scored.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= top).drop("_rank")
    spelled = (near.select("*", F.posexplode("words").alias("_i", "h")).join(words.select("h", "word"), "h")
               .groupBy("words", "lang", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("_i", "word"))).alias("_words"))
               .withColumn("phrase", F.array_join("_words.word", " ")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return spelled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
