"""A positional inverted index of a corpus, searched for the phrases of benchmark items.

Postings (term, document, positions) are written by every task for its own documents and never gathered. A
search starts from the rarest word of each phrase, shifts its positions by the word's place in the item, and
keeps the documents in which the other words' shifted positions agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.staging import stage
from wagebasket.llm.words import NON_ALPHANUMERIC, Words, mix, slices, words_of

_FILTER_BITS = 20  # three times 2^20 flags tell which terms matter, however many there are; false alarms only cost rows


def _flags(terms: DataFrame, column: str = "term") -> np.ndarray:
    """Flags of a Bloom filter: for each of three runs of bits in a term, the values that ``terms`` have."""
    flags = np.zeros((3, 1 << _FILTER_BITS), dtype=bool)
    for k in range(3):
        part = F.shiftright(column, k * _FILTER_BITS).bitwiseAND(F.lit((1 << _FILTER_BITS) - 1)).cast("int")
        flags[k, [r.f for r in terms.where(F.col(column).isNotNull()).select(part.alias("f")).distinct().collect()]] = True
    return flags


def _flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    part = lambda k: ((hashes >> np.uint64(k * _FILTER_BITS)) & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)
    return flags[0][part(0)] & flags[1][part(1)] & flags[2][part(2)]


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with the next one, and whether its text has a next one."""
    pairs = words.hashes.copy()
    pairs[:-1] = mix(pairs[:-1] * np.uint64(3) + pairs[1:])
    last = np.zeros(len(pairs), dtype=bool)
    last[words.first[1:][words.counts > 0] - 1] = True
    return pairs, ~last


def _stretches(linked: np.ndarray, phrase: int) -> np.ndarray:
    """Which words lie in ``phrase`` consecutive words that are each ``linked`` to the next."""
    upto = np.concatenate(([0], np.cumsum(linked)))
    first = np.flatnonzero(upto[phrase - 1:] - upto[:max(len(upto) - phrase + 1, 0)] == phrase - 1)
    first = first[first + phrase <= len(linked)]
    change = np.zeros(len(linked) + 1, dtype=np.int64)
    change[first] += 1
    change[first + phrase] -= 1
    return np.cumsum(change[:-1]) > 0


def item_terms(items: DataFrame) -> DataFrame:
    """Every word of every item: item (a key of id and text), item_id (string), n (words), place, term.

    ``pair`` is a hash of the word with the next one, null for the last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), NON_ALPHANUMERIC)
            row = np.repeat(np.arange(batch.num_rows), words.counts)
            pairs, linked = _pairs(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(row)), batch.column("item_id").take(pa.array(row)),
                 pa.array(words.counts[row].astype(np.int32)),
                 pa.array((np.arange(len(row)) - words.first[:-1][row]).astype(np.int32)),
                 pa.array(words.hashes.view(np.int64)), pa.array(pairs.view(np.int64), mask=~linked)],
                ["item", "item_id", "n", "place", "term", "pair"])

    keyed = items.select(F.xxhash64(F.col("item_id").cast("string"), "text").alias("item"),
                         F.col("item_id").cast("string").alias("item_id"), "text").dropDuplicates(["item"])
    return keyed.mapInArrow(run, "item long, item_id string, n int, place int, term long, pair long")


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` occurs in all documents, as (term, freq); absent terms have no row."""
    flags = _flags(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes = words_of(batch.column("text"), NON_ALPHANUMERIC).hashes
            term, count = np.unique(hashes[_flagged(flags, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(count)], ["term", "freq"])

    return docs.select("text").mapInArrow(run, "term long, freq long").groupBy("term").agg(F.sum("freq").alias("freq"))


def rarest_terms(terms: DataFrame, counts: DataFrame, phrase: int) -> DataFrame:
    """The rarest word of every run of ``phrase`` words of the items, as (item, place, term).

    An item with fewer words is one run. Runs with a word that no document has are left out.
    """
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, phrase - 1)
    known = terms.join(counts, "term", "left").withColumn("freq", F.coalesce("freq", F.lit(0)))
    best = known.withColumn("best", F.min(F.struct("freq", "place", "term")).over(ahead))
    whole = F.col("place") + F.least("n", F.lit(phrase)) <= F.col("n")
    return best.where(whole & (F.col("best.freq") > 0)).select("item", "best.place", "best.term").distinct()


def build_index(docs: DataFrame, terms: DataFrame, rarest: DataFrame, phrase: int | None = None) -> DataFrame:
    """Postings of ``terms`` in the documents that have any of ``rarest``: doc_id, mark, term, positions.

    With ``phrase``, the index serves exact matches of that many words only: it leaves out positions that are
    not in so many consecutive words whose neighbours are also neighbours in an item. Words of items shorter
    than a phrase all stay. Searches by proximity need the index without it.

    ``mark`` tells texts with the same doc_id apart. Each document also has a row without a term that
    holds its number of words in ``n_words``.
    """
    wanted, start = _flags(terms), _flags(rarest)
    if phrase:
        neighbours, short = _flags(terms, "pair"), _flags(terms.where(F.col("n") < phrase))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "mark", "term", "positions", "n_words"]
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"), NON_ALPHANUMERIC)
            n, ids = batch.num_rows, batch.select(["doc_id", "mark"])
            none = pa.ListArray.from_arrays(pa.array(np.zeros(n + 1, np.int32)), pa.array([], pa.int32()))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.nulls(n, pa.int64()), none, pa.array(words.counts.astype(np.int64))], names)
            row = np.repeat(np.arange(n), words.counts)
            keep = _flagged(wanted, words.hashes)
            if phrase:
                pairs, linked = _pairs(words)
                keep &= _stretches(linked & _flagged(neighbours, pairs), phrase) | _flagged(short, words.hashes)
            has = np.zeros(n, dtype=bool)
            has[row[keep & _flagged(start, words.hashes)]] = True
            at = np.flatnonzero(keep & has[row])
            at = at[np.lexsort((at, words.hashes[at], row[at]))]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (words.hashes[at][1:] != words.hashes[at][:-1]) | (row[at][1:] != row[at][:-1])
            head = at[new]
            lists = pa.ListArray.from_arrays(pa.array(np.append(np.flatnonzero(new), len(at)).astype(np.int32)),
                                             pa.array((at - words.first[:-1][row[at]]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(row[head])) for c in ids.columns), pa.array(words.hashes[head].view(np.int64)), lists,
                 pa.nulls(len(head), pa.int64())], names)

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
    return keyed.mapInArrow(run, "doc_id long, mark long, term long, positions array<int>, n_words long")


def _starts(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """Where an item would begin in a document for one of its rarest words to fall on a posting."""
    found = index.join(rarest, "term").select("doc_id", "mark", "item", "place", F.explode("positions").alias("at"))
    return found.select("doc_id", "mark", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()


def phrase_matches(index: DataFrame, terms: DataFrame, rarest: DataFrame, phrase: int) -> DataFrame:
    """Exact matches: doc_id, mark, item_id, and the first and last word of each matching stretch.

    A stretch is at least ``phrase`` consecutive words of an item, or a whole shorter item.
    """
    postings = index.where("term is not null")
    starts = stage(_starts(postings, rarest), "phrase-starts")
    wanted = starts.join(terms, "item").withColumn("at", F.col("shift") + F.col("place")).where("at >= 0")
    hits = (wanted.join(postings.select("doc_id", "mark", "term", "positions"), ["mark", "term"])
            .where(wanted["doc_id"].eqNullSafe(postings["doc_id"]) & F.expr("array_contains(positions, at)"))
            .select(wanted["doc_id"], "mark", "item", "item_id", "n", "shift", "place").distinct())  # repeated documents have the same hits
    in_order = Window.partitionBy("doc_id", "mark", "item", "shift").orderBy("place")
    runs = (hits.withColumn("run", F.col("place") - F.row_number().over(in_order))
            .groupBy("doc_id", "mark", "item", "item_id", "n", "shift", "run")
            .agg(F.min("place").alias("a"), F.max("place").alias("b")))
    return runs.where(F.col("b") - F.col("a") + 1 >= F.least("n", F.lit(phrase))).select(
        "doc_id", "mark", "item_id", (F.col("shift") + F.col("a")).alias("first"), (F.col("shift") + F.col("b")).alias("last"))


def proximity_matches(index: DataFrame, terms: DataFrame, rarest: DataFrame, span: int, share: float = 1.0) -> DataFrame:
    """Items of whose distinct words at least ``share`` lie within ``span`` words of one of their rarest words.

    The order of the words does not count. Returns doc_id, mark, item_id and ``at``, the rare word's position.
    """
    postings = index.where("term is not null").select("doc_id", "mark", "term", "positions").distinct()
    anchors = (postings.join(rarest, "term").select("doc_id", "mark", "item", F.explode("positions").alias("at")).distinct())
    words = terms.select("item", "item_id", "term").distinct()
    size = words.groupBy("item").agg(F.count("*").alias("size"))
    near = (anchors.join(words, "item").alias("x").join(postings.alias("y"), F.expr(
        "x.mark = y.mark and x.term = y.term and x.doc_id <=> y.doc_id"
        f" and exists(y.positions, p -> abs(p - x.at) <= {span})")).select("x.*"))
    found = near.groupBy("doc_id", "mark", "item", "item_id", "at").agg(F.count("*").alias("words")).join(size, "item")
    return found.where(F.col("words") >= share * F.col("size")).select("doc_id", "mark", "item_id", "at")


def contaminated_words(docs: DataFrame, items: DataFrame, phrase: int = 10) -> DataFrame:
    """Words of each document that lie in ``phrase`` consecutive words of an item, or in a whole shorter one.

    ``docs`` has doc_id (long) and text, ``items`` has item_id and text. Returns a row for each document row:
    doc_id, n_words, n_hit and item_ids (sorted strings). A-Z count as a-z, and words are runs of digits,
    letters and characters beyond ASCII.

    Null and blank texts have no words and match nothing. Repeated document rows are reported alike, and
    texts that share a doc_id, or have none, apart. An item without an id marks words but is not listed.
    Either table may be empty.
    """
    terms = stage(item_terms(items.select("item_id", "text")), "item-terms")
    rarest = stage(rarest_terms(terms, term_counts(docs, terms), phrase), "rarest-terms")
    index = stage(build_index(docs, terms, rarest, phrase), "postings")
    found = phrase_matches(index, terms, rarest, phrase)
    hit = found.groupBy("doc_id", "mark").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    lengths = index.where("term is null").select("doc_id", "mark", "n_words").alias("l")
    return lengths.join(hit.alias("h"), F.expr("l.mark = h.mark and l.doc_id <=> h.doc_id"), "left").select(
        "l.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
