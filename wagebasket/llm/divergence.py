"""Quality rules: documents whose characters and common words are spread unlike their language's.

Everything is built from Spark's own expressions. One pass finds each language's common words, one counts
them and the character classes in each document; the sums over a language are its reference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.staging import stage

#: Character classes by pattern. White space and all other characters make up two more.
CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "digit": r"\p{Nd}", "symbol": r"[#*$%&|<>]"}
_SPACE = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def _times(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def with_repeated_words(df: DataFrame, words: str, window: int = 3) -> DataFrame:
    """Add n_repeat_words: the words of ``words`` that lie in a window found twice or more in the row.

    Windows are compared by 64-bit hash. Only rows with a repeated window sort theirs.
    """
    each = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                       lambda i: F.xxhash64(*(F.col(words)[i + k] for k in range(window))))
    df = df.withColumn("_runs", F.when(F.size(words) >= window, each).otherwise(F.array().cast("array<bigint>")))
    again = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.array_sort(F.transform("_runs", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(again, placed))
    same = F.filter("_placed", lambda e, j: (e.x == F.get("_placed", j - 1).x) | (e.x == F.get("_placed", j + 1).x))
    df = df.withColumn("_at", F.array_sort(F.transform(same, lambda e: e.i)))
    gap = F.transform("_at", lambda i, j: F.least(F.coalesce(F.get("_at", j + 1) - i, F.lit(window)), F.lit(window)))
    total = F.aggregate(gap, F.lit(0).cast("long"), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_runs", "_placed", "_at")


def common_words(docs: DataFrame, top: int) -> DataFrame:
    """The ``top`` most frequent words of each language, by a sketch of fixed size for each, as (lang, common)."""
    words = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(_words(F.col("text"))).alias("word"))
    found = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {top}, 10000)").alias("best"))
    return found.select("lang", F.array_sort(F.transform("best", lambda b: b.item)).alias("common"))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms given as arrays of shares that add up to one."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    each = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(each, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; nothing to share gives zeros."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def quality_verdicts(docs: DataFrame, keep: Sequence[str] = ("doc_id",), top: int = 24, min_chars: int = 200,
                     min_words: int = 50, max_char_distance: float = 0.25, max_word_distance: float = 0.5) -> DataFrame:
    """Base counts, distances from the language's reference, and the verdict, for every document.

    ``docs`` has text and lang; the ``keep`` columns come back in the struct ``row``, so their names cannot
    clash. A document fails the base rules with under 50 words or over half of them in repeated three-word
    windows. It then is kept unless its characters (from ``min_chars`` on) or common words (from
    ``min_words`` on) lie further from the reference than allowed; shorter texts say too little to judge.

    Null texts count as empty, and documents without a language form a group of their own. Repeated rows
    are judged alike. An empty table gives an empty one.
    """
    docs = docs.select(F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("lang", F.lit("")).alias("lang"))
    common = stage(common_words(docs, top), "common-words")
    df = docs.join(common, "lang", "left").withColumn("words", _words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumn("lines", lines)
    df = df.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_chars": F.length("text").cast("long"),
        **{k: _times(F.col("text"), v).cast("long") for k, v in CLASSES.items()},
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "word_counts": F.transform(F.coalesce("common", F.array().cast("array<string>")),
                                   lambda w: (F.size("words") - F.size(F.array_remove("words", w))).cast("long"))})
    df = with_repeated_words(df, "words").drop("words", "lines", "text", "common")
    df = stage(df, "quality-counts")

    space = F.col("n_chars") - F.col("word_chars")
    counts = F.array(*CLASSES, space, F.col("n_chars") - space - sum(F.col(c) for c in CLASSES))
    other = F.col("n_words") - F.aggregate("word_counts", F.lit(0).cast("long"), lambda a, b: a + b)
    df = df.withColumns({"char_hist": counts, "word_hist": F.concat("word_counts", F.array(other))})
    total = lambda c, n: F.array(*(F.coalesce(F.sum(F.get(c, F.lit(i))), F.lit(0)) for i in range(n)))
    reference = df.groupBy("lang").agg(total("char_hist", len(CLASSES) + 2).alias("char_ref"),
                                       total("word_hist", top + 1).alias("word_ref"))
    df = df.join(reference, "lang")
    df = df.withColumns({
        "char_distance": distance(_shares(F.col("char_hist")), _shares(F.col("char_ref"))),
        "word_distance": distance(_shares(F.col("word_hist")),
                                  _shares(F.slice("word_ref", F.lit(1), F.size("word_hist"))))})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd = (((F.col("n_chars") >= min_chars) & (F.col("char_distance") > max_char_distance))
           | ((F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance)))
    return df.select("row", "lang", "n_words", "word_chars", F.col("symbol").alias("n_symbols"), "n_dup_lines",
                     "n_repeat_words", failed.alias("base_failed"), (~failed & ~odd).alias("kept"),
                     "char_distance", "word_distance")
