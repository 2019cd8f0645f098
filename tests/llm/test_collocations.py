"""Phrase mining against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wagebasket.llm import collocations


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        found = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["sun", "Moon", "tide", "écume", "ÉCUME", "a", "A", "x-1", "stone wall", "the"]
    made = []
    for i in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(60))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", " ; "]) for w in words)
        made.append((text + "once upon a time there was" * (i % 3 == 0), rng.choice(["en", "en", "fr", None, "und"])))
    return [*made, (None, "en"), ("", "fr"), ("...", None), *[made[0]] * 40, ("sun moon tide " * 2000, "en"), ("once only", "de")]


@pytest.mark.parametrize("least, top", [(5, 50), (40, 2000)])
def test_phrases_equal_plain_counting(spark, rows, least, top):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, words string").repartition(4)
    assert sorted(map(tuple, collocations.mine_phrases(docs, least, top).collect())) == plain(rows, least, top)


def test_common_beginnings_are_added_up_to_the_same_counts(spark):
    rng = random.Random(6)
    keys = [(1, 2, 3, rng.randrange(1, 9), rng.randrange(9)) for _ in range(3000)] + [(rng.randrange(1, 40), 2, 3, 0, 0) for _ in range(3000)]
    table = spark.createDataFrame([(*k, 1) for k in keys], ", ".join(f"{w} long" for w in collocations.SUFFIX) + ", n long")
    want = Counter(k[:d] for k in keys for d in (3, 4, 5) if 0 not in k[:d])
    for per_task in (100, 1 << 18):
        found = {tuple(r.words): r.n for r in collocations.long_phrases(table, 60, per_task).collect()}
        assert found == {k: n for k, n in want.items() if n >= 60}


def test_scores_beyond_64_bits_are_exact(spark):
    big = 9 * 10**14
    phrases = spark.createDataFrame([([1, 2], big)], "words array<long>, n long")
    words = spark.createDataFrame([(1, big + 7, "en", 10**15), (2, big + 9, "en", 10**15)], "h long, n long, lang string, all long")
    row = collocations.score_phrases(phrases, words).collect()[0]
    assert row.score == 1000 * big * 10**15 // ((big + 7) * (big + 9))


def test_empty_table(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
