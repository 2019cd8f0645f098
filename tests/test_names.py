"""Repaired country names against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from wagebasket import jobs
from wagebasket.plans import names
from wagebasket.sources.tables import Sources


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(texts: Counter, countries: list[str], most: int) -> dict:
    exact, known = {c.lower() for c in countries}, {}
    for c in sorted(countries):
        known.setdefault(c.strip(" ").lower(), c)
    out = {}
    for text, n in texts.items():
        if text.lower() not in exact:
            near = sorted((edits(text.strip(" ").lower(), k), k) for k in known)
            good = near and near[0][0] <= most and (len(near) == 1 or near[1][0] > near[0][0])
            out[text] = (n, known[near[0][1]] if good else None, near[0][0] if good else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, data_folder, folder):
    src = Sources(spark, data_folder(folder))
    texts = Counter(r.country for t in (src.economies, src.household_spending) for r in t.select("country").collect() if r.country is not None)
    found = {r.country: (r.n_rows, r.suggestion, r.distance) for r in jobs.country_name_repair(spark, data_folder(folder)).collect()}
    assert found == plain(texts, [r.country for r in src.countries.collect()], 2)
    assert sum(s is not None for _, s, _ in found.values()) > 3


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_made_up_names(spark, most):
    rng = random.Random(most)
    countries = ["Ábel", "ábel ", "Oa", "O", "Norland", "Norlund", "Republic of Estwich", "", "x y"]
    texts = Counter({"": 1, " ": 2, "Norlond": 1, "norland": 4, " Norland": 3, "Noralnd": 1})
    for _ in range(300):
        name = list(rng.choice(countries))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randrange(2)] = rng.choice(["", "a", "É", "🙂", " "])
        texts["".join(name)] += 1
    rows = lambda values: spark.createDataFrame([(v,) for v in values], "country string")
    found = names.country_name_repair(rows([None, *texts.elements()]), rows([None]), rows(countries), most).collect()
    assert {r.country: (r.n_rows, r.suggestion, r.distance) for r in found} == plain(texts, countries, most)
