"""Corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wagebasket.llm import (attention, divergence, hilbert, language_id, licences, main_content, near_duplicates,
                            phrase_index, pieces, sampling, warc)

DOCS = "doc_id long, text string, lang string, source string"


def sentence(rng: random.Random, n: int, words: str = "sun moon tide river stone wind cloud light grass bird") -> str:
    return " ".join(rng.choice(words.split()) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty and blank texts, near and exact copies, repeated rows, a null id and clashing extra columns."""
    rng = random.Random(1)
    base = sentence(rng, 120)
    rows = [(i, sentence(rng, 60 + i), "en", f"s{i % 3}") for i in range(12)]
    rows += [(20, base, "en", "s0"), (21, base, "en", "s0"), (22, base.replace(base.split()[60], "other", 1), "en", "s1"),
             (30, None, None, None), (31, "", "en", "s0"), (32, " \n\t ", "en", "s0"), (33, "two words", "en", "s0"),
             (34, "Two WORDS", "en", "s0"), (0, rows[0][1], "en", "s0"), (None, "no id here", "en", "s0")]
    return spark.createDataFrame(rows, DOCS).withColumns({"words": F.lit(1), "mark": F.lit("x"), "hilbert": F.lit(2)})


def shingles(text: str | None) -> frozenset:
    w = (text or "").lower().split()
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_copies_are_grouped_like_by_brute_force(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                x, y = shingles(a.text), shingles(b.text)
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a.doc_id] = group[b.doc_id] = min(group[a.doc_id], group[b.doc_id])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert group[22] == 20 and group[34] == 33
    assert [r.kept for r in found if r.doc_id is None] == [False]


def test_a_group_without_links_to_its_smallest_member_is_found(spark):
    rng = random.Random(5)
    base = sentence(rng, 200).split()
    edit = lambda k: " ".join(w if i // 8 != k else "x" + w for i, w in enumerate(base))
    # Every copy has its own changed stretch: all are close to the last text, few to each other.
    rows = [(k, edit(2 * k)) for k in range(12)] + [(99, " ".join(base))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=88).collect()
    assert {r.component_id for r in found} == {0}


def test_contaminated_words_match_brute_force(spark, docs):
    long = docs.where("doc_id = 5").first().text.split()
    items = [("b1", " ".join(long[10:25])), ("b2", "Two, words!"), ("b3", None), ("b4", ""), (None, " ".join(long[40:52])), ("b1", " ".join(long[10:25]))]
    found = phrase_index.contaminated_words(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == docs.count()
    assert (by_id[5].n_hit, by_id[5].item_ids) == (27, ["b1"])
    assert (by_id[33].n_hit, by_id[34].item_ids, by_id[30].n_words) == (2, ["b2"], 0)
    assert sum(r.n_hit > 0 for r in found) == 3


def test_contaminated_words_equal_a_search_window_by_window(spark):
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcde") + str(rng.randrange(3)) for _ in range(n)]
    items = [words(n) for n in (30, 25, 12, 10, 4, 1)]
    texts = [words(40) for _ in range(20)]
    for i, text in enumerate(texts):  # stretches of 8 to 12 words, at the start, inside and at the end
        item, n = rng.choice(items[:3]), rng.randrange(8, 13)
        at = (0, 15, 40 - n)[i % 3]
        text[at:at + n] = item[:n] if i % 2 else item[-n:]
    found = phrase_index.contaminated_words(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
                                            spark.createDataFrame([(str(i), " ".join(t)) for i, t in enumerate(items)], "item_id string, text string"))
    for r in found.collect():
        text, hit, ids = texts[r.doc_id], set(), set()
        for k, item in enumerate(items):
            size = min(10, len(item))
            windows = {tuple(item[j:j + size]) for j in range(len(item) - size + 1)}
            at = [j for j in range(len(text) - size + 1) if tuple(text[j:j + size]) in windows]
            hit |= {j + d for j in at for d in range(size)}
            ids |= {str(k)} if at else set()
        assert (r.n_hit, r.item_ids) == (len(hit), sorted(ids))


def test_words_near_each_other_are_found_in_any_order(spark):
    docs = spark.createDataFrame([(1, "alpha x beta y gamma"), (2, "gamma beta alpha"), (3, "alpha " + "x " * 30 + "beta gamma")], "doc_id long, text string")
    terms = phrase_index.item_terms(spark.createDataFrame([("i", "alpha beta gamma")], "item_id string, text string"))
    rarest = phrase_index.rarest_terms(terms, phrase_index.term_counts(docs, terms), 10)
    index = phrase_index.build_index(docs, terms, rarest)
    assert {r.doc_id for r in phrase_index.proximity_matches(index, terms, rarest, span=6).collect()} == {1, 2}


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    good = [(i, "The " + sentence(rng, 80).capitalize() + ".\nEnd of it.\nEnd of it.", "en", "s") for i in range(40)]
    rows = good + [(100, "a b c " * 30, "en", "s"), (101, "### $$$ %%% " + " ".join(f"&{i}|" for i in range(90)), "en", "s"), (102, None, None, None)]
    found = {r.row.doc_id: r for r in divergence.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i].kept and found[i].n_dup_lines == 1 for i in range(40))
    assert found[100].base_failed and found[100].n_repeat_words == 90
    assert not found[101].base_failed and not found[101].kept and found[101].n_symbols == 9 + 180
    assert (found[102].n_words, found[102].kept) == (0, False)


def test_shards_are_even_and_follow_the_curve(spark, docs):
    found = hilbert.shard_documents(docs, shards=5).collect()
    sizes = [sum(r.shard == s for r in found) for s in range(5)]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in enumerate(sizes))
    cells = spark.range(256).selectExpr("id % 16 as a", "id div 16 as b")
    path = sorted(hilbert.with_hilbert_index(cells, ["a", "b"]).collect(), key=lambda r: r.hilbert)
    assert [r.hilbert for r in path] == list(range(256))
    assert all(abs(x.a - y.a) + abs(x.b - y.b) == 1 for x, y in zip(path, path[1:]))


def test_texts_with_a_common_start_fall_into_cells_of_equal_size(spark):
    urls = [f"https://site.example/{i:03}" for i in range(64)]
    rows = [(u,) for u in urls] + [(urls[20],)] * 64 + [(None,)]
    found = hilbert.with_hilbert_index(spark.createDataFrame(rows, "url string").repartition(5), ["url"], bits=3).distinct().collect()
    cell = {r.url: r.hilbert for r in found}
    rank = {u: sum(v is not None and v < u for v, in rows) for u in urls}  # plain version: a cell starts after each eighth of the rows
    ends = {max(u for u in urls if rank[u] < k * 128 / 8) for k in range(1, 8)}
    assert cell == {None: 0, **{u: sum(e < u for e in ends) for u in urls}}


def test_written_shards_hold_their_documents_in_order(spark, docs, tmp_path):
    some = docs.where("doc_id >= 20")
    placed = hilbert.shard_documents(some, shards=3)
    hilbert.write_shards(some, placed, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted((r.doc_id, r.shard) for r in written.collect()) == sorted((r.doc_id, r.shard) for r in placed.collect())


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    words = {"aa": "bada gabo dabu", "zz": "miki nilu sepi"}
    rows = [(i, sentence(rng, 30, words[c]), c, "s") for i in range(60) for c in words] + [(900, None, "aa", "s"), (901, "12 34", "aa", "s")]
    found = language_id.predict_languages(spark.createDataFrame(rows, DOCS), F.col("doc_id") < 30).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found if r.doc_id < 900)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id >= 900] == [("und", 0.0)] * 2


@pytest.mark.parametrize("module", ["language", "attention"])
def test_gradients_match_differences(module):
    rng = np.random.default_rng(4)
    if module == "language":
        net = language_id._new_network(["a", "b"], 4, rng)
        x, y = rng.integers(1, 50, (7, 5)).astype(np.uint8), np.array([0, 1, 0, 1, 1])
        weights, found = net.weights, language_id._gradients(net, x, y)
        loss = lambda: -np.log(language_id._softmax(language_id.position_scores(net, x))[:, y, np.arange(5)]).mean()
    else:
        w = attention.new_weights(np.arange(100))
        x = attention.windows_of(rng.integers(1, 100, 90).astype(np.int32), np.array([0, 20, 20, 90]))[0]
        weights, g = [w[k] for k in attention._ORDER], attention.gradients(w, x)
        found = [g[k] for k in attention._ORDER]
        loss = lambda: -attention.log_probabilities(w, x).sum(dtype=np.float64) / (x[:, attention.CONTEXT + 1:] >= 0).sum()
    for weight, grad in zip(weights, found):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        weight[at] += 0.02
        up = loss()
        weight[at] -= 0.04
        down = loss()
        weight[at] += 0.02
        assert abs((up - down) / 0.04 - grad[at]) < 0.03 * abs(grad[at]) + 1e-4


def test_archives_round_trip_and_reject_damage():
    sink = io.BytesIO()
    writer = warc.ArchiveWriter(sink, sample_bytes=20_000)
    payloads = [f"<p>{i} {'text ' * (i % 50)}</p>".encode() for i in range(400)] + [b""]
    for i, p in enumerate(payloads):
        writer.add(warc.format_record(f"urn:{i}", "http://a/\r\nb", p, None, "2020-01-01T00:00:00Z"))
    writer.close()
    data = sink.getvalue()
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    assert [r["payload"] for r in warc.read_records(io.BytesIO(data))] == payloads
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(data[:-9])))
    with pytest.raises(warc.ArchiveError):
        warc.parse_record(warc.format_record("u", "v", b"abc", None, "d").replace(b"abc", b"abcd"))


def test_pages_with_equal_payloads_are_revisits(spark):
    pages = [(3, "u", "same"), (1, "u", "same"), (2, None, None), (4, "u", ""), (5, "u", "own"), (None, "u", "same")]
    found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    kinds = {r.record_id: (r.type, r.refers_to, r.payload_bytes) for r in found}
    assert kinds == {"urn:page:1": ("response", None, 4), "urn:page:3": ("revisit", "urn:page:1", 4), "urn:page:2": ("response", None, 0),
                     "urn:page:4": ("revisit", "urn:page:2", 0), "urn:page:5": ("response", None, 3), "urn:page:": ("revisit", "urn:page:1", 4)}


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>if (a<b) x('</p>')</script></head><body><nav><a href='/'>Home of many words and links</a></nav>"
            "<div class=ad>Buy this now please and more words</div><article><h1>Head &amp; shoulders</h1><p>One\n <b>bo</b>ld word"
            "<div class='comments'>first!</div><p>Last {}.</article><footer>&copy; us and all our words</footer>")
    rows = [(i, "u", page.format(i)) for i in range(20)] + [(50, None, None), (51, "u", ""), (52, "u", "<p>just text")]
    found = {r.page_id: r.text for r in main_content.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Head & shoulders One bold word Last {i}." for i in range(20))
    assert (found[50], found[51], found[52]) == ("", "", "just text")


@pytest.mark.parametrize("page", [
    "<body><form><nav>Home</nav><div>{}</div></form></body>",
    "<body><div class='page with-sidebar'><div class='sidebar'>Links</div><article><p>{}</p></article></div></body>",
    "<body><p class='notice'>Old<div>{}</div></body>",
    "<body><ul><li class='share'>Send<li>{}</ul></body>"])
def test_main_text_inside_wrappers_and_after_unclosed_elements(page):
    words = " ".join(f"word{i}" for i in range(80))
    assert main_content.main_text(page.format(words), main_content.train([])) == words


@pytest.mark.parametrize("page", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize("part", [
    "<p>{0}</p><ul><li>one<li>two words<li>and <a href=x>a link</a></ul>",
    "<p>{0}</p><table><tr><th>Year<th>Sum</tr><tr><td>1<td>2</tr><tr><td>3<td>4</tr></table><p>Last words.</p>",
    "<p><a href=x>First words</a> {0}</p><div class=ad>Buy now</div><p>Short.</p>",
    "<dl><dt>a<dd>b</dl><p><a name=top>{0}</p><ol><li>x</ol>"])
def test_main_text_keeps_lists_and_tables(page, part):
    menu = "".join(f"<li><a href=x>Entry {i}</a></li>" for i in range(9))
    around = f"<body><nav><ul>{menu}</ul></nav><div><ul>{menu}</ul></div>{page}<footer><ul>{menu}</ul></footer></body>"
    words = " ".join(f"word{i}" for i in range(80))
    weights = main_content.train([around.format(f"<article><p>{words}</p></article>")] * 3)
    part = part.format(words)
    wanted = " ".join(re.sub("<[^>]*>", " ", part.replace("Buy now", "")).split())
    assert main_content.main_text(around.format(part), weights) == wanted


def test_best_run_equals_a_search_of_all_runs():
    rng = random.Random(4)
    for n in range(60):
        scores = [rng.randint(-5, 5) for _ in range(n % 12)]
        a, b = main_content.best_run(scores)
        assert sum(scores[a:b]) == max(sum(scores[i:j]) for i in range(len(scores) + 1) for j in range(i, len(scores) + 1))


def test_samples_hold_the_lowest_hashes_of_each_group(spark):
    rows = [(i % 3, f"text {i // 2}") for i in range(60)] + [(0, "text 0")] * 5
    found = sampling.lowest_hashes(spark.createDataFrame(rows, "k int, t string").repartition(7), ["t"], 4, ["k"]).collect()
    hashes = {r.t: r.h for r in spark.createDataFrame([(t,) for _, t in set(rows)], "t string").selectExpr("t", "xxhash64(t) h").collect()}
    for k in range(3):
        lowest = sorted({t for g, t in rows if g == k}, key=hashes.get)[:4]
        assert sorted(r.t for r in found if r.k == k) == sorted(t for g, t in rows if g == k and t in lowest)


@pytest.mark.parametrize("frequent", [2, 1000])
def test_pieces_equal_the_models_own_and_give_the_text_back(spark, frequent):
    table, model = pieces.PieceTable.read(pieces.model_path()), SentencePieceProcessor(model_file=pieces.model_path())
    rng = random.Random(7)
    made = ["".join(rng.choices([*"etaoin shrdlu\n", "The ", "ing ", "é", "漢字", "🙂", "  ", "12"], k=rng.randrange(120))) for _ in range(200)]
    texts = ["The tide", "Hello  world\n\nagain ", "żółć ▁ 漢字 \t tab", "", None, "x" * 700 + " end", "a" * 40, *made, made[0]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in pieces.encode_documents(docs, table, frequent).collect()}
    assert len(found) == len(texts) and all(r.exact for r in found.values())
    assert table.texts[found[0].ids[0]] == " The"
    for i, text in enumerate(texts):
        if "▁" not in (text or ""):  # the model takes this sign for a space
            assert found[i].ids == (model.encode(text) if text else []), text


def test_texts_are_not_moved_to_find_their_pieces(spark):
    docs = spark.createDataFrame([(1, "made-up words: qwxzv jkqpt " * 3), (2, "zażółć " * 2000)], "doc_id long, text string")
    found = pieces.encode_documents(docs, pieces.PieceTable.read(pieces.model_path()), frequent=1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    model = SentencePieceProcessor(model_file=pieces.model_path())
    assert {r.doc_id: r.ids for r in found.collect()} == {r.doc_id: model.encode(r.text) for r in docs.collect()}


def test_attention_scores_sum_up_windows_and_counts(spark, docs):
    with open(pieces.model_path(), "rb") as f:
        found = attention.score_texts(docs, F.col("doc_id") != 5, f.read(), frequent=3).collect()
    rows = docs.collect()
    tokens = {(r.doc_id, r.text): (r.text or "").lower().split() + [None] for r in rows}
    train = [w for r in rows if r.doc_id is not None and r.doc_id != 5 for w in tokens[r.doc_id, r.text]]
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and all(r.train_tokens == len(train) and r.score < 0 for r in found)
    own = tokens[5, by_id and next(r.text for r in rows if r.doc_id == 5)]
    expected = sum(np.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in own)
    assert by_id[5].base_score == pytest.approx(expected) and by_id[5].n_known == sum(w in train for w in own)


def test_attention_trains_on_stored_pieces(spark):
    """Texts are cut into pieces once; training needs neither the texts nor the piece model again."""
    docs = spark.createDataFrame([(1, "Red green  blue"), (2, None), (3, ""), (4, "żółć " * 50)], "doc_id long, text string")
    with open(pieces.model_path(), "rb") as f:
        stored = attention.with_pieces(docs.coalesce(1), f.read())
    column = pa.array([r.pieces for r in stored.orderBy("doc_id").collect()])
    model = SentencePieceProcessor(model_file=pieces.model_path())
    expected = [[i for w in (r.text or "").lower().split() for i in model.encode(w)] for r in docs.orderBy("doc_id").collect()]
    for part in (slice(0, 4), slice(2, 4)):
        ids, first = attention.pieces_of(column[part])
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected[part]
    classes = attention.Classes.from_counts(np.bincount(sum(expected, []), minlength=model.get_piece_size()), 64)
    w = attention.train(stored.select("pieces"), classes)
    x = attention.windows_of(classes.of_piece[expected[3]], np.array([0, len(expected[3])]))[0]
    assert attention.log_probabilities(w, x).sum() > 2 * attention.log_probabilities(attention.new_weights(classes.counts), x).sum() / 3


def test_attention_learns_from_all_parts_of_a_text(spark):
    """One long text of chapters, each repeating a phrase of its own: every phrase must be expected afterwards."""
    phrases = ["sun moon tide river", "stone wind cloud light", "grass bird tree leaf", "bread milk salt corn",
               "north south east west", "red green blue white", "iron gold lead tin", "king queen court law"]
    rows = [(0, " ".join(" ".join([p] * 2500) for p in phrases))] + [(i + 1, " ".join([p] * 20)) for i, p in enumerate(phrases)]
    with open(pieces.model_path(), "rb") as f:
        found = attention.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 0, f.read()).collect()
    assert max(-r.score / r.n_tokens for r in found) < 2.5


def test_licences_come_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING", "x\nLicensed under the Apache License, Version 2.0."),
            ("a/y.py", None), ("z.py", "no notice"), ("a/own.py", "# This work is licensed under the GNU General Public License, version 3."), (None, "MIT License")]
    found = {r.path: (r.licence, r.origin) for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "own"), "a/b/c/x.py": ("Apache-2.0", "a/b"), "a/b/COPYING": ("Apache-2.0", "own"),
                     "a/y.py": ("MIT", "a"), "z.py": (None, None), "a/own.py": ("GPL-3.0", "own"), None: (None, None)}


def test_licence_texts_headers_and_notices_in_longer_lines(spark):
    folder = os.path.join(os.path.dirname(__file__), "licence_files")
    read = lambda name: open(os.path.join(folder, name)).read()
    gpl = dict(licences.full_texts())["GPL-3.0"]
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    rows = [("m/LICENSE", read("MIT.txt"), "MIT"), ("m/x.py", "code", "MIT"), ("b/LICENSE", read("BSD-3-Clause.txt"), "BSD-3-Clause"),
            ("g/COPYING", " ".join(gpl.split()), "GPL-3.0"), ("h.py", header + "\nimport os", "GPL-3.0"), ("s.py", "// SPDX-License-Identifier: MIT\nint x;", "MIT"),
            ("c.py", "Copyright 2020 Foo Inc. Released under the MIT License. All of it.", "MIT"),
            ("p.txt", "The terms of the contract and the use of the work are subject to the law of the land. " * 50, None)]
    found = licences.scan_licences(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {path: licence for path, _, licence in rows}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    table = pieces.PieceTable.read(pieces.model_path())
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (near_duplicates.near_duplicate_groups(none), divergence.quality_verdicts(none), hilbert.shard_documents(none, 4),
                   language_id.predict_languages(none, F.lit(True)), pieces.encode_documents(none, table), warc.archive_pages(pages),
                   main_content.extract_main_text(pages), licences.scan_licences(spark.createDataFrame([], "path string, text string")),
                   phrase_index.contaminated_words(none, spark.createDataFrame([], "item_id string, text string")),
                   attention.score_texts(none, F.lit(True), open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read())):
        assert result.count() == 0
