"""Main text of web pages: the run of words and tags with the highest total score.

Words score positive and tags by weights that a structured perceptron learns from pages whose main part is
marked. One linear scan finds the best contiguous run of a page.

A tag weighs differently inside a page's article element, outside it, and on pages without one, so that a menu's
list items say nothing about lists in an article. The last kind of weight comes from the same pages, read as if
their article were not marked.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.sampling import lowest_hashes
from wagebasket.llm.words import slices

# Elements whose content is never text of the page.
_HIDDEN = r"script|style|template|noscript|svg|textarea|title|iframe|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]*)", re.I)
_MAIN = re.compile(r"\brole\s*=\s*[\"']?main\b|\bitemprop\s*=\s*[\"']?articleBody\b", re.I)
# Elements that stand inside a line of text and do not separate words.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, that mark parts that do not belong to an article.
ASIDE_TAGS = set("nav footer aside form header button select dialog menu".split())
ASIDE_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "footer header menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
                  "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

# Elements whose start ends an open paragraph.
ENDS_P = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hgroup hr li main menu nav ol p pre section table ul".split())

# Elements that give a text its form and say little about where it ends.
FORM_TAGS = INLINE | set("blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead tr ul".split())

Token = tuple[str, str, str]  # kind (text, open, close), text or tag, feature
_WORDS, _LINKED, _BESIDE = "words", "linked words", "beside"


def _feature(tag: str, attributes: str) -> tuple[str, bool]:
    """A tag's name for scoring, and whether it marks a part beside the article."""
    names = {w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", m.lower())} & ASIDE_NAMES if attributes else ()
    beside = tag in ASIDE_TAGS or bool(names) and tag not in ("html", "body", "article", "main")
    return ("beside" if names and beside else tag), beside


def _beside(found: list[Token], asides: list[tuple[int, int]], article: tuple[int, int] | None, forms: set[int]) -> list[bool]:
    """Whether each token lies in a part beside the article.

    An element around the page's ``article`` is no such part, nor is a form around most of the text of a page without one.
    """
    upto = _text_before(found)
    change = [0] * (len(found) + 1)
    for a, b in asides:
        if a < article[0] and article[1] <= b if article else a in forms and 2 * (upto[b] - upto[a]) > upto[-1]:
            continue
        change[a] += 1
        change[b] -= 1
    return [n > 0 for n in accumulate(change[:-1])]


def _text_before(found: list[Token]) -> list[int]:
    return [0, *accumulate(len(t.strip()) if kind == "text" else 0 for kind, t, _ in found)]


def _in_context(found: list[Token], beside: list[bool], article: tuple[int, int] | None) -> list[Token]:
    """The tokens with features that tell where they stand.

    Parts beside the article neither count nor cost anything, so an advert between two paragraphs does not part them.
    """
    placed = []
    for i, (kind, text, name) in enumerate(found):
        inside = bool(article) and article[0] <= i < article[1]
        if beside[i]:
            name = _BESIDE
        elif kind == "text":
            name = _WORDS if article else name
        elif article:
            name = f"{'inside' if inside else 'outside'} {name}"
        placed.append((kind, text, name))
    return placed


def tokens_of(page: str, marks: bool = True) -> tuple[list[Token], list[bool], tuple[int, int] | None]:
    """Texts and tags of a page, whether each lies beside the article, and the marked main part if there is one.

    Without ``marks``, the features are those of a page that has no article element.
    """
    found: list[Token] = []
    marked, main_tag, main_depth = [], "", 0
    at, lists, linked = 0, 0, False
    open_tags: dict[str, list[tuple[str, int, int]]] = defaultdict(list)  # feature, place, lists around it
    aside_at, article_at, forms = set(), set(), set()
    asides: list[tuple[int, int]] = []
    articles: list[tuple[int, int]] = []

    def text(upto: int) -> None:
        if upto > at:
            found.append(("text", html.unescape(page[at:upto]), _LINKED if linked else _WORDS))

    def end(tag: str, upto: int) -> str:
        name, start, _ = open_tags[tag].pop()
        if start in aside_at:
            asides.append((start, upto))
        if start in article_at:
            articles.append((start, upto))
        return name

    for m in _TOKEN.finditer(page):
        text(m.start())
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        linked = not m[2] and "href" in m[4].lower() if tag == "a" else linked and tag not in ENDS_P  # a link may lack its end tag
        # So may paragraphs and list items.
        if tag in ENDS_P and not (m[2] and tag == "p") or m[2] and tag in ("body", "td", "th"):
            while open_tags["p"]:
                end("p", len(found))
        if tag == "li" and not m[2] or m[2] and tag in ("ul", "ol"):
            while open_tags["li"] and open_tags["li"][-1][2] >= lists:
                end("li", len(found))
        if tag in ("ul", "ol"):
            lists = max(0, lists - 1) if m[2] else lists + 1
        if m[2]:
            name = end(tag, len(found) + 1) if open_tags[tag] else tag
            if main_tag == tag:
                main_depth -= 1
                if not main_depth:
                    marked[-1][1], main_tag = len(found), ""
            found.append(("close", tag, f"/{name}"))
            continue
        name, aside = _feature(tag, m[4])
        main = tag in ("article", "main") or bool(_MAIN.search(m[4]))
        if tag not in VOID:
            open_tags[tag].append((name, len(found), lists))
            if aside:
                aside_at.add(len(found))
                if tag == "form" and name == tag:
                    forms.add(len(found))
            elif main and name != "beside" and not (set(re.split(r"[^a-z]+", m[4].lower())) & {"comment", "comments", "related"}):
                article_at.add(len(found))
        found.append(("open", tag, name))
        if main_tag == tag:
            main_depth += 1
        elif not main_tag and main:
            main_tag, main_depth = tag, 1
            marked.append([len(found) - 1, None])
    text(len(page))
    for tag in list(open_tags):
        while open_tags[tag]:
            end(tag, len(found))
    upto = _text_before(found)
    article = max(articles, key=lambda span: upto[span[1]] - upto[span[0]], default=None)
    beside = _beside(found, asides, article, forms)
    whole = [(a, len(found) if b is None else b) for a, b in marked if not beside[a]]
    return _in_context(found, beside, article if marks else None), beside, whole[0] if len(whole) == 1 else None


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the run with the highest sum, the first of equals; an empty one if no sum is positive."""
    best, where, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, where = total, (start, i + 1)
    return where


def _start_weight(feature: str) -> float:
    """The weight of a feature that no page has taught."""
    fixed = {_WORDS: 1.0, _LINKED: -1.0, _BESIDE: 0.0}
    if feature in fixed:
        return fixed[feature]
    if feature.startswith("inside "):
        return 0.0
    return -0.1 if feature.lstrip("/") in FORM_TAGS else -3.0


def _scores(tokens: list[Token], weights: dict[str, float]) -> list[float]:
    weight = {name: weights.get(name, _start_weight(name)) for name in {name for _, _, name in tokens}}
    return [len(t.split()) * weight[name] if kind == "text" else weight[name] for kind, t, name in tokens]


def train(pages: list[str], epochs: int = 20, margin: float = 0.5) -> dict[str, float]:
    """Tag weights under which each page's marked main part beats every other run.

    Words keep their weights, but in training those inside the marked part count less by the share ``margin``, and
    those outside more. Pages without exactly one marked part teach nothing; the start values then hold.
    """
    weights: dict[str, float] = {}
    examples = [(t, gold) for page in pages for marks in (True, False) for t, _, gold in [tokens_of(page, marks)] if gold]
    for _ in range(epochs):
        wrong = 0
        for tokens, (a, b) in examples:
            push = [s if kind != "text" else s - margin * abs(s) if a <= i < b else s + margin * abs(s)
                    for i, (s, (kind, _, _)) in enumerate(zip(_scores(tokens, weights), tokens))]
            x, y = best_run(push)
            if sum(push[x:y]) <= sum(push[a:b]) + 1.0:
                continue
            wrong += 1
            for i, (kind, _, name) in enumerate(tokens):
                change = (a <= i < b) - (x <= i < y)
                if change and kind != "text" and name != _BESIDE:
                    weights[name] = weights.get(name, _start_weight(name)) + 0.5 * change
        if not wrong:
            break
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best run, filled up to whole blocks, without parts beside the article, as one line."""
    tokens, beside, _ = tokens_of(page)
    a, b = best_run(_scores(tokens, weights))
    in_line = lambda i: not beside[i] and (tokens[i][0] == "text" or tokens[i][1] in INLINE)
    while a < b and a and in_line(a - 1):
        a -= 1
    while a < b < len(tokens) and in_line(b):
        b += 1
    parts = [t if kind == "text" else "" if t in INLINE else " " for (kind, t, _), off in zip(tokens[a:b], beside[a:b]) if not off]
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, train_pages: int = 400, train_chars: int = 200_000) -> DataFrame:
    """The main text of every page: page_id, url and text.

    Weights come from up to ``train_pages`` pages of at most ``train_chars`` characters with a marked main
    part (article, main, role=main), those with the smallest hashes; all pages are then read whole.

    A null or empty html, and a page without words, give an empty text. Repeated pages give equal rows. Other
    columns are ignored, and an empty table gives an empty one.
    """
    marked = F.col("html").rlike(r"(?i)<(article|main)\b|role\s*=\s*[\"']?main\b|articleBody")
    usable = pages.where(marked & (F.length("html") <= train_chars)).select("html")
    sample = lowest_hashes(usable, ["html"], train_pages).dropDuplicates(["hash"])
    weights = train([r.html for r in sample.orderBy("hash").collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(h.as_py() or "", weights) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    source = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return source.mapInArrow(run, source.select("page_id", "url", F.col("html").alias("text")).schema)
