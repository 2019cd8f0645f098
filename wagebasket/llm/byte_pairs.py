"""Byte-pair encoding of whole corpora, the same ids as the tokenizers library gives, and texts back from ids.

The most frequent words are encoded once and looked up in a lexicon; all others are merged where they occur, many at
a time. Words are cut by character class: letters, digits, white space and the rest, one space going with what follows.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.frequent import most_frequent
from wagebasket.llm.lexicon import compile_words, mapped, share
from wagebasket.llm.staging import stage
from wagebasket.llm.words import bytes_of, hash_spans, runs_at, slices

OTHER, LETTER, DIGIT, SPACE, UNKNOWN = range(5)
LONGEST_KNOWN = 32  # bytes of a word that may enter the lexicon


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tokens as bytes, and merges: sorted pairs (left * 2**32 + right), the rank of each and the token it makes."""

    tokens: list[bytes]
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    letters: np.ndarray  # the token of each byte
    special: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """A byte-level vocabulary file of the tokenizers library (its model, merges and added tokens)."""
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        byte, ids = _byte_letters(), file["model"]["vocab"]
        special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for text, i in ids.items():
            tokens[i] = bytes(byte[c] for c in text)
        for text, i in special.items():
            tokens[i] = text
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        letters = np.zeros(256, dtype=np.int64)
        for c, b in byte.items():
            letters[b] = ids[c]
        return cls(tokens, pairs[order], order, merged[order], letters, special)

    def merge(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each span of ``raw``: how many, and all of them in one run.

        In every round each word merges its pair of lowest rank, wherever it has it, from left to right.
        """
        size = end - start
        word = np.repeat(np.arange(len(start)), size)
        token = self.letters[raw[runs_at(size, start)]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            pair = token[:-1] << 32 | token[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            able = (self.pairs[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(able, self.ranks[at], len(self.ranks)), len(self.ranks))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            counts = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(rank, first)
            goes_on = np.repeat(lowest < len(self.ranks), counts)
            done.append((word[~goes_on], token[~goes_on]))
            hit = np.flatnonzero((rank == np.repeat(lowest, counts)) & goes_on)
            # Of pairs that overlap (as in "aaa"), every second one merges.
            fresh = np.append(True, np.diff(hit) != 1)[: len(hit)]
            hit = hit[(np.arange(len(hit)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]) % 2 == 0]
            token[hit] = self.merged[at[hit]]
            goes_on[hit + 1] = False
            word, token = word[goes_on], token[goes_on]
        if not done:
            return size, token
        words, tokens = (np.concatenate(parts) for parts in zip(*done))
        return np.bincount(words, minlength=len(start)), tokens[np.argsort(words, kind="stable")]


@dataclass
class Cutter:
    """Cuts texts into words. Characters are classed when first seen, by asking the tokenizers library."""

    special: dict[bytes, int]
    classes: np.ndarray = field(default_factory=lambda: np.full(0x110000, UNKNOWN, dtype=np.uint8))

    def _learn(self, codes: np.ndarray) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(codes).tolist():
            joins = [len(cut(c + chr(code))) == 1 for c in "x1!"]
            self.classes[code] = LETTER if joins[0] else DIGIT if joins[1] else OTHER if joins[2] else SPACE

    def cut(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins, in texts that lie between ``bounds`` in ``raw``, and its id if it is special, or -1."""
        if not len(raw):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[bounds] = True
        marks = [(m.start(), m.end(), self.special[m.group()]) for m in
                 re.finditer(b"|".join(map(re.escape, self.special)) or b"(?!)", raw.tobytes())]
        marks = [m for m in marks if not edge[m[0] + 1:m[1]].any()]  # not across two texts
        for a, b, _ in marks:
            edge[[a, b]] = True
        at = np.flatnonzero((raw & 0xC0) != 0x80)
        code = raw[at].astype(np.int32)
        wide = np.flatnonzero(code >= 0x80)
        lead = code[wide]
        more = 1 + (lead >= 0xE0) + (lead >= 0xF0)
        value = lead & (0x3F >> more)
        for k in (1, 2, 3):
            value = np.where(more >= k, value << 6 | raw[np.minimum(at[wide] + k, len(raw) - 1)] & 0x3F, value)
        code[wide] = value
        kind = self.classes[code]
        if (kind == UNKNOWN).any():
            self._learn(code[kind == UNKNOWN])
            kind = self.classes[code]
        first = edge[at]
        last = np.append(first[1:], True)
        begins = first | np.append(True, kind[1:] != kind[:-1])
        # The last white space before a word stands alone; a plain space there goes with the word.
        final = np.flatnonzero((kind == SPACE) & ~last & np.append(kind[1:] != SPACE, False))
        begins[final] = True
        begins[final[code[final] == 0x20] + 1] = False
        self._contractions(code, kind, first, begins)
        forced = np.full(len(at), -1, dtype=np.int64)
        for a, b, i in marks:
            begins[np.searchsorted(at, a) + 1:np.searchsorted(at, b)] = False
            forced[np.searchsorted(at, a)] = i
        return at[begins], forced[begins]

    @staticmethod
    def _contractions(code: np.ndarray, kind: np.ndarray, first: np.ndarray, begins: np.ndarray) -> None:
        """Keep 's, 't, 'm, 'd, 're, 've and 'll together, and begin a word after them."""
        padded = np.concatenate((np.where(first, -code - 1, code), [-1, -1, -1]))  # a text's first character never matches
        mark = np.flatnonzero((code == ord("'")) & begins)
        one, two = padded[mark + 1], padded[mark + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(mark), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        begins[mark[short | long] + 1] = False
        after = np.concatenate((mark[short] + 2, mark[long] + 3))
        begins[after[after < len(begins)]] = True


def frequent_words(docs: DataFrame, special: dict[bytes, int], most: int) -> DataFrame:
    """The words that occur most, at most ``most``. They only save work: words found once in a megabyte aren't counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(special)
        for batch in slices(batches, "text"):
            raw, bounds = bytes_of(batch.column("text"))
            start, forced = cutter.cut(raw, bounds)
            end = np.append(start[1:], len(raw))[: len(start)]
            usual = (forced < 0) & (end - start <= LONGEST_KNOWN)
            start, end = start[usual], end[usual]
            _, at, n = np.unique(hash_spans(raw, start, end), return_index=True, return_counts=True)
            at, n = at[n > 1], n[n > 1]
            size = end[at] - start[at]
            offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(raw[runs_at(size, start[at])])])
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return most_frequent(stage(counts, "word-counts"), most).select("word")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, frequent: int = 1 << 17) -> DataFrame:
    """The token ids of every text, as (doc_id, ids), a row for each row.

    ``docs`` has doc_id and text. Special tokens written out in a text become their ids. The ``frequent`` most
    frequent words form the lexicon; the result doesn't depend on it.

    Null and empty texts have no tokens. Repeated rows give equal rows, other columns are ignored, and an empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    words = sorted(bytes(r[0]) for r in frequent_words(docs, vocabulary.special, frequent).collect())
    size = np.array([len(w) for w in words], dtype=np.int64)
    raw = np.frombuffer(b"".join(words), dtype=np.uint8)
    name = share(spark, compile_words(words, *vocabulary.merge(raw, np.cumsum(size) - size, np.cumsum(size))))
    known = spark.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, cutter = mapped(name), Cutter(known.value.special)
        for batch in slices(batches, "text"):
            raw, bounds = bytes_of(batch.column("text"))
            start, forced = cutter.cut(raw, bounds)
            end = np.append(start[1:], len(raw))[: len(start)]
            _, at, word = np.unique(hash_spans(raw, start, end), return_index=True, return_inverse=True)
            place = lexicon.find(raw, start[at], end[at])
            place[forced[at] >= 0] = -1
            new = np.flatnonzero((place < 0) & (forced[at] < 0))
            lengths, tokens = known.value.merge(raw, start[at[new]], end[at[new]])
            # All ids in one run: the lexicon's, those of the other words, and the special ones.
            special = np.flatnonzero(forced[at] >= 0)
            every = np.concatenate((lexicon.ids, tokens, forced[at[special]]))
            n, where = np.ones(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
            old = place >= 0
            n[old] = lexicon.first[place[old] + 1] - lexicon.first[place[old]]
            where[old] = lexicon.first[place[old]]
            n[new], where[new] = lengths, len(lexicon.ids) + np.cumsum(lengths) - lengths
            where[special] = len(lexicon.ids) + len(tokens) + np.arange(len(special))
            ids = every[runs_at(n[word], where[word])].astype(np.int32)
            first = np.concatenate(([0], np.cumsum(n[word])))[np.searchsorted(start, bounds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))],
                                             ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The text of every list of ids, as (doc_id, ids, text); null has the empty text.

    Bytes that don't form characters, which only ids from elsewhere can give, become U+FFFD.
    """
    known = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.array([len(t) for t in known.value], dtype=np.int64)
        letters, at = np.frombuffer(b"".join(known.value), np.uint8), np.cumsum(size) - size
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                lists = part.column("ids")
                n = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                cuts = np.concatenate(([0], np.cumsum(size[ids])))[np.concatenate(([0], np.cumsum(n)))]
                raw = letters[runs_at(size[ids], at[ids])].tobytes()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def packed_digest(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, text): the number of ids, and the SHA-256 of them as little-endian 32-bit integers."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [x.values.to_numpy(zero_copy_only=False).astype("<u4") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(p) for p in packed], pa.int64()),
                 pa.array([hashlib.sha256(p.tobytes()).hexdigest() for p in packed]), batch.column("text")],
                ["doc_id", "n_tokens", "ids_sha256", "text"])

    return encoded.select("doc_id", "ids", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, text string")
