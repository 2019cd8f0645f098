"""Subword pieces for whole corpora, found with a lattice, and texts back from pieces.

Texts are cut into units that no piece crosses. The lattice of a unit has an edge for each of its substrings that is a
piece. It is folded, from the highest score down, into the one path that the model's merges give. Units that occur often
are counted and encoded once for all documents, the others where they occur, many at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.frequent import most_frequent
from wagebasket.llm.staging import stage
from wagebasket.llm.words import bytes_of, hash_spans, runs_at, slices, span_hasher

_SLICE = 1 << 18  # bytes of text that a task works on at once


@dataclass
class PieceTable:
    """Pieces with their bytes and scores. ``bytes_at`` is the id of the piece for byte 0, the others follow."""

    texts: list[str | None]
    raw: list[bytes]
    scores: list[float]
    bytes_at: int

    @classmethod
    def read(cls, path: str) -> PieceTable:
        """The pieces of a SentencePiece model with byte fallback. Control pieces have no text."""
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as f:
            model = SentencePieceProcessor(model_proto=f.read())
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        names = [model.id_to_piece(i) for i in ids]
        texts = [None if special[i] or model.is_byte(i) else names[i].replace("▁", " ") for i in ids]
        raw = [bytes([int(names[i][1:-1], 16)]) if model.is_byte(i) else (texts[i] or "").encode() for i in ids]
        return cls(texts, raw, [model.get_score(i) for i in ids], names.index("<0x00>"))

    @property
    def by_rank(self) -> np.ndarray:
        """The ids of all pieces with text, from the highest score down."""
        return np.array(sorted((i for i, t in enumerate(self.texts) if t), key=lambda i: -self.scores[i]), dtype=np.int32)

    def ids_of(self, codes: np.ndarray) -> np.ndarray:
        """Ids from ranks, or from -1 - b for a byte b."""
        return np.where(codes >= 0, self.by_rank[np.maximum(codes, 0)], self.bytes_at - 1 - codes).astype(np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        return b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace")[1:]


def crossed(table: PieceTable) -> np.ndarray:
    """For each byte and the next one, whether a unit goes on between them.

    It ends where no piece has the two side by side, so no piece crosses a cut and each unit can be encoded
    alone. Characters stay whole.
    """
    pairs = np.zeros((256, 256), dtype=bool)
    pairs[:, 0x80:0xC0] = True
    for text in filter(None, table.texts):
        raw = np.frombuffer(text.encode(), np.uint8)
        pairs[raw[:-1], raw[1:]] = True
    return pairs


@dataclass
class Units:
    """Units of several texts, in order: hashes, and their places in ``raw``, the texts' bytes."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    raw: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pairs: np.ndarray) -> Units:
        raw, bounds = bytes_of(texts)
        first = np.ones(len(raw), dtype=bool)
        first[1:] = ~pairs[raw[:-1], raw[1:]]
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(raw))[: len(start)]
        return cls(hash_spans(raw, start, end), start, end, raw, bounds)

    def bytes_at(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the units at the places ``at`` in one run, and where each begins and ends in it."""
        size = self.end[at] - self.start[at]
        return self.raw[runs_at(size, self.start[at])], np.concatenate(([0], np.cumsum(size)))


@dataclass
class Lattice:
    """Finds the pieces in units: sorted hashes of all pieces with text, their ranks, and the longest one's characters."""

    hashes: np.ndarray
    ranks: np.ndarray
    longest: int
    possible: np.ndarray  # by the first bits of a hash: most substrings are no pieces, and one look is enough for them

    @classmethod
    def of(cls, table: PieceTable) -> Lattice:
        texts = [table.texts[i] for i in table.by_rank]
        raw, bounds = bytes_of(pa.array(texts, pa.string()))
        hashes = hash_spans(raw, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        possible = np.zeros(1 << 20, dtype=bool)
        possible[hashes >> np.uint64(44)] = True
        return cls(hashes[order], order.astype(np.int32), max(map(len, texts), default=1), possible)

    def edges(self, raw: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Ranks of the pieces of n + 1 characters (rows) that begin at each character (columns); without one, their number.

        ``at`` has the characters' places in ``raw`` and its end, ``left`` how many characters each has to its unit's end.
        """
        found = np.full((self.longest, len(left)), len(self.ranks), dtype=np.int32)
        hashes = span_hasher(raw)
        begin = np.arange(len(left))
        for n in range(self.longest if len(self.hashes) else 0):
            begin = begin[left[begin] > n]
            h = hashes(at[begin], at[begin + n + 1])
            some = np.flatnonzero(self.possible[h >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.hashes, h[some]), len(self.hashes) - 1)
            same = self.hashes[place] == h[some]
            found[n, begin[some[same]]] = self.ranks[place[same]]
        return found

    def fold(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of the units that lie between ``bounds`` in ``raw``: how many each has, and all of them in one run.

        They are codes for ``PieceTable.ids_of``. The scores of a merge model rank its pieces; they aren't probabilities
        to add up. A unit begins as single characters. In every round, each unit takes its edge of lowest rank that spans
        exactly two of the present pieces, wherever it has it, from left to right, and joins them. A character without a
        piece is spelled in bytes.
        """
        at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        first = np.searchsorted(at, bounds)
        unit = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        edges, none = self.edges(raw, at, first[1:][unit] - np.arange(len(unit))), len(self.ranks)
        starts = np.ones(len(unit), dtype=bool)
        begin = np.arange(len(unit))
        end = begin + 1
        while len(begin):
            span = end[1:] - begin[:-1]
            able = np.flatnonzero((unit[1:] == unit[:-1]) & (span <= self.longest))
            rank = np.full(len(begin), none, dtype=np.int32)
            rank[able] = edges[span[able] - 1, begin[able]]
            own = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            counts = np.diff(np.append(own, len(unit)))
            lowest = np.repeat(np.minimum.reduceat(rank, own), counts)
            stays = lowest < none
            hit = np.flatnonzero((rank == lowest) & stays)
            # Of edges that overlap (as in "aaa"), every second one is taken.
            fresh = np.append(True, np.diff(hit) != 1)[: len(hit)]
            hit = hit[(np.arange(len(hit)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]) % 2 == 0]
            starts[begin[hit + 1]] = False
            end[hit] = end[hit + 1]
            stays[hit + 1] = False
            unit, begin, end = unit[stays], begin[stays], end[stays]
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(starts))[: len(begin)]
        codes = edges[end - begin - 1, begin].astype(np.int64)
        size = np.where(codes < none, 1, at[end] - at[begin])
        out = np.repeat(codes, size)
        spelled = np.flatnonzero(codes == none)
        out[out == none] = -1 - raw[runs_at(size[spelled], at[begin[spelled]])].astype(np.int64)
        upto = np.concatenate(([0], np.cumsum(size)))
        return np.diff(upto[np.searchsorted(begin, first)]), out


def encode_units(units: DataFrame, table: PieceTable) -> DataFrame:
    """The pieces of each ``unit``, as (unit, codes), codes being what ``ids_of`` takes."""
    lattice = units.sparkSession.sparkContext.broadcast(Lattice.of(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "unit", _SLICE):
            n, codes = lattice.value.fold(*bytes_of(batch.column("unit")))
            first = np.concatenate(([0], np.cumsum(n))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("unit"), pa.ListArray.from_arrays(pa.array(first), pa.array(codes.astype(np.int32)))],
                                             ["unit", "codes"])

    return units.select("unit").mapInArrow(run, "unit string, codes array<int>")


def frequent_units(docs: DataFrame, pairs: np.ndarray, most: int) -> DataFrame:
    """The most frequent units, at most ``most``. They only save work: units found once in a megabyte aren't counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            units = Units.of(batch.column("text"), pairs)
            _, at, n = np.unique(units.hashes, return_index=True, return_counts=True)
            often = (units.end[at] - units.start[at] < 64) & (n > 1)
            raw, bounds = units.bytes_at(at[often])
            texts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw))
            yield pa.RecordBatch.from_arrays([texts, pa.array(n[often])], ["unit", "n"])

    counts = docs.select("text").mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    return most_frequent(stage(counts, "unit-counts"), most).select("unit")


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The length of each list, and all their elements in one run."""
    return (pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64),
            lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32))


def encode_documents(docs: DataFrame, table: PieceTable, frequent: int = 1 << 19) -> DataFrame:
    """The piece ids of every text, and whether they give the text back.

    ``docs`` has doc_id and text. Returns doc_id, ids, n_pieces and exact (whether decoding the ids gives the
    same text, by a 64-bit fingerprint), a row for each row. The ``frequent`` most frequent units go to every
    task with their pieces; the result doesn't depend on them.

    Null and empty texts have no pieces and are exact. Repeated rows give equal rows. Other columns are
    ignored, and an empty table gives an empty one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")
    docs = docs.select("doc_id", text.alias("text"))
    pairs = crossed(table)
    units = stage(frequent_units(docs, pairs, frequent), "frequent-units").repartition(64)
    common = encode_units(units, table).toArrow().combine_chunks()
    raw, bounds = bytes_of(pa.array(common["unit"].to_pylist(), pa.string()))
    hashes = hash_spans(raw, bounds[:-1], bounds[1:])
    order = np.argsort(hashes)
    lengths, codes = _flat(common["codes"].take(pa.array(order)).combine_chunks())
    known = docs.sparkSession.sparkContext.broadcast((hashes[order], lengths, np.cumsum(lengths) - lengths, table.ids_of(codes)))
    pieces = docs.sparkSession.sparkContext.broadcast((table, Lattice.of(table)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, lengths, first, flat = known.value
        table, lattice = pieces.value
        size = np.array([len(r) for r in table.raw])
        letters, letters_at = np.frombuffer(b"".join(table.raw), np.uint8), np.cumsum(size) - size
        for batch in slices(batches, "text", _SLICE):
            units = Units.of(batch.column("text"), pairs)
            distinct, at, back = np.unique(units.hashes, return_index=True, return_inverse=True)
            place = np.minimum(np.searchsorted(seen, distinct), max(len(seen) - 1, 0))
            old = seen[place] == distinct if len(seen) else np.zeros(len(distinct), dtype=bool)
            n, start = np.empty(len(distinct), dtype=np.int64), np.empty(len(distinct), dtype=np.int64)
            n[old], start[old] = lengths[place[old]], first[place[old]]
            n[~old], own = lattice.fold(*units.bytes_at(at[~old]))
            start[~old] = len(flat) + np.cumsum(n[~old]) - n[~old]
            ids = np.concatenate((flat, table.ids_of(own)))[runs_at(n[back], start[back])]
            cuts = np.concatenate(([0], np.cumsum(n[back])))[np.searchsorted(units.start, units.bounds)]
            decoded = letters[runs_at(size[ids], letters_at[ids])]
            ends = np.concatenate(([0], np.cumsum(size[ids])))[cuts]
            exact = hash_spans(decoded, ends[:-1], ends[1:]) == hash_spans(units.raw, units.bounds[:-1], units.bounds[1:])
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(np.diff(cuts)), pa.array(exact)],
                                             ["doc_id", "ids", "n_pieces", "exact"])

    return docs.mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_pieces long, exact boolean")


def model_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """A model file in ``folder``, or in the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
