"""Vectors as one short code per part, in exact integers, with codebooks learned over all vectors.

Looking for the nearest codebook entry, a task remembers for each coarse grid cell which entries can be nearest to some
point of the cell. An entry can't if even its least distance to the cell is above another one's greatest. Only the rest
are measured, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.words import runs_at

SCALE = 1024
_FARTHEST = 1 << 27  # integers beyond this are taken as this, so that squared distances fit 64 bits
_CELLS = 1 << 16  # cells a task remembers per part before it starts anew


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as integers, in units of 1 / SCALE, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -_FARTHEST, _FARTHEST).astype(np.int64).reshape(len(vectors), -1)


class NearestEntries:
    """Finds the nearest entry of one codebook, and its squared distance; of equally near ones the first."""

    def __init__(self, entries: np.ndarray, width: int):
        self.entries, self.width = entries, width
        self.known: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each grid cell, which entries are nearest to some point of it."""
        least = np.zeros((len(cells), len(self.entries)), dtype=np.int64)
        most = np.zeros_like(least)
        for low, entry in zip((cells * self.width).T, self.entries.T):
            below, above = low[:, None] - entry, entry - (low[:, None] + self.width - 1)
            least += np.maximum(np.maximum(below, above), 0) ** 2
            most += np.maximum(np.abs(below), np.abs(above)) ** 2
        return least <= most.min(axis=1, keepdims=True)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = points // self.width
        keys = np.ascontiguousarray(cells).view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        distinct, at, back = np.unique(keys, return_index=True, return_inverse=True)
        names = [k.tobytes() for k in distinct]
        if len(self.known) + len(names) > _CELLS:
            self.known = {}
        new = [i for i, name in enumerate(names) if name not in self.known]
        for k in range(0, len(new), 1024):
            part = new[k:k + 1024]
            for i, able in zip(part, self.candidates(cells[at[part]])):
                self.known[names[i]] = np.flatnonzero(able)
        lists = [self.known[name] for name in names]
        size = np.array([len(x) for x in lists])
        entry = np.concatenate(lists)[runs_at(size[back], (np.cumsum(size) - size)[back])]
        size = size[back]
        distance = ((np.repeat(points, size, axis=0) - self.entries[entry]) ** 2).sum(axis=1)
        first = np.cumsum(size) - size
        least = np.minimum.reduceat(distance, first)
        best = np.flatnonzero(distance == np.repeat(least, size))
        return entry[best[np.searchsorted(best, first)]], least


def _assigned(vectors: pa.ListArray, finders: Sequence[NearestEntries]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its points, their entries and squared distances."""
    for finder, points in zip(finders, np.split(whole_numbers(vectors), len(finders), axis=1)):
        yield points, *finder.find(points)


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, width: int = 64) -> np.ndarray | None:
    """Codebooks (part, entry, component) of the ``usable`` vectors of (vec_id, embedding), or None without any.

    They begin as the parts of the vectors with the least ids. In each round every part goes to its nearest entry, and
    each entry becomes the mean of its parts, rounded down; one without parts stays.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    if not len(first):
        return None
    books = np.stack(np.split(whole_numbers(first["embedding"].combine_chunks()), parts, axis=1))
    for _ in range(rounds):
        known = vectors.sparkSession.sparkContext.broadcast(books)

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finders = [NearestEntries(book, width) for book in known.value]
            sums, counts = np.zeros_like(known.value), np.zeros(known.value.shape[:2], dtype=np.int64)
            for batch in batches:
                for k, (points, entry, _) in enumerate(_assigned(batch.column(0), finders)):
                    np.add.at(sums[k], entry, points)
                    counts[k] += np.bincount(entry, minlength=len(counts[k]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                              pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

        found = vectors.select("embedding").mapInArrow(totals, "part long, entry long, n long, sums array<long>")
        means = found.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(books.shape[2])]).collect()
        books = books.copy()
        for part, entry, n, *sums in means:
            books[part, entry] = [s // n for s in sums]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, width: int = 64) -> DataFrame:
    """``vectors`` (usable, with a column embedding) with ``codes`` (the nearest entry of each part) and ``error`` in its place.

    The error is the squared distance to the entries, summed over the parts.
    """
    known = vectors.sparkSession.sparkContext.broadcast(books)
    others = [c for c in vectors.columns if c != "embedding"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book, width) for book in known.value]
        for batch in batches:
            if batch.num_rows:
                _, codes, errors = zip(*_assigned(batch.column("embedding"), finders))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(codes, axis=1).ravel().astype(np.int32)), len(finders))
                yield pa.RecordBatch.from_arrays([*batch.select(others).columns, lists.cast(pa.list_(pa.int32())), pa.array(sum(errors))],
                                                 [*others, "codes", "error"])

    kept = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others)
    return vectors.mapInArrow(encode, f"{kept}, codes array<int>, error long")


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of (vec_id, embedding, label), as (vec_id, label, codes, error), and the codebooks.

    Rows whose vector is null or has null or infinite components are left out, and so are those of another length than
    the vector with the least id. Repeated rows each count; null ids come last. Other columns are ignored. An empty
    table has no codebooks. Components beyond 131,072 count as that.
    """
    rows = vectors.select("vec_id", "label", "embedding").where(usable("embedding"))
    size = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    if size is None or not size[0]:
        return rows.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")).limit(0), None
    if size[0] % parts:
        raise ValueError(f"vectors of {size[0]} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("embedding") == size[0])
    books = learn_codebooks(rows, parts, entries, rounds)
    return encode_vectors(rows, books), books
