"""Words of whole texts as 64-bit hashes, computed for many texts at once.

Arrow hands a batch of texts over as one run of UTF-8 bytes. A prefix sum of byte codes times powers of
an odd base gives the hash of any word by one subtraction, so no text is ever cut into Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Separators of plain words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Separators that leave digits, small letters and all characters beyond ASCII.
NON_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Hashes of the words of several texts, in order; text i has ``hashes[first[i]:first[i + 1]]``.

    ``start`` and ``end`` are the words' places in ``data``, the texts' bytes.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and each text's first run.

        A text with fewer words, but not none, has all of them as its one run.
        """
        n = self.counts
        stop = np.repeat(self.first[1:], n)
        at = np.arange(len(self.hashes))
        run = np.zeros(len(self.hashes), dtype=np.uint64)
        for k in range(size):
            word = np.zeros(len(self.hashes), dtype=np.uint64)
            word[: len(word) - k] = self.hashes[k:]
            word[at + k >= stop] = 0
            run = run * np.uint64(_BASE) + word
        whole = (at + size <= stop) | (at == np.repeat(self.first[:-1], n))
        return mix(run[whole]), np.concatenate(([0], np.cumsum(np.where(n > 0, np.maximum(n - size + 1, 1), 0))))


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one run, and where each text begins and ends in it. Null has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def span_hasher(raw: np.ndarray, codes: np.ndarray = _CODES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a hash of each span of ``raw`` from its start and end, the same wherever the span lies."""
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(codes[raw] * _powers(_BASE, len(raw)), out=total[1:])
    inverse = _powers(_INVERSE, len(raw) + 1)
    return lambda start, end: mix((total[end] - total[start]) * inverse[start])


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A hash of each span of ``raw``, the same wherever the span lies."""
    return span_hasher(raw, codes)(start, end)


def runs_at(lengths: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Places of all elements of the runs that begin at ``start``, one run after the other."""
    upto = np.cumsum(lengths)
    return np.repeat(start - upto + lengths, lengths) + np.arange(upto[-1] if len(upto) else 0)


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """Words of every text: runs of bytes outside ``separators``, with A-Z as a-z if ``lower``. Null has none."""
    raw, bounds = bytes_of(texts)
    codes, split = _CODES.copy(), np.zeros(256, dtype=bool)
    if lower:
        codes[65:91] = codes[97:123]
    split[list(separators)] = True
    if lower:
        split[65:91] = split[97:123]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~split[raw]
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = np.flatnonzero(np.diff(bounds) > 0)
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(hash_spans(raw, start, end, codes), np.searchsorted(start, bounds), start, end, raw)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``max_bytes`` each; a longer text comes alone, whole."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
