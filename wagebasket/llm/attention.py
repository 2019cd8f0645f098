"""Log probabilities of texts under a small causal self-attention model over subword pieces.

The network predicts one of the most frequent pieces, or that another one follows; the latter's share comes
from piece counts over all training texts. Pieces are predicted in two steps, a group and then one of its
members, which takes a few dozen exponentials instead of a thousand. It is trained here in numpy: tasks fit all windows of their own
texts and Spark averages the weights, round by round, so the whole of every training text takes part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wagebasket.llm.numeric import keep_freed_memory
from wagebasket.llm.staging import stage
from wagebasket.llm.words import slices, words_of

CONTEXT, SCORED = 16, 32  # each window has pieces that are only looked at, then those that are scored
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
EDGE = 0  # class of the start and the end of a text
_ORDER = ("embed", "near", "query", "key", "value", "up", "up_bias", "down", "group", "group_bias", "out", "bias")
_MEMBERS = 32  # classes in a group


class WordPieces:
    """Piece ids of words, remembered for as many words as ``most``."""

    def __init__(self, model: bytes, most: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        self.model, self.most = SentencePieceProcessor(model_proto=model), most
        self._clear()

    def _clear(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.size, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, with A-Z as a-z and without white space, and where each text's begin."""
        words, upto = [], [0]
        for text in texts:
            words += text.as_buffer().to_pybytes().translate(_LOWER).split() if text.is_valid else ()
            upto.append(len(words))
        if len(self.codes) > self.most:
            self._clear()
        if new := [w for w in dict.fromkeys(words) if w not in self.codes]:
            ids = self.model.encode([w.decode() for w in new], num_threads=1)
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
            self.size = np.concatenate((self.size, np.fromiter(map(len, ids), np.int64, len(ids))))
            self.flat = np.concatenate((self.flat, np.array([i for x in ids for i in x], np.int32)))
        code = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        n = self.size[code]
        total = np.concatenate(([0], np.cumsum(n)))
        at = np.repeat((np.cumsum(self.size) - self.size)[code] - total[:-1], n) + np.arange(total[-1])
        return self.flat[at], total[upto]


def with_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` and a column ``pieces``: the ids of all pieces of each text, as the bytes of 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(model)
        for batch in slices(batches, "text"):
            ids, first = pieces.encode(batch.column("text"))
            found = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(first.astype(np.int64) * 4), pa.py_buffer(ids.astype(np.int32))])
            yield pa.RecordBatch.from_arrays([*batch.columns, found.cast(pa.binary())], [*batch.schema.names, "pieces"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("pieces", BinaryType())]))


def pieces_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, read from their bytes, and where each text's begin."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    upto = np.frombuffer(offsets, np.int64)[column.offset:][:len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[upto[0]:upto[-1]] if data else np.zeros(0, np.uint8)
    return raw.view(np.int32), (upto - upto[0]) // 4


@dataclass
class Classes:
    """Class of each piece, and the log probability of a piece given its class."""

    of_piece: np.ndarray
    log_share: np.ndarray
    counts: np.ndarray  # by class; a text's start and end count once

    @classmethod
    def from_counts(cls, counts: np.ndarray, size: int) -> Classes:
        """The most frequent pieces get classes of their own, all others share the last; unseen ones count once."""
        size = min(size, len(counts) + 2)
        of_piece = np.full(len(counts), size - 1, np.int32)
        of_piece[np.argsort(-counts, kind="stable")[: size - 2]] = np.arange(1, size - 1)
        rest = of_piece == size - 1
        share = np.zeros(len(counts))
        share[rest] = np.log((counts[rest] + 1) / (counts[rest] + 1).sum())
        return cls(of_piece, share, np.bincount(of_piece, counts, size))


def new_weights(counts: np.ndarray, width: int = 16, inner: int = 32) -> dict[str, np.ndarray]:
    """Random weights whose predictions start at the frequencies of the classes, given by ``counts``."""
    classes = len(counts)
    rng = np.random.default_rng(5)
    draw = lambda *s: (rng.standard_normal(s) * s[0] ** -0.5).astype(np.float32)
    zero = lambda *s: np.zeros(s, np.float32)
    groups = -(-classes // _MEMBERS)
    padded = np.full(groups * _MEMBERS, 1e-6)
    padded[:classes] = counts + 1.0
    padded = padded.reshape(groups, _MEMBERS)
    return {"embed": draw(classes, width) * 4, "near": zero(CONTEXT + SCORED), "query": draw(width, width), "key": draw(width, width),
            "value": draw(width, width), "up": draw(width, inner), "up_bias": zero(inner), "down": draw(inner, width) * 0.3,
            "group": zero(width, groups), "group_bias": np.log(padded.sum(1)).astype(np.float32),
            "out": zero(groups, width, _MEMBERS), "bias": np.log(padded).astype(np.float32)}


_DISTANCE = np.arange(SCORED)[:, None] + CONTEXT - np.arange(CONTEXT + SCORED)


def windows_of(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts (pieces' classes; where each begins) into overlapping windows that score each piece once.

    Returns a window's classes (context, scored inputs, and one more), -1 outside the text, and its text. The
    text begins and ends with the edge class; predictions start after the first.
    """
    n = np.diff(first)
    runs = -(-(n + 1) // SCORED)
    text = np.repeat(np.arange(len(n)), runs)
    place = (np.arange(len(text)) - (np.cumsum(runs) - runs)[text]) * SCORED
    at = place[:, None] + np.arange(-CONTEXT, SCORED + 1)
    length = n[text][:, None]
    inner = (at > 0) & (at <= length)
    padded = np.append(classes, EDGE)
    x = np.where(inner, padded[np.where(inner, first[:-1][text][:, None] + at - 1, len(classes))], EDGE)
    x[(at < 0) | (at > length + 1)] = -1
    return x.astype(np.int32), text, at


def _forward(w: dict[str, np.ndarray], x: np.ndarray) -> dict[str, np.ndarray]:
    """Outputs and steps of the network, each position's attention as weights before division by their sum.

    Queries, keys and values depend on a position's class alone, so they are computed for classes, not positions.
    Positions outside the text have zeros for values, and add nothing to the sum of weights.
    """
    classes, width = w["embed"].shape
    known = np.zeros((classes + 1, 2 * width + 1), np.float32)  # key, value and one; the last row is for -1
    np.matmul(w["embed"], w["key"], out=known[:-1, :width])
    np.matmul(w["embed"], w["value"], out=known[:-1, width:2 * width])
    known[:-1, 2 * width] = 1
    asked = w["embed"] @ (w["query"] * np.float32(width**-0.5))
    seen = known.take(x[:, :-1], 0, mode="wrap")
    key, value = seen[..., :width], seen[..., width:]
    late = np.maximum(x[:, CONTEXT:-1], 0)
    a = asked.take(late, 0) @ key.transpose(0, 2, 1)
    longest = lambda t: np.einsum("ij,ij->i", t, t).max()
    if longest(asked) * longest(known[:, :width]) > 3600:
        np.minimum(a, np.float32(60), out=a)  # keeps exp finite
    np.exp(a, out=a)
    a *= np.where(_DISTANCE >= 0, np.exp(w["near"])[np.maximum(_DISTANCE, 0)], np.float32(0))
    y = a @ value
    total = y[..., width:] + np.float32(1e-30)
    mixed = y[..., :width] / total
    y = (mixed + w["embed"].take(late, 0)).reshape(-1, width)
    up = y @ w["up"]
    up += w["up_bias"]
    np.maximum(up, 0, out=up)
    z = up @ w["down"]
    z += y
    return {"asked": asked, "late": late, "key": key, "value": value, "a": a, "total": total, "mixed": mixed, "y": y, "up": up, "z": z}


def _choices(z: np.ndarray, weights: np.ndarray, base: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """Odds of all choices before multiplication by ``base``, their sums after it, and the logs of the targets' odds.

    All arguments are stacks of blocks: rows of a block choose by the same weights.
    """
    p = z @ weights
    at = np.arange(0, p.size, p.shape[2]).reshape(target.shape) + target
    own = p.reshape(-1).take(at)
    np.exp(p, out=p)
    total = (p @ base[..., None])[..., 0]
    if not (1e-30 < total.min(initial=1) and total.max(initial=1) < 1e30):
        p = z @ weights
        top = p.max(2)
        p -= top[..., None]
        own -= top
        np.exp(p, out=p)
        total = (p @ base[..., None])[..., 0] + np.float32(1e-30)
    return p, total, own, at


def _choice_gradients(z: np.ndarray, weights: np.ndarray, base: np.ndarray, target: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of the rows' negative log probabilities, times ``share``, by weights, bias and ``z``."""
    p, total, _, at = _choices(z, weights, base, target)
    p.reshape(-1)[at] -= total / np.take_along_axis(base, target, 1)
    scale = share / total
    back = p @ (weights * base[:, None]).transpose(0, 2, 1)
    back *= scale[..., None]
    return ((z * scale[..., None]).transpose(0, 2, 1) @ p) * base[:, None], (scale[:, None] @ p)[:, 0] * base, back


def _odds(bias: np.ndarray) -> np.ndarray:
    return np.exp(bias - bias.max(-1, keepdims=True))


_ROWS = 32  # rows in a block


def _blocks(target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of rows whose targets lie in one group: each block's group, its rows (-1: none), and each row's place."""
    inside = np.flatnonzero(target >= 0)
    group = (target[inside] // _MEMBERS).astype(np.uint16)
    order = np.argsort(group, kind="stable")
    n = np.bincount(group)
    blocks = -(-n // _ROWS)
    skipped = np.cumsum(blocks * _ROWS - n) - (blocks * _ROWS - n)
    place = np.arange(len(order)) + np.repeat(skipped, n)
    rows = np.full(blocks.sum() * _ROWS, -1)
    rows[place] = inside[order]
    back = np.full(len(target), len(rows))
    back[inside[order]] = place
    return np.repeat(np.arange(len(n)), blocks), rows, back


def log_probabilities(w: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Log probability of each scored class of the windows; 0 outside the texts."""
    target = x[:, CONTEXT + 1:].reshape(-1)
    group, rows, place = _blocks(target)
    z, member = _forward(w, x)["z"].take(rows, 0, mode="wrap"), (np.maximum(target, 0) % _MEMBERS).take(rows, mode="wrap").reshape(-1, _ROWS)
    found = np.zeros(len(rows) + 1, np.float32)
    whole, base = np.repeat(group, _ROWS)[None], _odds(w["group_bias"])[None]
    _, total, own, _ = _choices(z[None], w["group"][None], base, whole)
    found[:-1] = (own + np.log(np.take_along_axis(base, whole, 1) / total))[0]
    base = _odds(w["bias"])[group]
    _, total, own, _ = _choices(z.reshape(len(group), _ROWS, -1), w["out"][group], base, member)
    found[:-1] += (own + np.log(np.take_along_axis(base, member, 1) / total)).reshape(-1)
    return found.take(place).reshape(len(x), -1)


def gradients(w: dict[str, np.ndarray], x: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log probability of the scored classes."""
    f = _forward(w, x)
    b, m, width = f["mixed"].shape
    flat = lambda t: t.reshape(-1, t.shape[-1])
    target = x[:, CONTEXT + 1:].reshape(-1)
    group, rows, place = _blocks(target)
    z, member = f["z"].take(rows, 0, mode="wrap"), (np.maximum(target, 0) % _MEMBERS).take(rows, mode="wrap").reshape(-1, _ROWS)
    share = (rows >= 0) / np.float32(max(1, np.count_nonzero(rows >= 0)))
    by_group = _choice_gradients(z[None], w["group"][None], _odds(w["group_bias"])[None], np.repeat(group, _ROWS)[None], share[None])
    out, bias, more = _choice_gradients(z.reshape(len(group), _ROWS, -1), w["out"][group], _odds(w["bias"])[group], member, share.reshape(-1, _ROWS))
    g = {"group": by_group[0][0], "group_bias": by_group[1][0], "out": np.zeros_like(w["out"]), "bias": np.zeros_like(w["bias"])}
    first = np.flatnonzero(np.diff(group, prepend=-1))
    if len(first):
        g["out"][group[first]], g["bias"][group[first]] = np.add.reduceat(out, first), np.add.reduceat(bias, first)
    back = np.zeros((len(rows) + 1, width), np.float32)
    np.add(by_group[2][0], flat(more), out=back[:-1])
    dz = back.take(place, 0)
    du = dz @ w["down"].T
    du *= f["up"] > 0
    g |= {"down": f["up"].T @ dz, "up": f["y"].T @ du, "up_bias": np.ones(len(du), np.float32) @ du}
    dy = du @ w["up"].T
    dy += dz
    mixed = np.empty((b, m, width + 1), np.float32)  # gradients by the weighted sums of values and of ones
    np.divide(dy.reshape(b, m, width), f["total"], out=mixed[..., :width])
    np.negative(np.einsum("bmw,bmw->bm", mixed[..., :width], f["mixed"]), out=mixed[..., width])
    da = mixed @ f["value"].transpose(0, 2, 1)
    da *= f["a"]
    g["near"] = np.bincount(np.maximum(_DISTANCE, 0).reshape(-1), da.sum(0).reshape(-1), CONTEXT + SCORED).astype(np.float32)
    both = np.empty((b, CONTEXT + m, 2 * width), np.float32)  # by keys and by values
    np.matmul(da.transpose(0, 2, 1), f["asked"].take(f["late"], 0), out=both[..., :width])
    np.matmul(f["a"].transpose(0, 2, 1), mixed[..., :width], out=both[..., width:])
    dq = flat(da @ f["key"])
    dq *= np.float32(width**-0.5)
    outside = x[:, :-1] < 0
    both[outside] = 0
    own = w["embed"].take(x[:, :-1], 0, mode="clip")
    by_both = flat(own).T @ flat(both)
    g |= {"query": flat(own[:, CONTEXT:]).T @ dq, "key": by_both[:, :width], "value": by_both[:, width:]}
    dx = (flat(both) @ np.concatenate((w["key"], w["value"]), 1).T).reshape(b, -1, width)
    dy += dq @ w["query"].T
    dx[:, CONTEXT:] += dy.reshape(b, m, width)
    codes = np.maximum(x[:, :-1], 0).astype(np.uint16).reshape(-1)
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes.astype(np.int32), prepend=-1))
    g["embed"] = np.zeros_like(w["embed"])
    g["embed"][codes[first]] = np.add.reduceat(np.ascontiguousarray(flat(dx).take(order, 0).T), first, axis=1).T
    return g


def _joined(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w[k].reshape(-1) for k in _ORDER])


def _parted(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Views of the parts of ``flat``, shaped as those of ``like``."""
    ends = np.cumsum([like[k].size for k in _ORDER])
    return {k: part.reshape(like[k].shape) for k, part in zip(_ORDER, np.split(flat, ends[:-1]))}


def fit(w: dict[str, np.ndarray], x: np.ndarray, least_steps: int, rate: float, batch: int = 128) -> dict[str, np.ndarray]:
    """Weights after passes over all windows, as many as make ``least_steps`` steps at least."""
    rng = np.random.default_rng(len(x))
    flat = _joined(w)
    w = _parted(flat, w)
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    per_pass = -(-len(x) // batch)
    total = per_pass * max(1, -(-least_steps // per_pass))
    for step in range(total):
        if step % per_pass == 0:
            order = rng.permutation(len(x))
        pick = order[step % per_pass * batch:][:batch]
        now = rate * min(1.0, (step + 1) / 20, 1.5 * (1 - step / total) + 0.05)
        g = _joined(gradients(w, x[pick]))
        mean += np.float32(0.1) * (g - mean)
        g *= g
        square += np.float32(0.01) * (g - square)
        np.sqrt(square, out=g)
        g *= np.float32((1 - 0.99 ** (step + 1)) ** -0.5)
        g += np.float32(1e-8)
        flat -= np.float32(now / (1 - 0.9 ** (step + 1))) * mean / g
    return w


def _windows(batches: Iterator[pa.RecordBatch], classes: Classes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of whole texts, some texts at a time, and each window's text."""
    for batch in slices(batches, "pieces"):
        ids, first = pieces_of(batch.column("pieces"))
        yield windows_of(classes.of_piece[ids], first)[:2]


def _portions(found: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """The windows in portions of ``size``; the last has up to twice as many, so that no small rest is fitted alone."""
    held, n = [], 0
    for x in found:
        held.append(x)
        n += len(x)
        if n >= 2 * size:
            x = np.concatenate(held)
            while len(x) >= 2 * size:
                yield x[:size]
                x = x[size:]
            held, n = [x.copy()], len(x)
    if n:
        yield np.concatenate(held)


def train(docs: DataFrame, classes: Classes, rounds: int = 1, first_windows: int = 3000) -> dict[str, np.ndarray]:
    """Weights fitted to every window of every text, given by its ``pieces``.

    Windows of ``first_windows`` texts, one of each, give the start. In each round, every task improves the
    weights on all windows of its texts, read as a stream, and their means, by number of windows, are the next
    round's start.
    """
    texts = docs.select("pieces")

    def one_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(6)
        for x, text in _windows(batches, classes):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            pick = rng.integers(first, np.append(first[1:], len(text)))
            yield pa.RecordBatch.from_arrays([pa.array([x[i].tobytes() for i in pick], pa.binary())], ["window"])

    w = new_weights(classes.counts)
    if not (some := texts.mapInArrow(one_each, "window binary").limit(first_windows).collect()):
        return w
    w = fit(w, np.frombuffer(b"".join(r.window for r in some), np.int32).reshape(len(some), -1), 120, 0.01)
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], w=w) -> Iterator[pa.RecordBatch]:
            keep_freed_memory()
            n, mine = 0, w
            for x in _portions((x for x, _ in _windows(batches, classes)), 10_000):
                mine, n = fit(mine, x, 20, 0.01), n + len(x)
            if n:
                flat = _joined(mine).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), n))],
                                                 ["i", "total", "n"])

        found = texts.mapInArrow(run, "i long, total double, n long").groupBy("i").agg((F.sum("total") / F.sum("n")).alias("mean"))
        w = _parted(np.array([r["mean"] for r in sorted(found.collect())], np.float32), w)
    return w


def _counts(docs: DataFrame, size: int) -> DataFrame:
    """Counts of words (by hash) and of pieces (by id) in all texts: kind, item, n. There are ``size`` pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        rows = lambda kind, item, n: pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(item), kind, np.int32)), pa.array(item), pa.array(n)], ["kind", "item", "n"])
        for batch in slices(batches, "text", 1 << 21):
            words, n = np.unique(words_of(batch.column("text")).hashes, return_counts=True)
            yield rows(0, words.view(np.int64), n)
            seen += np.bincount(pieces_of(batch.column("pieces"))[0], minlength=size)
        yield rows(1, np.flatnonzero(seen), seen[seen > 0])

    return docs.select("text", "pieces").mapInArrow(run, "kind int, item long, n long").groupBy("kind", "item").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn: Column, model: bytes, classes: int = 1024, frequent: int = 1 << 17) -> DataFrame:
    """Word counts and log10 probabilities of every text, learned from the rows for which ``learn`` holds.

    ``docs`` has doc_id and text, ``model`` is a SentencePiece model. A-Z count as a-z; a text's tokens are its
    words and an end. Returns doc_id, learned, n_tokens, n_known (tokens that training texts have),
    train_tokens, base_score (each token by its count plus one) and score (the attention model's), a row for
    each row. The counts of the ``frequent`` most frequent words go to every task, the others are joined.

    Null and blank texts consist of the end alone. Repeated rows are scored alike. Without training texts no
    token is known. Other columns are ignored, and an empty table gives an empty one.
    """
    from sentencepiece import SentencePieceProcessor

    docs = stage(with_pieces(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned")), model), "text-pieces")
    seen = np.zeros(SentencePieceProcessor(model_proto=model).get_piece_size())
    training = docs.where("learned")
    counts = stage(_counts(training, len(seen)), "token-counts")
    words = counts.where("kind = 0").select(F.col("item").alias("word"), "n")
    ends = training.count()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = total[0] + ends, total[1] + (ends > 0)
    top = np.array(words.orderBy(F.desc("n"), "word").limit(frequent).collect(), dtype=np.int64).reshape(-1, 2)
    top = top[np.argsort(top[:, 0])]
    for r in counts.where("kind = 1").collect():
        seen[r["item"]] = r["n"]
    kinds = Classes.from_counts(seen, classes)
    weights = train(training.where("text is not null"), kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        keys, value = top[:, 0], np.log10(top[:, 1] + 1.0)
        for batch in slices(batches, "text", 1 << 19):
            n = batch.num_rows
            found = words_of(batch.column("text"))
            hashes, row = found.hashes.view(np.int64), np.repeat(np.arange(n), found.counts)
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            base = np.bincount(row[known], value[at[known]], n).astype(np.float64)
            rare = np.concatenate(([0], np.cumsum(np.bincount(row[~known], minlength=n)))).astype(np.int32)
            ids, first = pieces_of(batch.column("pieces"))
            x, text, _ = windows_of(kinds.of_piece[ids], first)
            own = np.concatenate(([0.0], np.cumsum(kinds.log_share[ids])))
            score = own[first[1:]] - own[first[:-1]]
            for a in range(0, len(x), 256):
                score += np.bincount(text[a:a + 256], log_probabilities(weights, x[a:a + 256]).sum(1, dtype=np.float64), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learned"), pa.array(found.counts + 1), pa.array(np.bincount(row[known], minlength=n)),
                 pa.array(base), pa.array(score / math.log(10)), pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~known]))],
                ["doc_id", "learned", "n_tokens", "n_known", "base", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stage(docs.mapInArrow(run, f"doc_id {kind}, learned boolean, n_tokens long, n_known long, base double, score double, rare array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    more = (scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_base")))
    zero = F.lit(0)
    return scored.join(more, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("n_known") + F.coalesce("more", zero) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + math.log10(ends + 1)
         - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"), "score")
