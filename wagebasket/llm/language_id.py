"""Language of texts by a bidirectional gated recurrent network over their bytes.

The network labels every byte; a document's probabilities are the mean over all of its bytes. It is trained
here in numpy by backpropagation through time, on a bounded sample of windows from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.numeric import keep_freed_memory
from wagebasket.llm.sampling import lowest_hashes
from wagebasket.llm.words import slices

UNKNOWN = "und"


@dataclass
class Network:
    """Weights for each direction: ``inputs`` (gates by byte), ``recurrent`` (gates by state), ``output``.

    The gates are update, reset and candidate, one below the other. Byte 0 stands for the end of a text.
    """

    labels: list[str]
    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: list[np.ndarray]
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, *self.output, self.bias]


def _new_network(labels: Sequence[str], hidden: int, rng: np.random.Generator) -> Network:
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return Network(list(labels), [draw(3 * hidden, 256, scale=0.3) for _ in range(2)],
                   [draw(3 * hidden, hidden, scale=hidden**-0.5) for _ in range(2)],
                   [draw(len(labels), hidden, scale=0.1) for _ in range(2)], np.zeros(len(labels), np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, np.float32(0.5), out=x)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


def _step(x: np.ndarray, h: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """One byte of every column: the new state, the gates, the candidate and its recurrent part."""
    size = len(h)
    back = recurrent @ h
    gates = _sigmoid(x[: 2 * size] + back[: 2 * size])
    update, reset, part = gates[:size], gates[size:], back[2 * size:]
    candidate = reset * part
    candidate += x[2 * size:]
    np.tanh(candidate, out=candidate)
    new = h - candidate
    new *= update
    new += candidate
    return new, update, reset, candidate, part


def position_scores(net: Network, x: np.ndarray) -> np.ndarray:
    """Label scores of every byte of ``x`` (bytes by rows), shaped bytes by labels by rows."""
    scores = np.empty((len(x), len(net.labels), x.shape[1]), dtype=np.float32)
    scores[:] = net.bias[:, None]
    for inputs, recurrent, output, order in zip(net.inputs, net.recurrent, net.output, (1, -1)):
        h = np.zeros((recurrent.shape[1], x.shape[1]), dtype=np.float32)
        for t in range(len(x))[::order]:
            h = _step(inputs.take(x[t], 1), h, recurrent)[0]
            scores[t] += output @ h
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of the labels, which are the second axis."""
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def _gradients(net: Network, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all bytes before the end, in the order of ``weights``."""
    error = _softmax(position_scores(net, x))
    error[:, y, np.arange(len(y))] -= 1
    error *= (x > 0)[:, None] / np.float32(max(1, int((x > 0).sum())))
    found: tuple[list, list, list] = ([], [], [])
    for inputs, recurrent, output, order in zip(net.inputs, net.recurrent, net.output, (1, -1)):
        size, steps = recurrent.shape[1], range(len(x))[::order]
        h, kept = np.zeros((size, x.shape[1]), np.float32), []
        for t in steps:
            new, *parts = _step(inputs.take(x[t], 1), h, recurrent)
            kept.append((h, new, *parts))
            h = new
        d_rec, d_out, d_h = np.zeros_like(recurrent), np.zeros_like(output), np.zeros_like(h)
        d_x = np.empty((len(x), 3 * size, x.shape[1]), np.float32)
        for t, (h, new, update, reset, candidate, part) in zip(reversed(steps), reversed(kept)):
            d_out += error[t] @ new.T
            d_h = d_h + output.T @ error[t]
            d_c = d_h * (1 - update) * (1 - candidate**2)
            d_z = d_h * (h - candidate) * update * (1 - update)
            d_r = d_c * part * reset * (1 - reset)
            d_back = np.vstack((d_z, d_r, d_c * reset))
            d_x[t] = np.vstack((d_z, d_r, d_c))
            d_rec += d_back @ h.T
            d_h = d_h * update + recurrent.T @ d_back
        d_in = np.zeros_like(inputs)
        by_code = np.argsort(x, axis=None, kind="stable")
        codes, first = np.unique(x.reshape(-1)[by_code], return_index=True)
        d_in[:, codes] = np.add.reduceat(d_x.transpose(1, 0, 2).reshape(3 * size, -1)[:, by_code], first, axis=1)
        for each, value in zip(found, (d_in, d_rec, d_out)):
            each.append(value)
    return [*found[0], *found[1], *found[2], error.sum((0, 2))]


def train(texts: Sequence[str], labels: Sequence[str], hidden: int = 8, length: int = 64, steps: int = 160,
          batch: int = 256, rate: float = 0.02) -> Network:
    """Fit a network to short labelled texts, of which the first ``length`` bytes count; labels weigh alike."""
    rng = np.random.default_rng(3)
    names = sorted(set(labels))
    net = _new_network(names, hidden, rng)
    x = np.zeros((len(texts), length), np.uint8)
    for row, text in zip(x, texts):
        raw = np.frombuffer(text.encode()[:length], np.uint8)
        row[: len(raw)] = raw
    y = np.searchsorted(names, labels)
    rows = [np.flatnonzero(y == k) for k in range(len(names))]
    mean, square = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(r, -(-batch // len(names))) for r in rows])
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(net.weights, _gradients(net, x[pick].T, y[pick]), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (now * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def document_probabilities(net: Network, texts: pa.Array, length: int = 128, rows: int = 2048) -> np.ndarray:
    """Mean label probabilities over all bytes of each text, in runs of ``length`` bytes; zeros for none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset:]
    raw = np.frombuffer(data or b"", np.uint8)
    size = np.diff(bounds)
    runs = -(-size // length)
    text = np.repeat(np.arange(len(texts)), runs)
    start = bounds[:-1][text] + (np.arange(len(text)) - (np.cumsum(runs) - runs)[text]) * length
    total = np.zeros((len(texts), len(net.labels)))
    for a in range(0, len(text), rows):
        at = start[a:a + rows] + np.arange(length)[:, None]
        inside = at < bounds[1:][text[a:a + rows]]
        x = np.where(inside, raw[np.minimum(at, len(raw) - 1)], 0)
        p = np.einsum("tln,tn->ln", _softmax(position_scores(net, x)), inside.astype(np.float32))
        for k, each in enumerate(p):
            total[:, k] += np.bincount(text[a:a + rows], each, len(texts))
    return total / np.maximum(size, 1)[:, None]


def training_windows(docs: DataFrame, per_language: int, windows: int, length: int) -> DataFrame:
    """Windows of ``length`` characters from all over up to ``per_language`` texts of each language, (text, lang).

    The texts are those with the smallest hashes. Only windows are shuffled, never whole texts.
    """
    some = lowest_hashes(docs.where("lang is not null and length(text) > 0"), ["doc_id", "text"], per_language, ["lang"])
    start = lambda k: F.pmod(F.xxhash64("hash", k), F.greatest(F.length("text") - length, F.lit(0)) + 1).cast("int") + 1
    cut = F.transform(F.sequence(F.lit(1), F.lit(windows)), lambda k: F.substring(F.col("text"), start(k), F.lit(length)))
    return (some.select("lang", "hash", cut.alias("cut")).dropDuplicates(["lang", "hash"])
            .orderBy("lang", "hash").select(F.explode("cut").alias("text"), "lang"))


def predict_languages(docs: DataFrame, learn: Column, per_language: int = 800, windows: int = 6) -> DataFrame:
    """The language of every text, learned from the rows for which ``learn`` holds.

    ``docs`` has doc_id, text and lang; at most ``per_language`` texts of each language, with ``windows``
    windows of 64 characters each, train the network. Returns all columns of ``docs`` with lang_pred and
    score, the mean probability over all bytes; existing columns of these names are replaced.

    Null texts and texts without a letter are ``und`` with score 0; so is everything if nothing is labelled.
    Repeated rows are judged alike.
    """
    sample = training_windows(docs.where(learn).select("doc_id", "text", "lang"), per_language, windows, 64).collect()
    net = train([r.text for r in sample], [r.lang for r in sample]) if sample else None
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        for batch in slices(batches, "text"):
            spoken = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
            names, score = np.full(len(spoken), UNKNOWN, dtype=object), np.zeros(len(spoken))
            if net and spoken.any():
                p = document_probabilities(net, batch.column("text").filter(pa.array(spoken)))
                names[spoken], score[spoken] = np.array(net.labels, dtype=object)[p.argmax(1)], p.max(1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))],
                [*rest, "lang_pred", "score"])

    schema = docs.select(*rest).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*rest, letters.alias("_letters")).mapInArrow(run, schema)
