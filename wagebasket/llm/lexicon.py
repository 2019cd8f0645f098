"""A word list as a minimal acyclic transducer in one flat file, which all tasks of a machine map into memory.

Words with the same ending share the states that read it. Each arc carries a number; the numbers on a word's way add
up to its place in the sorted list, where its output lies. Many words are looked up at once, byte by byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from wagebasket.session import shared_dir
from wagebasket.storage.tables import filesystem


class Lexicon:
    """Words with a list of ids each, read from the array that ``compile_words`` makes."""

    def __init__(self, data: np.ndarray):
        arcs, words = int(data[0]), int(data[1])
        self.keys, self.targets, self.numbers = data[2:2 + 3 * arcs].reshape(3, arcs)
        self.first = data[2 + 3 * arcs:3 + 3 * arcs + words]
        self.ids = data[3 + 3 * arcs + words:]

    def find(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of each span of ``raw`` in the list of words, or -1."""
        found = np.full(len(start), -1, dtype=np.int64)
        going = np.flatnonzero(end > start)
        state, place = np.zeros(len(going), dtype=np.int32), np.zeros(len(going), dtype=np.int64)
        depth = 0
        while len(going) and len(self.keys):
            key = state * 256 + raw[start[going] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            going, at, place = going[known], at[known], place[known]
            place = place + self.numbers[at]
            depth += 1
            done = start[going] + depth == end[going]
            accepted = done & (self.targets[at] % 2 == 1)
            found[going[accepted]] = place[accepted]
            going, state, place = going[~done], self.targets[at][~done] // 2, place[~done]
        return found


def compile_words(words: Sequence[bytes], lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The transducer of ``words`` (sorted, distinct, not empty), whose ids follow each other in ``ids``.

    A state is stored once its last arc is known, unless an equal one is stored already. Each word's first states are
    those of the word before it, as far as the two begin alike. Arcs hold state * 256 + byte, and twice the target
    plus one if a word may end there.
    """
    stored: dict[tuple, int] = {}
    below: list[int] = []  # by stored state: how many words end in or after it
    open_states: list[list] = [[False, []]]  # along the last word: whether a word ends there, and finished arcs

    def close(depth: int, word: bytes) -> None:
        while len(open_states) > depth + 1:
            ends, arcs = open_states.pop()
            key = (ends, tuple(arcs))
            state = stored.setdefault(key, len(stored) + 1)
            if state > len(below):
                below.append(ends + sum(below[t - 1] for _, t, _ in arcs))
            open_states[-1][1].append((word[len(open_states) - 1], state, ends))

    last = b""
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(same, last)
        open_states.extend([False, []] for _ in word[same:])
        open_states[-1][0] = True
        last = word
    close(0, last)
    table = []
    for state, (ends, arcs) in enumerate([(False, tuple(open_states[0][1])), *stored]):
        number = int(ends)
        for byte, target, accepts in arcs:
            table.append((state * 256 + byte, 2 * target + accepts, number))
            number += below[target - 1]
    arcs = np.array(table, dtype=np.int32).reshape(-1, 3).T
    first = np.concatenate(([0], np.cumsum(lengths)))
    return np.concatenate([[arcs.shape[1], len(words)], arcs.ravel(), first, ids]).astype(np.int32)


def share(spark: SparkSession, data: np.ndarray) -> str:
    """Put ``data`` into a file that Spark copies to every machine once; returns its name for ``mapped``."""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{shared_dir(spark)}/wagebasket/{name}"
    fs, place, _ = filesystem(spark, path)
    out = fs.create(place)
    out.write(bytearray(data.tobytes()))
    out.close()
    spark.sparkContext.addFile(path)
    return name


def mapped(name: str) -> Lexicon:
    """The lexicon of a shared file, mapped into memory, so that tasks on one machine hold it once."""
    return Lexicon(np.memmap(SparkFiles.get(name), dtype=np.int32, mode="r"))
