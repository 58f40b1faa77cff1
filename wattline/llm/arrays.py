"""Numpy helpers for groups of unequal length held in flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup a stream sorted by the integer column ``key`` into tables of whole groups.

    Memory holds one batch and the group that spans its end, never a whole partition.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def unite(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of every pair (left, right); ``labels`` holds each item's smallest member."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


class WordTable(dict):
    """Ids of words, encoded once for each distinct word and kept in one flat array.

    ``encode`` turns a list of new words into (ids of all words, number of ids per word).
    The table is emptied once it holds ``limit`` words, so its memory is bounded.  Kept in a
    Python worker, it serves all tasks that the worker runs.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000) -> None:
        super().__init__()
        self.encode, self.limit = encode, limit
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list = []
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def of_texts(self, texts: Iterable, split: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text's words in order, and the number of ids per text."""
        if len(self) > self.limit:
            self._reset()
        places, counts = [], []
        for text in texts:
            words = split(text)
            places.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        if self.new:
            ids, lengths = self.encode(self.new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32, copy=False)])
            self.new = []
        words = np.concatenate([*places, np.zeros(0, np.int64)])
        lengths = self.lengths[words]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(np.array(counts, np.int64))
        return self.ids[spans(self.starts[words], lengths)], total[ends] - total[ends - np.array(counts, np.int64)]
