"""A dictionary of words as a minimal acyclic transducer in one memory-mapped file.

Words that end alike share their last states. Each edge carries how many words of the
dictionary come before it, so the numbers along a word's path add up to its place in
sorted order, and that place leads to the word's token ids.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_SECTIONS = 6  # edge keys, targets and skipped words; final states; limits of the id runs; ids


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The transducer of words and their ids, as the content of a file."""
    words = sorted(entries)
    shared: dict[tuple, int] = {}
    below: list[int] = []  # words that end in or below each state

    def state(low: int, high: int, depth: int) -> int:
        final = low < high and len(words[low]) == depth
        low += final
        edges, count = [], int(final)
        while low < high:
            byte, end = words[low][depth], low + 1
            while end < high and words[end][depth] == byte:
                end += 1
            edges.append((byte, state(low, end, depth + 1), count))
            count += end - low
            low = end
        number = shared.setdefault((final, tuple(edges)), len(shared))
        if number == len(below):
            below.append(count)
        return number

    start = state(0, len(words), 0)
    edges = np.array(sorted((number * 256 + byte, target, skipped) for (_, out), number in shared.items()
                            for byte, target, skipped in out), np.int64).reshape(-1, 3)
    final = np.zeros(len(shared) + 1, np.int64)
    final[[number for (is_final, _), number in shared.items() if is_final]] = 1
    final[-1] = start
    runs = [entries[word] for word in words]
    sections = [*edges.T, final, np.cumsum([0, *map(len, runs)]), np.array([i for run in runs for i in run], np.int64)]
    return np.concatenate([np.array([len(s) for s in sections]), *sections]).astype("<i8").tobytes()


class Lexicon:
    """Reads a compiled dictionary; the file's pages are shared by all workers of a machine."""

    def __init__(self, path: str):
        data = np.memmap(path, "<i8", "r")
        ends = _SECTIONS + np.cumsum(data[:_SECTIONS])
        self.keys, self.targets, self.skipped, final, self.limits, self.ids = (
            data[end - size:end] for end, size in zip(ends, data[:_SECTIONS]))
        self.final, self.start = final[:-1], int(final[-1])

    def find(self, words: pa.Array) -> np.ndarray:
        """Each word's number in the dictionary, or -1; all words take one step at a time."""
        letters, offsets, lengths = word_bytes(words)
        number = np.zeros(len(words), np.int64)
        found = np.full(len(words), -1, np.int64)
        rows, states, depth = np.arange(len(words)), np.full(len(words), self.start), 0
        while len(rows):
            ended = lengths[rows] == depth
            hits = ended & (self.final[states] == 1)
            found[rows[hits]] = number[rows[hits]]
            rows, states = rows[~ended], states[~ended]
            if not len(rows) or not len(self.keys):
                break
            keys = states * 256 + letters[offsets[rows] + depth]
            edges = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[edges] == keys
            rows, edges = rows[known], edges[known]
            number[rows] += self.skipped[edges]
            states = self.targets[edges]
            depth += 1
        return found


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of an array of words, and where each word starts and how long it is."""
    _, offsets, letters = words.cast(pa.large_binary()).buffers()
    limits = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    return np.frombuffer(letters or b"", np.uint8), limits[:-1], np.diff(limits)


@lru_cache(maxsize=2)
def open_lexicon(path: str) -> Lexicon:
    return Lexicon(path)
