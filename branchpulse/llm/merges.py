"""Byte-pair merges of many words at once.

All words take their next merge in the same numpy step, which is several times faster
than merging word by word. Words of plain Latin letters, with a full stop or comma
after them or none, are merged here; the tokenizer's own library encodes the others.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa

from branchpulse.llm.lexicon import word_bytes
from branchpulse.llm.word_ids import WordEncoder

LONGEST = 40
_NONE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in shown else next(others)) for byte in range(256)]


class WordMerger:
    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        vocabulary, ending = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        self.last = np.array([vocabulary[c + ending] for c in byte_characters()], np.int64)
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.others = WordEncoder(definition, capacity=100_000)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and the number of ids of each."""
        letters, starts, lengths = word_bytes(words)
        runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        short = np.flatnonzero((lengths > 0) & (lengths <= LONGEST))
        plain = np.zeros(len(words), bool)
        for size in (6, 9, 12, 18, LONGEST):  # words of like length, so that little of the tables is empty
            rows = short[(lengths[short] <= size) & ~plain[short]]
            rows, symbols = self._symbols(letters, starts[rows], lengths[rows], rows, size)
            plain[rows] = True
            if len(rows):
                ids = self._merge(symbols)
                runs.append((rows, ids[ids >= 0], (ids >= 0).sum(1)))
        other = np.flatnonzero(~plain)
        if len(other):
            ids, at, count = self.others(words.take(pa.array(other)))
            runs.append((other, np.concatenate([ids[a:a + n] for a, n in zip(at, count)]), count))
        return _in_order(runs, len(words))

    def _symbols(self, letters, starts, lengths, rows, size):
        """Byte symbols of the plain words among the rows; -1 fills up."""
        place = np.arange(size)
        inside = place < lengths[:, None]
        table = np.where(inside, letters[np.minimum(starts[:, None] + place, len(letters) - 1)], 0).astype(np.int64)
        end = table[np.arange(len(rows)), lengths - 1]
        stopped = ((end == ord(".")) | (end == ord(","))) & (lengths > 1)
        table[stopped, lengths[stopped] - 1] = 0
        inside[stopped, lengths[stopped] - 1] = False
        # ASCII letters, and the letters that UTF-8 writes as 0xC3 and a second byte.
        second = np.zeros_like(inside)
        second[:, 1:] = table[:, :-1] == 0xC3
        upper = (table >= 65) & (table <= 90) | second & (table >= 0x80) & (table <= 0x9E)
        table[upper] += 32
        good = (table >= 97) & (table <= 122) | (table == 0xC3) | second & (table != 0xB7) & (table != 0x97) | ~inside
        # Multiplication signs lie among the letters: 0x97 has become 0xB7 above.
        keep = good.all(1)
        table, lengths, stopped, end, rows = table[keep], lengths[keep], stopped[keep], end[keep], rows[keep]
        symbols = np.where(table > 0, self.inner[table], -1)
        final = lengths - 1 - stopped
        at = np.arange(len(rows))
        symbols[at, final] = self.last[table[at, final]]
        symbols = np.concatenate([symbols, np.full((len(rows), 1), -1)], axis=1)
        # The stop is a word of its own: no merge spans it, as no merge begins with a word's end.
        symbols[at[stopped], lengths[stopped] - 1] = self.last[end[stopped]]
        return rows, symbols

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[found] == keys) & (left >= 0) & (right >= 0), self.order[found], _NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Make each word's best merge, leftmost first, until none is left."""
        done = symbols
        rows, ranks = np.arange(len(symbols)), self._ranks(symbols[:, :-1], symbols[:, 1:])
        place = np.arange(symbols.shape[1])
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            live = best < _NONE
            done[rows[~live]] = symbols[~live]
            if not live.any():
                return done
            rows, symbols, ranks, at, best = rows[live], symbols[live], ranks[live], at[live], best[live]
            n = np.arange(len(rows))
            after = place > at[:, None]
            symbols = np.take_along_axis(symbols, np.minimum(place + after, len(place) - 1), 1)
            symbols[:, -1] = -1
            symbols[n, at] = self.merged[best]
            ranks = np.take_along_axis(ranks, np.minimum(place[:-1] + after[:, :-1], len(place) - 2), 1)
            ranks[:, -1] = _NONE
            right = np.minimum(at + 1, len(place) - 1)
            inside = at < len(place) - 1
            ranks[n[inside], at[inside]] = self._ranks(symbols[n, at], symbols[n, right])[inside]
            before = at > 0
            ranks[n[before], at[before] - 1] = self._ranks(symbols[n, at - 1], symbols[n, at])[before]


def _in_order(runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Put runs of ids that belong to scattered rows into the order of the rows."""
    lengths = np.zeros(size, np.int64)
    for rows, _, count in runs:
        lengths[rows] = count
    starts = np.cumsum(lengths) - lengths
    ids = np.zeros(int(lengths.sum()), np.int32)
    for rows, values, count in runs:
        ends = np.cumsum(count)
        ids[np.repeat(starts[rows] - (ends - count), count) + np.arange(len(values))] = values
    return ids, lengths


@lru_cache(maxsize=1)
def worker_merger(definition: str) -> WordMerger:
    return WordMerger(definition)
