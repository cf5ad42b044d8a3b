"""Token ids of whole texts, worked out once for each distinct word.

White space always ends a word of the tokenizer used here, so the ids of a text are
the ids of its white-space separated pieces, one after the other. Text repeats its
words, so encoding distinct pieces and putting texts together from them is several
times faster than encoding texts, with the same ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
SLICE_BYTES = 4 << 20
# Encoding call sizes: pieces are handed to the tokenizer in groups of about this many bytes.
CALL_BYTES = 64 << 10
# A control character that stands alone is one token; it shows where a word ends.
MARK = b" \x01 "


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition, read by the Spark driver and sent with the tasks (about 2 MB).

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes of text each; a longer text has a range of its own."""
    return size_slices(pc.binary_length(texts), limit)


def size_slices(sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to about ``limit`` each; a larger row has a range of its own."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the runs ``values[start:start + length]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class WordEncoder:
    """Encodes distinct words and remembers them, up to ``capacity`` words, then starts afresh."""

    def __init__(self, definition: str, capacity: int = 700_000):
        self.tokenizer = load_tokenizer(definition)
        self.capacity = capacity
        self.mark = self._ids(MARK)[0]
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all known words, and where the run of each given word starts and how long it is."""
        if len(self.rows) + len(words) > self.capacity:
            self._clear()
        keys = words.cast(pa.binary()).to_pylist()
        get = self.rows.get
        rows = np.fromiter((get(key, -1) for key in keys), np.int64, len(keys))
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            first = len(self.rows)
            new = [keys[i] for i in missing]
            self.rows.update(zip(new, range(first, first + len(new))))
            rows[missing] = np.arange(first, first + len(new))
            ids, lengths = self._encode(new)
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return self.ids, self.ends[rows], self.ends[rows + 1] - self.ends[rows]

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in calls of about equal bytes, each call one text with a mark after every word."""
        sizes = np.cumsum([len(word) + 1 for word in words])
        cuts = np.flatnonzero(np.diff(sizes // CALL_BYTES)) + 1
        ids, lengths = [], []
        for start, stop in zip([0, *cuts], [*cuts, len(words)]):
            call = b"".join(word + MARK for word in words[start:stop])
            if call.count(MARK[1:2]) > stop - start:  # a word holds the mark itself
                own = [self._ids(word) for word in words[start:stop]]
                ids.extend(own)
                lengths.append(np.array([len(x) for x in own]))
                continue
            found = self._ids(call)
            marks = np.flatnonzero(found == self.mark)
            ids.append(np.delete(found, marks))
            lengths.append(np.diff(marks, prepend=-1) - 1)
        return np.concatenate(ids), np.concatenate(lengths)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, np.int32)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(definition)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word limits of each text, each word's number among the distinct words, and those words."""
    pieces = pc.ascii_split_whitespace(texts)
    distinct = pieces.flatten().dictionary_encode()
    limits = pieces.offsets.to_numpy().astype(np.int64)
    return limits - limits[0], distinct.indices.to_numpy(), distinct.dictionary


def sums_between(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sum of the values from each limit to the next."""
    return np.diff(np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])[limits])


def encode_texts(texts: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, and the number of ids of each text."""
    limits, word, distinct = split_words(texts)
    ids, starts, lengths = encoder(distinct)
    return take_runs(ids, starts[word], lengths[word]), sums_between(lengths[word], limits)
