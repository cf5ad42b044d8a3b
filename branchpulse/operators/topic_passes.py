"""Passes of the topic model that keep every term's weights in memory.

Each text is one row of term numbers and counts. Tasks get the weights of all terms, so a
pass moves only what each task adds to the terms, never words or texts. A text's topic
shares follow from the weights of earlier passes. They are computed again from these and
stored only now and then, as with many topics they take more room than the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Added to the counts of each topic in a review, and of each term in a topic.
SHARE_PRIOR, TERM_PRIOR = 0.1, 0.01
# Terms times topics whose weights may be sent to every task (8 bytes each).
MAX_WEIGHTS = 8_000_000
# After this many passes the texts' shares are stored.
SHARES_STORED_EVERY = 5
# Words times topics that are worked on at once.
_AT_ONCE = 400_000


def _counted(words: pa.ListArray, known: pa.Array) -> list[pa.ListArray]:
    """Each list's different words as positions in ``known``, and their counts."""
    row = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    number = pc.fill_null(pc.index_in(words.flatten(), value_set=known), -1).to_numpy()
    found, n = np.unique(row[number >= 0] * len(known) + number[number >= 0], return_counts=True)
    offsets = pa.array(np.searchsorted(found, np.arange(len(words) + 1) * len(known)), pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (found % max(1, len(known)), n)]


def _number_words(texts: DataFrame, columns: list[str], terms: pa.Array) -> DataFrame:
    """(text, copies, <column>, <column>_n, ...): each column's different words as positions in ``terms``, and their counts."""
    sent = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [values for c in columns for values in _counted(batch.column(c), sent.value)]
            yield pa.RecordBatch.from_arrays([batch.column("copies"), *counted], names)

    names = ["copies", *(f"{c}{end}" for c in columns for end in ("", "_n"))]
    return texts.select("copies", *columns).mapInArrow(run, ", ".join(["copies long", *(f"{c} array<int>" for c in names[1:])]))


def _slices(ks: list[int]) -> list[slice]:
    """Where each model's topics stand among those of all models."""
    ends = np.cumsum(ks).tolist()
    return [slice(end - k, end) for k, end in zip(ks, ends, strict=True)]


def _split(weights: np.ndarray, shares: np.ndarray, ids: np.ndarray, n: np.ndarray, sizes: np.ndarray, models: list[slice]) -> np.ndarray:
    """How much of each word's count falls to each topic: one row per topic, one column per word."""
    parts = weights[:, ids] * np.repeat(shares, sizes, axis=1)
    for model in models:
        parts[model] *= n / parts[model].sum(axis=0)
    return parts


def _settled(batch: pa.RecordBatch, earlier: list[Broadcast], models: list[slice]) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """(rows, words, shares) for a few texts at a time, with the topic shares that ``earlier`` passes' weights give them."""
    topics = models[-1].stop
    ids, n = (batch.column(c).flatten().to_numpy() for c in ("words", "words_n"))
    ends = np.concatenate([[0], np.cumsum(np.diff(batch.column("words").offsets.to_numpy()))])
    stored = batch.column("shares").flatten().to_numpy().reshape(-1, topics).T if "shares" in batch.schema.names else np.ones((topics, batch.num_rows))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _AT_ONCE // topics, "right")) - 1)
        words, shares = slice(ends[start], ends[stop]), stored[:, start:stop]
        for sent in earlier:
            parts = _split(sent.value, shares, ids[words], n[words], np.diff(ends[start:stop + 1]), models)
            shares = np.add.reduceat(parts, ends[start:stop] - ends[start], axis=1) + SHARE_PRIOR
            for model in models:
                shares[model] /= shares[model].sum(axis=0)
        yield slice(start, stop), words, shares
        start = stop


@dataclass
class PackedFit:
    """Models fitted together: ``weights`` has a row per topic of every model and a column per term.

    ``texts`` have their words, and their shares where these were stored; the weights of the
    passes since then are in ``earlier``.
    """

    ks: list[int]
    terms: pa.Array
    weights: np.ndarray
    texts: DataFrame
    earlier: list[Broadcast]

    def term_table(self) -> DataFrame:
        """(term, p<k>_<topic>, ...): each topic's probability of each term."""
        names = [f"p{k}_{i}" for k in self.ks for i in range(k)]
        if not len(self.terms):
            return self.texts.sparkSession.createDataFrame([], ", ".join(["term string", *(f"{c} double" for c in names)]))
        return self.texts.sparkSession.createDataFrame(pa.table([self.terms, *map(pa.array, self.weights)], ["term", *names])).checkpoint()

    def held_words(self) -> DataFrame:
        """(weight, l<k>, ...): occurrences of each word in ``held`` and the logarithm of its probability in each model."""
        models, earlier = _slices(self.ks), self.earlier
        last = self.texts.sparkSession.sparkContext.broadcast(self.weights)
        names = ["weight", *(f"l{k}" for k in self.ks)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, n = (batch.column(c).flatten().to_numpy() for c in ("held", "held_n"))
                sizes, copies = np.diff(batch.column("held").offsets.to_numpy()), batch.column("copies").to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                for rows, _, shares in _settled(batch, earlier, models):
                    held = slice(ends[rows.start], ends[rows.stop])
                    found = last.value[:, ids[held]] * np.repeat(shares, sizes[rows], axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(n[held] * np.repeat(copies[rows], sizes[rows])),
                                                      *(pa.array(np.log(found[model].sum(axis=0))) for model in models)], names)

        return self.texts.mapInArrow(run, ", ".join(["weight long", *(f"{c} double" for c in names[1:])]))


def text_shares(tokenized: DataFrame, fit: PackedFit, steps: int) -> DataFrame:
    """(id, topic_probs): topic shares of each row's ``tokens``, settled in ``steps`` from equal shares on; zero without known tokens."""
    context = tokenized.sparkSession.sparkContext
    known, sent, models = context.broadcast(fit.terms), context.broadcast(fit.weights), _slices(fit.ks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = _counted(batch.column("tokens"), known.value)
            filled = np.flatnonzero(np.diff(words.offsets.to_numpy()))
            texts = pa.RecordBatch.from_arrays([words, n], ["words", "words_n"]).take(pa.array(filled))
            found = np.zeros((batch.num_rows, models[-1].stop))
            for rows, _, shares in _settled(texts, [sent] * steps, models):
                found[filled[rows]] = shares.T
            offsets = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], ["id", "topic_probs"])

    return tokenized.select("id", "tokens").mapInArrow(run, f"id {tokenized.schema['id'].dataType.simpleString()}, topic_probs array<double>")


def _store_shares(texts: DataFrame, earlier: list[Broadcast], models: list[slice]) -> DataFrame:
    """``texts`` with their current topic shares."""
    kept = [c for c in texts.columns if c != "shares"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shares = np.concatenate([shares.T for _, _, shares in _settled(batch, earlier, models)])
                offsets = pa.array(np.arange(len(shares) + 1) * shares.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.ListArray.from_arrays(offsets, pa.array(shares.ravel()))], [*kept, "shares"])

    schema = ", ".join(f"{c} {'long' if c == 'copies' else 'array<int>'}" for c in kept)
    return texts.mapInArrow(run, f"{schema}, shares array<double>").checkpoint()


def _term_sums(texts: DataFrame, earlier: list[Broadcast], weights: Broadcast, models: list[slice], n_terms: int) -> np.ndarray:
    """What falls to each topic from each term, over all texts."""
    topics = models[-1].stop
    names = [f"c{i}" for i in range(topics)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((topics, n_terms))
        for batch in batches:
            ids, n = (batch.column(c).flatten().to_numpy() for c in ("words", "words_n"))
            sizes, copies = np.diff(batch.column("words").offsets.to_numpy()), batch.column("copies").to_numpy()
            for rows, words, shares in _settled(batch, earlier, models):
                parts = _split(weights.value, shares, ids[words], n[words] * np.repeat(copies[rows], sizes[rows]), sizes[rows], models)
                for total, part in zip(sums, parts, strict=True):
                    np.add.at(total, ids[words], part)
        met = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), *(pa.array(total[met]) for total in sums)], ["term", *names])

    added = (texts.mapInArrow(run, ", ".join(["term int", *(f"{c} double" for c in names)]))
             .groupBy("term").agg(*(F.sum(c).alias(c) for c in names)).toArrow())
    sums = np.zeros((topics, n_terms))
    sums[:, added.column("term").to_numpy()] = [added.column(c).to_numpy() for c in names]
    return sums


def _anchored_counts(texts: DataFrame, uses: np.ndarray, noise: list[np.ndarray]) -> np.ndarray:
    """First counts of each topic: how often a term occurs in texts with the topic's anchor."""
    met = np.zeros((len(noise), len(uses)))
    for i in range(len(noise)):
        # The more of a term's texts hold an earlier anchor, the less it can start a topic of its own.
        anchor = int(np.argmax(uses * (1 - met.max(axis=0) / uses) ** 4))
        near = (texts.where(F.array_contains("words", anchor)).select("copies", F.explode("words").alias("term"))
                .groupBy("term").agg(F.sum("copies").alias("copies")).toArrow())
        met[i, near.column("term").to_numpy()] = near.column("copies").to_numpy()
    return np.array([uses * (0.01 + extra + own / uses) for extra, own in zip(noise, met, strict=True)])


def fit_packed(texts: DataFrame, ks: list[int], passes: int, seed: int) -> PackedFit | None:
    """Fit one model for each number of topics in ``ks`` to rows of (copies, words), all in the same passes.

    A column ``held`` may have words that take no part. None if there are too many terms to
    keep all their weights in memory.
    """
    vocabulary = texts.select("copies", F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.sum("copies").alias("uses")).checkpoint()
    n_terms = vocabulary.count()
    if n_terms * sum(ks) > MAX_WEIGHTS:
        return None
    noise = [(F.pmod(F.xxhash64("term", F.lit(seed + i)), F.lit(1000)) / 1e5).alias(f"noise{i}") for i in range(max(ks))]
    known = vocabulary.select("term", "uses", *noise).orderBy("term").toArrow()
    terms = known.column("term").combine_chunks()
    models = _slices(ks)
    if not n_terms:
        return PackedFit(ks, terms, np.zeros((sum(ks), 0)), texts.limit(0), [])
    columns = [c for c in ("words", "held") if c in texts.columns]
    packed = _number_words(texts, columns, terms).where(F.size("words") > 0).checkpoint()
    first = _anchored_counts(packed, known.column("uses").to_numpy(), [known.column(f"noise{i}").to_numpy() for i in range(max(ks))])
    counts = np.concatenate([first[:k] for k in ks])
    earlier = []
    for done in range(passes + 1):
        weights = (counts + TERM_PRIOR) / (counts.sum(axis=1, keepdims=True) + n_terms * TERM_PRIOR)
        if done == passes:
            return PackedFit(ks, terms, weights, packed, earlier)
        if len(earlier) == SHARES_STORED_EVERY:
            packed, earlier = _store_shares(packed, earlier, models), []
        sent = texts.sparkSession.sparkContext.broadcast(weights)
        counts = _term_sums(packed, earlier, sent, models, n_terms)
        earlier = [*earlier, sent]
