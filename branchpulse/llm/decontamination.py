"""Find documents that hold benchmark items, word for word or paraphrased.

Passages of all documents are compared with the benchmark's items in latent semantic
spaces: randomised singular value decompositions of TF-IDF passages, one for each part of
the benchmark. What comes close is checked for the longest common subsequence of words
and for the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.word_ids import byte_slices, size_slices, split_words
from branchpulse.sources.tables import read_table

PASSAGE_WORDS, STEP_WORDS = 32, 16
RANK, EXTRA = 256, 10
# A latent space can't tell more item passages apart than it has dimensions, so this many share one.
PART_PASSAGES = 240
# A space gets more dimensions until it holds this share of each item passage's length.
MIN_LENGTH = 0.8
# Workers hold the spaces of about this many item passages at a time.
SEARCH_PASSAGES = 16 * PART_PASSAGES
# Workers add up products of pairs of terms for latent spaces with about this many pairs at a time, in 8 bytes each.
FIT_PAIRS = 12_000_000
# Rows of these products that travel together.
BAND = 64
# Each worker holds the benchmark's words; a larger one is searched for in parts of about this size.
MAX_BENCHMARK_BYTES = 64 << 20
MIN_COSINE = 0.4
# An item is present if this share of its words is there in order; from the lower share on, if its answer is too.
SHARE, SHARE_WITH_ANSWER = 0.8, 0.5


def normal_words(words: pa.Array) -> pa.Array:
    """Lower case, without anything but letters and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{N}]+", "")


@dataclass
class Item:
    item_id: int
    terms: np.ndarray
    masks: dict[int, int]
    answer: list[int]

    def passages(self) -> list[np.ndarray]:
        """Terms of passages that cover the item, as long as those of documents, so that a copy of any stretch is like one of them."""
        count = -(-len(self.terms) // PASSAGE_WORDS)
        starts = np.linspace(0, max(0, len(self.terms) - PASSAGE_WORDS), count).astype(int)
        return [self.terms[start:start + PASSAGE_WORDS] for start in starts]


class Benchmark:
    """Items as sequences of term numbers; the vocabulary is that of the benchmark, as other words can't match."""

    def __init__(self, rows: list[tuple[int, str]]):
        texts = pa.array([text for _, text in rows], pa.string())
        limits, word, distinct = split_words(texts)
        self.vocabulary = pc.unique(normal_words(distinct)).filter(pc.not_equal(pc.unique(normal_words(distinct)), ""))
        number = self.numbers(distinct)
        self.items = []
        for (item_id, text), start, stop in zip(rows, limits, limits[1:]):
            terms = number[word[start:stop]]
            terms = terms[terms >= 0]
            masks: dict[int, int] = {}
            for i, term in enumerate(terms.tolist()):
                masks[term] = masks.get(term, 0) | 1 << i
            # The last line answers what the lines before it ask.
            last = pa.array(text.strip().rsplit("\n", 1)[-1].split(), pa.string())
            answer = [t for t in self.numbers(last).tolist() if t >= 0]
            if len(terms):
                self.items.append(Item(item_id, terms, masks, answer))

    def numbers(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(normal_words(words), value_set=self.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word limits of each text, and the term number of each word (-1: not in the benchmark)."""
        limits, word, distinct = split_words(texts)
        return limits, self.numbers(distinct)[word]

    def pack(self, texts: pa.Array) -> pa.Array:
        """The term numbers of each text as bytes."""
        limits, term = self.read(texts)
        numbers = term.astype(self.packed_type())
        return pa.array([numbers[start:stop].tobytes() for start, stop in zip(limits, limits[1:])], pa.binary())

    def unpack(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What ``read`` gives, from packed term numbers."""
        term = np.frombuffer(b"".join(terms.to_pylist()), self.packed_type())
        sizes = pc.binary_length(terms).to_numpy(zero_copy_only=False).astype(np.int64) // term.itemsize
        return np.concatenate([[0], np.cumsum(sizes)]), term

    def packed_type(self) -> type:
        return np.int16 if len(self.vocabulary) < 1 << 15 else np.int32


def number_terms(docs: DataFrame, benchmark) -> DataFrame:
    """(doc_id, terms): whole texts as packed numbers of the benchmark's terms, so that each text is split into words once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for start, stop in byte_slices(texts, 4 << 20):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), benchmark.value.pack(texts.slice(start, stop - start))],
                                                 names=["doc_id", "terms"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, terms binary")


def inverse_frequencies(docs: DataFrame, benchmark, size: int) -> np.ndarray:
    """Logarithm of the number of documents over the number that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = np.zeros(size, np.int64), 0
        for batch in batches:
            terms = batch.column(0)
            for start, stop in byte_slices(terms, 1 << 20):
                limits, term = benchmark.value.unpack(terms.slice(start, stop - start))
                for low in range(0, stop - start, 500):
                    part = limits[low:low + 501]
                    own = term[part[0]:part[-1]]
                    doc = np.repeat(np.arange(len(part) - 1), np.diff(part))
                    present = np.zeros((len(part) - 1, size + 1), bool)
                    present[doc, own] = True
                    held += present[:, :size].sum(0)
                seen += stop - start
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, -1)), pa.array(np.append(held[terms], seen))], names=["term", "n"])

    counts = docs.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(size + 1)
    held[counts["term"]] = counts["n"]
    return np.log((held[-1] + 1) / (held[:-1] + 0.5)).clip(min=0.01)


def add_products(total: np.ndarray, limits: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
    """Add the products of each two terms' values in every passage, as TF-IDF rows of length 1 but for the terms' weights.

    Only pairs with the smaller term first are kept, and a term's product with itself counts half, so the whole is
    ``total`` plus its transpose. A passage is two neighbouring blocks of STEP_WORDS words, so words a block or less
    apart meet in it, and words of the same block in two passages.
    """
    lengths = np.diff(limits)
    # A short text's passage has an empty second block. No passage starts at a text's last block.
    blocks = np.maximum(2, -(-lengths // STEP_WORDS))
    ends = np.cumsum(blocks)
    block = np.repeat(ends - blocks, lengths) + (np.arange(len(term)) - np.repeat(limits[:-1], lengths)) // STEP_WORDS
    own = term >= 0
    term, block = term[own].astype(np.int64), block[own]
    size = 2 * int(blocks.sum()) + 2
    # How many words from each one on stand in its block or the next.
    reach = np.searchsorted(block, block + 1, side="right") - np.arange(len(block))
    # Two blocks' numbers add up to an even number if they are the same, to an odd one if they are neighbours.
    squares = np.zeros(size)
    pairs = []
    for shift in range(2 * STEP_WORDS):
        near = np.flatnonzero(reach > shift)
        one, other, place = term[near], term[near + shift], block[near] + block[near + shift]
        pairs.append((np.minimum(one, other) * len(weight) + np.maximum(one, other), place))
        same = np.flatnonzero(one == other)
        squares += np.bincount(place[same], weight[one[same]].astype(np.float64) ** 2 * (2 if shift else 1), size)
    # A passage holds its two blocks and what they have in common.
    length = squares[:-2:2] + squares[1:-2:2] + squares[2::2]
    scale = np.divide(1, length, out=np.zeros(len(length)), where=length > 0)
    scale[ends - 1] = 0
    factor = np.zeros(size)
    factor[1:-2:2] = scale
    factor[:-2:2] = scale
    factor[2:-2:2] += scale[:-1]
    for shift, (pair, place) in enumerate(pairs):
        np.add.at(total.reshape(-1), pair, factor[place] if shift else factor[place] / 2)


def term_products(docs: DataFrame, benchmark, parts: list[Part]) -> DataFrame:
    """(part, start, cells): for each part, the products of its terms' values over all documents' passages, in bands of rows."""
    sent = docs.sparkSession.sparkContext.broadcast([(part.number, part.weight) for part in parts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(weight), len(weight))) for _, weight in sent.value]
        for batch in batches:
            terms = batch.column(0)
            for start, stop in byte_slices(terms, 1 << 18):
                limits, term = benchmark.value.unpack(terms.slice(start, stop - start))
                for total, (number, weight) in zip(totals, sent.value):
                    add_products(total, limits, number[term], weight)
        for part, (total, (_, weight)) in enumerate(zip(totals, sent.value)):
            for start in range(0, len(weight), BAND):
                cells = (total[start:start + BAND] + total[:, start:start + BAND].T) * weight[start:start + BAND, None] * weight
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([start]), pa.array([cells.astype(np.float32).tobytes()], pa.binary())],
                                                 names=["part", "start", "cells"])

    def add(bands: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(cells.as_buffer(), np.float32).astype(np.float64) for cells in bands["cells"])
        return bands.slice(0, 1).set_column(2, "cells", pa.array([total.astype(np.float32).tobytes()], pa.binary()))

    schema = "part long, start long, cells binary"
    # One task per core, as each of them sends all pairs.
    return (docs.select("terms").coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, schema)
            .groupBy("part", "start").applyInArrow(add, schema))


class Part:
    """Passages of items that share a latent space, over the terms that they use."""

    def __init__(self, passages: list[tuple[Item, np.ndarray]], weight: np.ndarray):
        self.items, self.terms = zip(*passages)
        own = np.unique(np.concatenate(self.terms))
        # The last place is for words outside the benchmark, which have the number -1.
        self.number = np.full(len(weight) + 1, -1, np.int32)
        self.number[own] = np.arange(len(own))
        self.weight = weight[own]

    def vectors(self) -> np.ndarray:
        """TF-IDF rows of length 1 of the items' passages."""
        rows = np.zeros((len(self.items), len(self.weight)), np.float32)
        for row, terms in zip(rows, self.terms):
            np.add.at(row, self.number[terms], 1)
        rows *= self.weight
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def fit(self, products: DataFrame) -> Part:
        """Work out how close each term brings a document's passage to each of the items'."""
        items = self.vectors()
        space = latent_space(products, items)
        latent = items @ space
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        closeness = (space * self.weight[:, None]) @ latent.T
        self.closeness = np.vstack([closeness, np.zeros((1, len(items)))]).astype(np.float32)
        # The most that a word can add to a passage's closeness to any item.
        self.most = self.closeness.max(1).clip(min=0).astype(np.float64)
        self.squares = np.append(self.weight, 0).astype(np.float64) ** 2
        return self


def latent_space(products: DataFrame, items: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Singular vectors (terms x rank or more) of all documents' and the items' passages.

    Both collections count alike, whatever their sizes. Tasks multiply bands of the ``products`` of
    the documents' terms with a thin matrix, so only thin matrices travel; two such rounds give the
    vectors. What they lack of an item's passage is added, so that its own text is always close to it.
    """

    def times_covariance(thin: np.ndarray) -> np.ndarray:
        sent = products.sparkSession.sparkContext.broadcast(thin)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, cells in zip(batch.column(0), batch.column(1)):
                    band = np.frombuffer(cells.as_buffer(), np.float32).reshape(-1, len(sent.value))
                    # Passages have length 1, so the whole diagonal adds up to their number.
                    passages = float(np.trace(band, start.as_py(), dtype=np.float64))
                    yield pa.RecordBatch.from_arrays([pa.array([start.as_py()]), pa.array([(band @ sent.value).tobytes()], pa.binary()), pa.array([passages])],
                                                     names=["start", "total", "n"])

        bands = sorted(products.select("start", "cells").mapInArrow(run, "start long, total binary, n double").collect())
        documents = np.frombuffer(b"".join(band["total"] for band in bands), np.float32).reshape(thin.shape)
        return documents / max(1, sum(band["n"] for band in bands)) + items.T @ (items @ thin) / len(items)

    terms = items.shape[1]
    start = np.random.default_rng(5).normal(size=(terms, min(terms, rank + EXTRA))).astype(np.float32)
    basis = np.linalg.qr(times_covariance(start))[0].astype(np.float32)
    values, vectors = np.linalg.eigh(basis.T @ times_covariance(basis))
    space = (basis @ vectors[:, np.argsort(-values)[:rank]]).astype(np.float32)
    lacking = items[np.linalg.norm(items @ space, axis=1) < MIN_LENGTH]
    rest = lacking - lacking @ space @ space.T
    return np.hstack([space, np.linalg.qr(rest.T)[0]]).astype(np.float32)


def common_words(item: Item, terms: list[int]) -> int:
    """Length of the longest common subsequence, all of the item's places in one step per word."""
    row = full = (1 << len(item.terms)) - 1
    for term in terms:
        match = row & item.masks.get(term, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return len(item.terms) - row.bit_count()


def holds_in_order(terms: list[int], wanted: list[int]) -> bool:
    """Whether ``wanted`` stands in ``terms`` without a gap; nothing stands nowhere."""
    size = len(wanted)
    return size > 0 and any(terms[i:i + size] == wanted for i in range(len(terms) - size + 1))


def search(parts: list[Part], limits: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int, float, float, bool]]:
    """(row, item, cosine, share of the item's words in order, answer present) for every item found."""
    counts = np.maximum(1, -(-(np.diff(limits) - STEP_WORDS) // STEP_WORDS)) * (np.diff(limits) > 0)
    row = np.repeat(np.arange(len(counts)), counts)
    starts = limits[row] + STEP_WORDS * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    ends = np.minimum(starts + PASSAGE_WORDS, limits[row + 1])
    # The best passage of those that are enough to report the item.
    best: dict[tuple[int, int], tuple[float, float, bool]] = {}
    for part in parts:
        own = part.number[term]
        total = lambda values: np.concatenate([[0.0], np.cumsum(values[own])])
        squares, most = total(part.squares), total(part.most)
        norm = np.sqrt(np.maximum(squares[ends] - squares[starts], 1e-9))
        near = np.flatnonzero(most[ends] - most[starts] >= MIN_COSINE * norm)
        # Words that the part's items don't have add nothing.
        known = np.concatenate([[0], np.cumsum(own >= 0)])
        firsts, lasts, own = known[starts], known[ends], own[own >= 0]
        for low in range(0, len(near), 1000):
            chosen = near[low:low + 1000]
            cosine = np.array([part.closeness[own[a:b]].sum(0) for a, b in zip(firsts[chosen], lasts[chosen])]) / norm[chosen, None]
            for i, j in zip(*np.nonzero(cosine >= MIN_COSINE)):
                item, doc = part.items[j], int(row[chosen[i]])
                size = len(item.terms)
                around = term[max(limits[doc], starts[chosen[i]] - size):min(limits[doc + 1], ends[chosen[i]] + size)]
                around = around[around >= 0].tolist()
                share = common_words(item, around) / size
                answer = share >= SHARE_WITH_ANSWER and holds_in_order(around, item.answer)
                if share >= SHARE or answer:
                    found = (share, float(cosine[i, j]), answer)
                    best[doc, item.item_id] = max(best.get((doc, item.item_id), found), found)
    for (doc, item_id), (share, score, answer) in best.items():
        yield doc, item_id, score, share, answer


def search_groups(items: list[Item]) -> list[list[Item]]:
    """Items in groups of about SEARCH_PASSAGES passages; those with the same id stay together."""
    groups: list[list[Item]] = [[]]
    size = 0
    for _, same in groupby(items, lambda item: item.item_id):
        if size >= SEARCH_PASSAGES:
            groups.append([])
            size = 0
        for item in same:
            groups[-1].append(item)
            size += len(item.passages())
    return groups


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, word_share, answer_found): every item that a document holds.

    ``docs`` has (doc_id, text), ``items`` (item_id, text). Items without a word, NULL ids or
    texts match nothing. Documents without an item have no row; rows repeated in ``docs``
    repeat theirs.
    """
    items = items.select("item_id", "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // MAX_BENCHMARK_BYTES
    if parts == 1:
        return _find_in_memory(docs, items)
    # An item's texts stay together. Each part's result is written, so that the parts aren't held at the same time.
    part_of = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    return reduce(DataFrame.unionAll, [_find_in_memory(docs, items.where(part_of == part)).checkpoint() for part in range(parts)])


def _find_in_memory(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find items that fit into each worker's memory."""
    spark = docs.sparkSession
    held = Benchmark([tuple(row) for row in items.orderBy("item_id", "text").collect()])
    schema = "doc_id long, item_id long, cosine double, word_share double, answer_found boolean"
    if not held.items:
        return spark.createDataFrame([], schema)
    benchmark = spark.sparkContext.broadcast(held)
    docs = number_terms(docs, benchmark).checkpoint()
    weight = inverse_frequencies(docs, benchmark, len(held.vocabulary)).astype(np.float32)

    def found_of(group: list[Item]) -> DataFrame:
        passages = [(item, terms) for item in group for terms in item.passages()]
        unfitted = [Part(passages[low:low + PART_PASSAGES], weight) for low in range(0, len(passages), PART_PASSAGES)]
        fitted = []
        for low, high in size_slices(pa.array([len(part.weight) ** 2 for part in unfitted]), FIT_PAIRS):
            products = term_products(docs, benchmark, unfitted[low:high]).checkpoint()
            fitted += [part.fit(products.where(F.col("part") == i)) for i, part in enumerate(unfitted[low:high])]
        parts = spark.sparkContext.broadcast(fitted)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms = batch.column(1)
                for start, stop in byte_slices(terms, 1 << 20):
                    found = list(search(parts.value, *benchmark.value.unpack(terms.slice(start, stop - start))))
                    row, item, cosine, share, answer = zip(*found) if found else ([],) * 5
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, stop - start).take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                         pa.array(cosine, pa.float64()), pa.array(share, pa.float64()), pa.array(answer, pa.bool_())],
                        names=["doc_id", "item_id", "cosine", "word_share", "answer_found"])

        return docs.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, [found_of(group) for group in search_groups(held.items)])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"))
