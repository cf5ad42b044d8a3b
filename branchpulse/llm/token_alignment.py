"""Align the tokens of two tokenizers by the bytes that they cover.

Both tokenizers end a token wherever a single space stands between two other characters.
Texts are cut there, and each distinct piece is encoded and aligned once; a text's tokens
and links are those of its pieces, one after the other.

Within a piece, matrices say which bytes, or which groups, each token touches. The product
of one tokenizer's matrix with the other's, transposed, holds the links.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.frequency_join import join_by_use
from branchpulse.llm.incidence import Incidence, row_products
from branchpulse.llm.merges import byte_characters
from branchpulse.llm.word_ids import byte_slices, load_tokenizer, sums_between, take_runs
from branchpulse.session import scratch_path
from branchpulse.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How two tokens are linked: they share bytes, they lie in the same group, or they end together.
OVERLAP, GROUP, END = "overlap", "group", "end"
# Distinct pieces that a worker remembers before it starts afresh.
CAPACITY = 300_000
_CUT = re.compile(r"(?<=\S)(?= \S)")


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Both definitions, about 3 MB, read by the Spark driver and sent with the tasks; TOKENIZER_DIR names the default folder."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as first, open(os.path.join(folder, PIECE_FILE), "rb") as second:
        return first.read(), second.read()


class Runs:
    """Runs of numbers, one after the other."""

    def __init__(self) -> None:
        self.values, self.limits = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values])
        self.limits = np.concatenate([self.limits, self.limits[-1] + np.cumsum(lengths)])

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self.limits[rows + 1] - self.limits[rows]

    def take(self, rows: np.ndarray) -> np.ndarray:
        return take_runs(self.values, self.limits[rows], self.lengths(rows))


class PieceAligner:
    """Encodes and aligns pieces of text and remembers them."""

    def __init__(self, byte_definition: str, piece_model: bytes, link: str = END):
        import sentencepiece

        self.link = link
        self.first = load_tokenizer(byte_definition)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in pieces]
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.a, self.b = Runs(), Runs()
        self.link_a, self.link_b, self.link_value = Runs(), Runs(), Runs()
        self.groups = np.zeros(0, np.int64)
        self.sound = np.zeros(0, bool)
        self.written: list[str] = []

    def find(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Limits of each text's pieces, and the pieces' rows. Texts that the tokenizers don't give back byte by byte have none."""
        if len(self.rows) > CAPACITY:
            self.clear()
        pieces = [_CUT.split(" " + text) if text else [] for text in texts]
        new = [piece for piece in set(chain.from_iterable(pieces)) if piece not in self.rows]
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self._align(new)
        rows = [np.fromiter(map(self.rows.__getitem__, own), np.int64, len(own)) for own in pieces]
        rows = [own if self.sound[own].all() else own[:0] for own in rows]
        return np.concatenate([[0], np.cumsum([len(own) for own in rows])]), np.concatenate([np.zeros(0, np.int64), *rows])

    def _align(self, pieces: list[str]) -> None:
        a = [encoding.ids for encoding in self.first.encode_batch_fast(pieces, add_special_tokens=False)]
        b = self.second.encode([piece[1:] for piece in pieces], num_threads=1)  # this tokenizer adds the space itself
        texts = [piece.encode() for piece in pieces]
        sound = [b"".join(map(self.first_bytes.__getitem__, x)) == text == b"".join(map(self.second_bytes.__getitem__, y))
                 for x, y, text in zip(a, b, texts)]
        a, b = [x if good else [] for x, good in zip(a, sound)], [y if good else [] for y, good in zip(b, sound)]
        self.sound = np.concatenate([self.sound, sound])
        count = lambda lists: np.fromiter(map(len, lists), np.int64, len(lists))
        flat = lambda lists: np.fromiter(chain.from_iterable(lists), np.int64)
        self.a.add(flat(a), count(a))
        self.b.add(flat(b), count(b))

        # Tokens cover the sound pieces' bytes without gaps, so where they end says which bytes they have.
        ends = lambda lists, table: np.cumsum(np.fromiter((len(table[i]) for i in chain.from_iterable(lists)), np.int64))
        end_a, end_b = ends(a, self.first_bytes), ends(b, self.second_bytes)
        size = int(end_a[-1]) if len(end_a) else 0
        last_a, last_b = Incidence.one_per_row(end_a - 1, size), Incidence.one_per_row(end_b - 1, size)
        together = row_products(last_a, last_b.transposed())
        cuts = end_a[together[0]]
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        if self.link == END:
            links = together
        elif self.link == GROUP:
            links = row_products(Incidence.one_per_row(group_a, len(cuts)), Incidence.one_per_row(group_b, len(cuts)).transposed())
        else:
            every = np.arange(size)
            covered = lambda end: Incidence(np.concatenate([[0], end]), every, size)
            links = row_products(covered(end_a), covered(end_b).transposed())
        start_a, start_b = (np.concatenate([[0], np.cumsum(count(x))]) for x in (a, b))
        of_piece = np.searchsorted(start_a, links[0], side="right") - 1
        per_piece = np.bincount(of_piece, minlength=len(pieces))
        for runs, values in zip((self.link_a, self.link_b, self.link_value),
                                (links[0] - start_a[of_piece], links[1] - start_b[of_piece], links[2])):
            runs.add(values, per_piece)

        groups = np.bincount(np.searchsorted(start_a, together[0], side="right") - 1, minlength=len(pieces))
        self.groups = np.concatenate([self.groups, groups])
        sides = [self._write(flat(x), group, len(cuts)) for x, group in ((a, group_a), (b, group_b))]
        whole = list(map("|".join, zip(*sides)))
        stops = np.cumsum(groups)
        self.written += [";".join(whole[stop - n:stop]) for stop, n in zip(stops.tolist(), groups.tolist())]

    @staticmethod
    def _write(ids: np.ndarray, group: np.ndarray, groups: int) -> list[str]:
        """The ids of each group, joined by commas."""
        names = list(map(str, ids.tolist()))
        limits = np.searchsorted(group, np.arange(groups + 1)).tolist()
        return [",".join(names[start:stop]) for start, stop in zip(limits, limits[1:])]


@lru_cache(maxsize=2)
def worker_aligner(byte_definition: str, piece_model: bytes, link: str) -> PieceAligner:
    """One aligner for all tasks that a Python worker runs."""
    return PieceAligner(byte_definition, piece_model, link)


def map_alignments(docs: DataFrame, tokenizers: tuple[str, bytes], derive: Callable[[PieceAligner, np.ndarray, np.ndarray], list[pa.Array]],
                   columns: dict[str, str], link: str, text_col: str) -> DataFrame:
    """Replace the text column by what ``derive(aligner, limits, rows)`` makes of the texts' pieces.

    ``columns`` names the new columns and their types; those that ``docs`` has already are replaced.
    """
    others = [c for c in docs.columns if c != text_col and c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(*tokenizers, link)
        for batch in batches:
            for start, stop in byte_slices(batch.column(0)):
                part = batch.slice(start, stop - start)
                derived = derive(aligner, *aligner.find(part.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays([*derived, *part.columns[1:]], names=[*columns, *others])

    kept = docs.select(text_col, *others)
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in columns.items()), *(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])])
    return kept.mapInArrow(run, schema)


def align_tokens(docs: DataFrame, tokenizers: tuple[str, bytes], link: str = OVERLAP, text_col: str = "text") -> DataFrame:
    """Replace the text by ``a_ids`` and ``b_ids``, both tokenizers' ids, and ``links`` between their positions.

    A link (a, b, weight) joins tokens that share ``weight`` bytes ("overlap"), that lie
    between the same two places where both tokenizers end a token ("group"), or that end
    together ("end"). NULL and empty texts, and those that a tokenizer changes, have no tokens.
    """

    def derive(aligner: PieceAligner, limits: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
        lists = lambda values, lengths: pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sums_between(lengths, limits))]), pa.int32()), values)
        lengths = aligner.link_a.lengths(rows)
        shifted = []
        for tokens, links in ((aligner.a, aligner.link_a), (aligner.b, aligner.link_b)):
            before = np.concatenate([[0], np.cumsum(tokens.lengths(rows))])
            first = np.repeat(before[limits[:-1]], np.diff(limits))
            shifted.append(pa.array(links.take(rows) + np.repeat(before[:-1] - first, lengths), pa.int32()))
        links = pa.StructArray.from_arrays([*shifted, pa.array(aligner.link_value.take(rows), pa.int32())], names=["a", "b", "weight"])
        return [*(lists(pa.array(tokens.take(rows), pa.int32()), tokens.lengths(rows)) for tokens in (aligner.a, aligner.b)), lists(links, lengths)]

    columns = {"a_ids": "array<int>", "b_ids": "array<int>", "links": "array<struct<a:int,b:int,weight:int>>"}
    return map_alignments(docs, tokenizers, derive, columns, link, text_col)


def _digests(aligner: PieceAligner, limits: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
    """Counts, the digest of the groups, and each linked pair of ids with the number of its links."""
    totals = [sums_between(lengths, limits) for lengths in
              (aligner.a.lengths(rows), aligner.b.lengths(rows), aligner.groups[rows], aligner.link_a.lengths(rows))]
    written = list(map(aligner.written.__getitem__, rows.tolist()))
    bounds = limits.tolist()
    hashes = [hashlib.sha256(";".join(written[start:stop]).encode()).hexdigest() if stop > start else "" for start, stop in zip(bounds, bounds[1:])]
    lengths = aligner.link_a.lengths(rows)
    ids = [tokens.values[np.repeat(tokens.limits[rows], lengths) + links.take(rows)]
           for tokens, links in ((aligner.a, aligner.link_a), (aligner.b, aligner.link_b))]
    pairs, ends = ids[0] << 32 | ids[1], np.concatenate([[0], np.cumsum(totals[3])]).tolist()
    distinct = [np.unique(pairs[start:stop], return_counts=True) for start, stop in zip(ends, ends[1:])]
    at = pa.array(np.concatenate([[0], np.cumsum([len(own) for own, _ in distinct])]), pa.int32())
    values = [np.concatenate([np.zeros(0, np.int64), *(own[i] for own in distinct)]) for i in (0, 1)]
    links = pa.StructArray.from_arrays([pa.array(values[0]), pa.array(values[1], pa.int32())], names=["pair", "n"])
    return [*map(pa.array, totals), pa.array(hashes, pa.string()), pa.ListArray.from_arrays(at, links)]


def link_strengths(docs: DataFrame, tokenizers: tuple[str, bytes], link: str = END, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well each document's links agree with the corpus: one row per row of ``docs``.

    Returns the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair of ids is the most frequent one of its second id, ties included),
    ``count_sum`` (over the links, how many links of the corpus join the same ids) and
    ``groups_sha256``. Texts without tokens have zeros and ''. Other columns are ignored.
    """
    spark = docs.sparkSession
    columns = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string",
               "pairs": "array<struct<pair:long,n:int>>"}
    path = scratch_path(spark, "aligned-documents")
    (map_alignments(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), tokenizers, _digests, columns, link, "text")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    aligned = spark.read.parquet(path)
    used = aligned.select("row", F.explode("pairs").alias("used")).select("row", "used.pair", "used.n")
    counts = (used.groupBy("pair").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("documents"))
              .withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)).checkpoint())
    most = counts.groupBy("b").agg(F.max("total").alias("most"))
    facts = counts.join(most, "b").select("pair", "documents", "total", (F.col("total") == F.col("most")).cast("long").alias("best")).checkpoint()
    sums = (join_by_use(used, facts, "pair", "documents", share=2e-5).groupBy("row")
            .agg(F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")))
    return (aligned.drop("pairs").join(sums, "row", "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level tokenizer with a piece tokenizer over all documents."""
    return link_strengths(read_table(spark, root, "documents", ["doc_id", "text"]), read_tokenizers(tokenizers))
