"""Encode texts into token ids and decode ids into text.

Words that make up a stated share of the corpus go into a dictionary that every worker
memory-maps; all other words are merged anew, with the same ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.lexicon import compile_lexicon, open_lexicon
from branchpulse.llm.merges import worker_merger
from branchpulse.llm.word_ids import byte_slices, read_tokenizer, size_slices, split_words, sums_between, take_runs
from branchpulse.sources.tables import read_table

# A word is frequent if at least this share of some partition's words is it; any word with
# this share of the whole corpus is among them. The dictionary takes the most frequent ones.
MIN_SHARE = 5e-6
LEXICON_WORDS = 50_000
# Ids that a worker decodes at once.
SLICE_IDS = 1 << 20


def frequent_words(docs: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """(word, n): words that reach ``min_share`` in some partition, with their counts there summed up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        seen = 0
        for batch in batches:
            texts = batch.column(0).fill_null("")
            for start, stop in byte_slices(texts):
                _, word, distinct = split_words(texts.slice(start, stop - start))
                seen += len(word)
                new = pa.table({"word": distinct, "n": np.bincount(word, minlength=len(distinct)).astype(np.int64)})
                kept = pa.concat_tables([kept, new]).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
                kept = kept.filter(pc.greater_equal(kept["n"], 0.2 * min_share * seen)) if len(kept) > 500_000 else kept
        yield from kept.filter(pc.greater_equal(kept["n"], min_share * seen)).to_batches()

    return (docs.select(text_col).mapInArrow(count, "word string, n long")
            .where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")))


def build_lexicon(docs: DataFrame, definition: str, text_col: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words, ship the file to all workers and return its name there."""

    def compile_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.concat_arrays([pa.array([], pa.string()), *(batch.column(0) for batch in batches)])
        ids, lengths = worker_merger(definition)(words)
        runs = np.split(ids, np.cumsum(lengths)[:-1]) if len(words) else []
        compiled = compile_lexicon({word.encode(): run.tolist() for word, run in zip(words.to_pylist(), runs)})
        yield pa.RecordBatch.from_arrays([pa.array([compiled], pa.binary())], names=["compiled"])

    top = frequent_words(docs, text_col).orderBy(F.desc("n"), "word").limit(size).select("word")
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    compiled = top.coalesce(1).mapInArrow(compile_words, "compiled binary").first()
    with open(path, "wb") as file:  # a few MB, as the number of words is limited
        file.write(compiled["compiled"] if compiled else compile_lexicon({}))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, definition: str, lexicon: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace the text column by its token ids; a NULL text has no ids.

    A column that already has the name of ``ids_col`` is replaced.
    """
    return _map_ids(docs, definition, lexicon, text_col, lambda ids: [ids], {ids_col: "array<int>"})


def _map_ids(docs: DataFrame, definition: str, lexicon: str, text_col: str, derive: Callable[[pa.ListArray], list[pa.Array]],
             columns: dict[str, str]) -> DataFrame:
    """Replace the text column by ``columns`` (name, type), which ``derive`` makes of the texts' ids."""
    others = [c for c in docs.columns if c != text_col and c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, merger = open_lexicon(SparkFiles.get(lexicon)), worker_merger(definition)
        for batch in batches:
            texts = batch.column(0).fill_null("")
            for start, stop in byte_slices(texts):
                limits, word, distinct = split_words(texts.slice(start, stop - start))
                ids, starts, lengths = _word_runs(distinct, known, merger)
                ends = np.concatenate([[0], np.cumsum(sums_between(lengths[word], limits))])
                coded = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(take_runs(ids, starts[word], lengths[word]), pa.int32()))
                yield pa.RecordBatch.from_arrays([*derive(coded), *(c.slice(start, stop - start) for c in batch.columns[1:])],
                                                 names=[*columns, *others])

    kept = docs.select(text_col, *others)
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in columns.items()), *(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])])
    return kept.mapInArrow(run, schema)


def _word_runs(words: pa.Array, known, merger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look words up in the dictionary and merge those that it lacks."""
    number = known.find(words)
    unseen = np.flatnonzero(number < 0)
    ids, counts = merger(words.take(pa.array(unseen)))
    starts, lengths = known.limits[number], known.limits[np.minimum(number + 1, len(known.limits) - 1)] - known.limits[number]
    starts[unseen] = len(known.ids) + np.cumsum(counts) - counts
    lengths[unseen] = counts
    return np.concatenate([known.ids, ids]).astype(np.int32), starts, lengths


def decode(encoded: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of the ids, special tokens included, tokens joined as the tokenizer joins them."""
    others = [ids_col, *(c for c in encoded.columns if c not in (ids_col, text_col))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(definition)
        for batch in batches:
            for start, stop in size_slices(pc.list_value_length(batch.column(0)), SLICE_IDS):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([join_texts(part.column(0), tokens), *part.columns], names=[text_col, *others])

    kept = encoded.select(*others)
    schema = ", ".join([f"`{text_col}` string", *(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)])
    return kept.mapInArrow(run, schema)


@lru_cache(maxsize=1)
def token_texts(definition: str) -> pa.Array:
    """The text of every token id, read from the definition, so that decoding needs no tokenizer."""
    parsed = json.loads(definition)
    if parsed["decoder"] is not None:
        raise ValueError("this tokenizer rewrites tokens when it decodes; tokens can't be joined one by one")
    texts = {i: token for token, i in parsed["model"]["vocab"].items()} | {token["id"]: token["content"] for token in parsed["added_tokens"]}
    return pa.array([texts.get(i, "") for i in range(max(texts) + 1)], pa.string())


def join_texts(ids: pa.ListArray, texts: pa.Array) -> pa.Array:
    """For each list of ids their texts, joined by spaces; a NULL list gives ''."""
    limits = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0))])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(limits, pa.int32()), texts.take(ids.flatten())), " ")


def digest_ids(docs: DataFrame, definition: str, lexicon: str, text_col: str = "text") -> DataFrame:
    """Encode and decode in one step: replace the text by ``n_tokens`` and SHA-256 digests of its ids and of the decoded text."""

    def derive(ids: pa.ListArray) -> list[pa.Array]:
        names = pa.array(np.arange(len(token_texts(definition)))).cast(pa.string())
        hashes = []
        for texts in (names, token_texts(definition)):
            hashes.append(pa.array([hashlib.sha256(joined.as_buffer() or b"").hexdigest() for joined in join_texts(ids, texts)], pa.string()))
        return [pc.list_value_length(ids).cast(pa.int64()), *hashes]

    return _map_ids(docs, definition, lexicon, text_col, derive, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"})


def encode_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of ids and text show whether two runs agree."""
    definition = read_tokenizer(tokenizer)
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    coded = digest_ids(docs, definition, build_lexicon(docs, definition))
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
