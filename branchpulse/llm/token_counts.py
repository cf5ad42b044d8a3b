"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.word_ids import byte_slices, read_tokenizer, split_words, sums_between, worker_encoder
from branchpulse.sources.tables import read_table

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``; columns of these names are replaced, the text is dropped.

    NULL and empty texts count 0. Texts are split at white space, where no token crosses,
    and distinct pieces are encoded in calls of about equal bytes, however long a text is.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in batches:
            texts = batch.column(0).fill_null("")
            for start, stop in byte_slices(texts):
                part = texts.slice(start, stop - start)
                limits, word, distinct = split_words(part)
                _, _, lengths = encoder(distinct)
                counts = pa.array(sums_between(lengths[word], limits), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pc.binary_length(part).cast(pa.int64()), counts, *(c.slice(start, stop - start) for c in batch.columns[1:])],
                    names=["n_bytes", "n_tokens", *others])

    kept = docs.select(text_col, *others)
    schema = ", ".join(["n_bytes long", "n_tokens long", *(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])])
    return kept.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds one training context."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return (count_tokens(docs, read_tokenizer(tokenizer))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")))
