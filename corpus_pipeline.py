"""Prepare a document corpus for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes and returns documents (doc_id, text, lang, source, n_chars); the last
one returns token ids in place of the text. Stages can also be run one by one:
``function(spark, docs, folder)``, where ``folder`` holds the side tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.bpe_codec import build_lexicon, encode
from branchpulse.llm.decontamination import find_benchmark_items
from branchpulse.llm.line_dedup import remove_repeated_lines
from branchpulse.llm.simhash import near_duplicate_groups
from branchpulse.llm.toxicity import judge_toxicity
from branchpulse.llm.word_ids import read_tokenizer
from branchpulse.session import scratch_path
from branchpulse.sources.tables import read_table


def row_key() -> Column:
    """Names a document by id and text, as ids may repeat or be NULL; equal rows are one document."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that aren't toxic."""
    return judge_toxicity(docs, read_table(spark, root, "labels")).where(~F.col("toxic")).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = remove_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    return (cut.where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs.select("doc_id", "text", row_key().alias("row_key")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.groupBy("root").agg(first.alias("row_key")).select("row_key")
    return docs.withColumn("row_key", row_key()).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = find_benchmark_items(docs.select(row_key().alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    return (docs.withColumn("row_key", row_key())
            .join(found.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace the text by its token ids."""
    definition = read_tokenizer()
    return (encode(docs, definition, build_lexicon(docs, definition))
            .select(*(c for c in docs.columns if c != "text"), "ids", F.size("ids").alias("n_tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.lower().replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
