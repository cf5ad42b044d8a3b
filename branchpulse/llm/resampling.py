"""Pick the documents that are most like a target corpus, by importance resampling.

Runs of words are counted in hash buckets, once for all documents and once for the
target. A document weighs as much as its buckets are more common in the target, plus
random noise, and those with the highest scores are drawn.

Corpora repeat their lines. Newlines separate words, so texts are cut into lines and each
distinct line is counted once, times the number of its occurrences. Runs of words that go
on from one line to the next are added document by document.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.frequency_join import join_by_use
from branchpulse.operators.keys import number_in_order
from branchpulse.session import scratch_path
from branchpulse.sources.tables import read_table

MAX_RUN = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# All ASCII characters but letters and digits end a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(line: Column) -> Column:
    """Words of a line; only A to Z are lower-cased."""
    words = F.filter(F.split(line, SEPARATORS), lambda w: w != "")
    return F.transform(words, lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w))
                       .otherwise(F.translate(w, ascii_uppercase, ascii_lowercase)))


def lines_of(text: str) -> Column:
    """Lines of a text column; a NULL or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _runs(items: Column, size: int) -> Column:
    """All runs of ``size`` neighbouring items, as arrays."""
    starts = F.when(F.size(items) >= size, F.sequence(F.lit(1), F.size(items) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.slice(items, i, size))


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature) % buckets).cast("int")


def _line_buckets(words: Column, max_run: int, buckets: int) -> Column:
    """Buckets of all runs of 1 to ``max_run`` words."""
    longer = [F.transform(_runs(words, size), lambda run: _bucket(F.array_join(run, " "), buckets)) for size in range(2, max_run + 1)]
    return F.concat(F.transform(words, lambda w: _bucket(w, buckets)), *longer)


def _seam_buckets(text: str, max_run: int, buckets: int) -> Column:
    """Buckets of all runs that go on from one line to another.

    Only the first and last words of a line can take part. What lies between them is left
    out, and a NULL word keeps runs from spanning the gap.
    """
    edge = max_run - 1

    def edges(line: Column, number: Column) -> Column:
        words = F.transform(words_of(line), lambda w: F.struct(w.alias("word"), number.alias("line")))
        gap = F.array(F.struct(F.lit(None).cast("string").alias("word"), number.alias("line")))
        return F.when(F.size(words) > 2 * edge, F.concat(F.slice(words, 1, edge), gap, F.slice(words, -edge, edge))).otherwise(words)

    kept = F.flatten(F.transform(lines_of(text), edges))
    crossing = lambda run: (run[0]["line"] != run[F.size(run) - 1]["line"]) & F.forall(run, lambda w: w["word"].isNotNull())
    return F.concat(*(F.transform(F.filter(_runs(kept, size), crossing),
                                  lambda run: _bucket(F.array_join(F.transform(run, lambda w: w["word"]), " "), buckets))
                      for size in range(2, max_run + 1)))


class FeatureCounts:
    """Bucket counts of a corpus, kept by distinct line.

    ``lines`` has one row per distinct line (line_key, uses, n_words, buckets); ``docs`` has
    one per document (row, id, lines, seams), where ``seams`` are buckets across lines.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, max_run: int, buckets: int):
        spark = docs.sparkSession
        key = lambda line: F.unhex(F.md5(line))
        seams = _seam_buckets(text_col, max_run, buckets) if max_run > 1 else F.array().cast("array<int>")
        # Stored, because each is read more than once and row numbers must not change.
        path = scratch_path(spark, "resampling-documents")
        (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                     F.transform(lines_of(text_col), key).alias("lines"), seams.alias("seams")).write.parquet(path))
        self.docs = spark.read.parquet(path)
        path = scratch_path(spark, "resampling-lines")
        (docs.select(F.explode(lines_of(text_col)).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("uses"))
         .select(key(F.col("line")).alias("line_key"), "uses", words_of(F.col("line")).alias("words"))
         .select("line_key", "uses", F.size("words").alias("n_words"), _line_buckets(F.col("words"), max_run, buckets).alias("buckets"))
         .write.parquet(path))
        self.lines = spark.read.parquet(path)

    def by_bucket(self) -> dict[int, int]:
        """Occurrences of each bucket's features; at most as many entries as there are buckets."""
        within = self.lines.select("uses", F.explode("buckets").alias("bucket"))
        across = self.docs.select(F.lit(1).cast("long").alias("uses"), F.explode("seams").alias("bucket"))
        return dict(within.unionByName(across).groupBy("bucket").agg(F.sum("uses")).collect())


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """What a feature adds to a document's weight, in thousandths of a natural logarithm, for every bucket."""
    all_source, all_target = sum(source.values()), sum(target.values())
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * (all_source + buckets) / ((source.get(b, 0) + 1) * (all_target + buckets))))
            for b in range(buckets)]


def document_weights(counts: FeatureCounts, gains: list[int]) -> DataFrame:
    """(row, id, n_words, n_features, weight) of every document, from the weights of its lines."""
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")
    weigh = lambda buckets: F.aggregate(buckets, F.lit(0).cast("long"), lambda total, b: total + table[b])
    lines = counts.lines.select("line_key", "uses", "n_words", F.size("buckets").alias("n_features"), weigh("buckets").alias("weight"))
    parts = join_by_use(counts.docs.select("row", "id", F.explode("lines").alias("line_key")), lines, "line_key", "uses")
    columns = ["row", "id", "n_words", "n_features", "weight"]
    seams = counts.docs.where(F.size("seams") > 0).select("row", "id", F.lit(0).alias("n_words"), F.size("seams").alias("n_features"),
                                                          weigh("seams").alias("weight"))
    return (parts.select(*columns).unionByName(seams).groupBy("row", "id")
            .agg(*(F.sum(c).cast("long").alias(c) for c in columns[2:])))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, max_run: int = MAX_RUN,
             buckets: int = BUCKETS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of ``docs``; rank is NULL for documents that aren't drawn.

    ``target`` has a text column of the same name. ``percent`` of the documents with at
    least ``min_words`` words are drawn, best first, ties to the smaller id. A NULL or empty
    text has no features and weighs 0. Rows that repeat are documents of their own; a NULL id
    is the largest. Other columns are ignored. An empty target leaves all to how rare a
    document's buckets are.
    """
    source = FeatureCounts(docs, id_col, text_col, max_run, buckets)
    wanted = FeatureCounts(target.withColumn("_no_id", F.lit(None).cast("long")), "_no_id", text_col, max_run, buckets)
    gains = bucket_gains(source.by_bucket(), wanted.by_bucket(), buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = document_weights(source, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    path = scratch_path(docs.sparkSession, "resampling-scores")
    scored.write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    able = scored.where(F.col("n_words") >= min_words)
    drawn = percent * able.count() // 100
    ranked = number_in_order(able, [F.col("score").desc(), F.col("id").asc_nulls_last()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by its likeness to the benchmark's texts and draw a tenth."""
    return resample(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["text"]))
