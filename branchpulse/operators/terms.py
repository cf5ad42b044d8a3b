"""Vocabulary, bag of words and term frequencies over review tokens.

Tokens are exploded once and counted with partial (map-side) aggregation, so a
token that occurs in a third of all reviews only costs one combined row per
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchpulse.operators.keys import number_in_order


def term_counts(tokenized: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, term, term_count) for every review and distinct token in it."""
    return (tokenized.select(id_col, F.explode("tokens").alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("int").alias("term_count")))


def build_vocabulary(tokenized: DataFrame) -> DataFrame:
    """(term, term_id, term_count, doc_count): ids from 0 by count desc, then term."""
    per_doc = term_counts(tokenized)
    totals = per_doc.groupBy("term").agg(F.sum("term_count").cast("long").alias("term_count"),
                                         F.count(F.lit(1)).cast("long").alias("doc_count"))
    numbered = number_in_order(totals, [F.col("term_count").desc(), F.col("term").asc()], "term_id", start=0)
    return numbered.select("term", F.col("term_id").cast("int"), "term_count", "doc_count")


def bag_of_words(tokenized: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(id, term, term_id, term_count): the sparse input of the topic model."""
    counts = term_counts(tokenized)
    return counts.join(vocabulary.select("term", "term_id"), "term").select("id", "term", "term_id", "term_count")


def top_terms_by_group(tokenized_with_group: DataFrame, group: str, k: int = 10) -> DataFrame:
    """(group, rank, term, term_count): the k most frequent tokens per group, ties
    by term. Counting is partial-aggregated; the ranking window runs over the
    per-(group, term) counts only."""
    counts = (tokenized_with_group.select(group, F.explode("tokens").alias("term"))
              .groupBy(group, "term").agg(F.count(F.lit(1)).alias("term_count")))
    w = Window.partitionBy(group).orderBy(F.col("term_count").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select(group, "rank", "term", "term_count"))


def frequent_terms(tokenized: DataFrame, support: float = 0.001, max_tracked: int = 100_000) -> DataFrame:
    """(term, est_count): terms occurring in at least ``support`` of all token
    occurrences, found with a bounded-memory frequent-items sketch.

    Any term at or above the support has rank at most 1/support, so asking the
    sketch for the top 2/support items with ``max_tracked`` counters keeps
    every such term; estimates are then filtered at half the support so that no
    term far below the threshold is reported.
    """
    k = int(2.0 / support)
    words = tokenized.select(F.explode("tokens").alias("term"))
    summary = words.agg(F.count(F.lit(1)).alias("n"),
                        F.expr(f"approx_top_k(term, {k}, {max_tracked})").alias("top"))
    items = summary.select("n", F.explode("top").alias("item"))
    return (items.filter(F.col("item.count") >= F.col("n") * F.lit(support * 0.75))
            .select(F.col("item.item").alias("term"), F.col("item.count").cast("long").alias("est_count")))


def rating_effects(rated: DataFrame) -> DataFrame:
    """(term, reviews, mean_with, mean_without, effect, certainty) for every term of (tokens, rating) rows.

    A term's reviews are compared with all others, whose mean comes from the totals. How
    often a term stands in a review doesn't matter. ``certainty`` is the effect in standard
    errors, so that rare words don't lead by chance. NULL where there is nothing to compare.
    """
    n, total, spread = rated.agg(F.count(F.lit(1)), F.sum("rating"), F.stddev_pop("rating")).first()
    words = (rated.select("rating", F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term")
             .agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_sum")))
    others = F.lit(n) - F.col("reviews")
    mean_with, mean_without = F.col("_sum") / F.col("reviews"), F.when(others > 0, (F.lit(total) - F.col("_sum")) / others)
    error = F.lit(spread or None).cast("double") * F.sqrt(1 / F.col("reviews") + F.when(others > 0, 1 / others))
    return words.select("term", "reviews", mean_with.alias("mean_with"), mean_without.alias("mean_without"),
                        F.round(mean_with - mean_without, 9).alias("effect"), F.round((mean_with - mean_without) / error, 9).alias("certainty"))
