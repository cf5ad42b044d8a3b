"""Text cleaning, rating imputation and tokenising of the review table.

Cleaning is one projection. The English stop-word list is a small table; it is
inlined into the expression (a hash-set membership test) when its size is within
``MAX_INLINE_WORDS``, otherwise the words are removed with an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchpulse.functions.text import (PLACEHOLDER_TEXT, clean_text, split_words, strip_punctuation,
                                        tokens, usable_rating)

MAX_INLINE_WORDS = 20_000


def word_list(words: DataFrame, lang: str | None = "en", column: str = "word",
              limit: int = MAX_INLINE_WORDS) -> list[str] | None:
    """The distinct words of a word-list table, or None when there are more than
    ``limit`` (then callers use a join instead of an inline set)."""
    picked = words if lang is None else words.filter(F.col("lang") == lang)
    rows = picked.select(column).filter(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows)


def _clean_by_join(df: DataFrame, text_col: str, stop_words: DataFrame, lang: str | None) -> DataFrame:
    """Cleaning for a stop-word table too large to inline: explode each distinct text's
    words, anti-join, and re-assemble the texts in word order."""
    stop = (stop_words if lang is None else stop_words.filter(F.col("lang") == lang)).select(
        F.col("word").alias("_w")).distinct()
    hashed = df.withColumn("_text", F.sha2(text_col, 256))
    texts = hashed.where("_text is not null").groupBy("_text").agg(F.first(text_col).alias("_whole"))
    words = texts.select("_text", F.posexplode(split_words(strip_punctuation(F.lower("_whole")))).alias("_p", "_w"))
    kept = words.join(stop, "_w", "left_anti")
    rebuilt = kept.groupBy("_text").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_p", "_w"))), lambda x: x["_w"]), " ").alias("_cleaned"))
    joined = hashed.join(rebuilt, "_text", "left")
    src = F.col(text_col)
    cleaned = (F.when(src.isNull() | (src == ""), F.lit(PLACEHOLDER_TEXT))
               .otherwise(F.coalesce(F.col("_cleaned"), F.lit(""))))
    return joined.withColumn(text_col, cleaned).drop("_cleaned").select(*df.columns)


def clean_text_column(df: DataFrame, stop_words: DataFrame, text_col: str = "review_text",
                      lang: str | None = "en", out_col: str | None = None) -> DataFrame:
    """Replace (or add as ``out_col``) the cleaned form of ``text_col``."""
    out_col = out_col or text_col
    inline = word_list(stop_words, lang)
    if inline is not None:
        return df.withColumn(out_col, clean_text(text_col, inline))
    return _clean_by_join(df.withColumn(out_col, F.col(text_col)), out_col, stop_words, lang)


def mean_rating(df: DataFrame, rating: str = "rating") -> float | None:
    """Plain mean of the ratings that are neither NULL nor NaN (one scalar)."""
    return df.agg(F.avg(usable_rating(rating)).alias("m")).first()["m"]


def impute_mean_rating(df: DataFrame, rating: str = "rating", flag: str | None = None) -> DataFrame:
    """Fill NULL and NaN ratings with the table's mean rating; optionally flag them."""
    mean = mean_rating(df, rating)
    usable = usable_rating(rating)
    out = df
    if flag:
        out = out.withColumn(flag, usable.isNull())
    return out.withColumn(rating, F.coalesce(usable, F.lit(mean).cast("double")))


def clean_reviews(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Clean the text and impute missing ratings of deduplicated reviews."""
    return impute_mean_rating(clean_text_column(df, stop_words))


def tokenize_reviews(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(id, tokens, n_tokens) of each review's cleaned text."""
    cleaned = clean_text_column(df.select("id", "review_text"), stop_words, out_col="_cleaned")
    return cleaned.select("id", tokens("_cleaned").alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int"))


def pending_enrichment(df: DataFrame, columns: tuple[str, ...] = ("language", "sentiment", "topic")) -> DataFrame:
    """How many rows still wait for each enrichment label (NULL means pending)."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = counts.select(F.col("_total"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("pending")) for c in columns])))
    return rows.select("column_name", F.col("pending").cast("long"), F.col("_total").cast("long").alias("total"),
                       F.when(F.col("_total") > 0, F.col("pending") / F.col("_total"))
                       .cast("double").alias("share_pending"))
