"""Sentiment learned from star ratings, for reviews in languages that no lexicon covers.

A naive Bayes classifier over the distinct words of each text. Every word of every rated
review counts, whatever its language and however rare it is. Words keep whole-number
weights, so sums are exact: a text always gets the same probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchpulse.functions.text import tokens

POSITIVE, NEGATIVE = "Positive", "Negative"
# Weights are kept in millionths of a natural logarithm.
_UNIT = 1_000_000


def rating_target(rating: Column) -> Column:
    """What a rating says by itself: 4 and 5 stars are positive, 1 and 2 negative, others say nothing."""
    return F.when(rating.isin(4.0, 5.0), POSITIVE).when(rating.isin(1.0, 2.0), NEGATIVE)


@dataclass
class WordSentiment:
    """``words`` holds (word, weight): how much the word speaks for a positive review."""

    words: DataFrame
    prior: int


def _log_ratio(positive: Column, all_positive: float, negative: Column, all_negative: float) -> Column:
    ratio = F.log((positive + 1) / all_positive) - F.log((negative + 1) / all_negative)
    return F.round(ratio * _UNIT).cast("long")


def _words(texts: DataFrame, text_col: str, *others: str) -> DataFrame:
    return texts.select(*others, F.explode(F.array_distinct(tokens(text_col))).alias("word"))


def learn_word_sentiment(texts: DataFrame, text_col: str = "cleaned", target_col: str = "target") -> WordSentiment:
    """Learn from texts with a target; those without one (NULL) are left out."""
    known = texts.where(F.col(target_col).isNotNull()).withColumn("_positive", (F.col(target_col) == POSITIVE).cast("long"))
    counts = (_words(known, text_col, "_positive").groupBy("word")
              .agg(F.sum("_positive").alias("positive"), F.sum(1 - F.col("_positive")).alias("negative"))).checkpoint()
    totals = counts.agg(F.count(F.lit(1)).alias("words"), F.sum("positive").alias("positive"), F.sum("negative").alias("negative")).first()
    sums = {side: float((totals[side] or 0) + totals["words"]) for side in ("positive", "negative")}
    weight = _log_ratio(F.col("positive"), sums["positive"], F.col("negative"), sums["negative"])
    prior = known.agg(_log_ratio(F.coalesce(F.sum("_positive"), F.lit(0)), 1.0, F.coalesce(F.sum(1 - F.col("_positive")), F.lit(0)), 1.0)).first()[0]
    return WordSentiment(counts.select("word", weight.alias("weight")), prior)


def score_word_sentiment(texts: DataFrame, model: WordSentiment, text_col: str = "cleaned", key: str = "id") -> DataFrame:
    """(key, positive_probability, sentiment) of every text; ``key`` must be unique.

    Words that the model doesn't know say nothing. A text without known words has the
    probability of a positive review in general.
    """
    sums = _words(texts, text_col, key).join(model.words, "word").groupBy(key).agg(F.sum("weight").alias("_sum"))
    odds = (F.coalesce("_sum", F.lit(0)) + model.prior) / _UNIT
    return (texts.select(key).join(sums, key, "left").select(key, (1 / (1 + F.exp(-odds))).alias("positive_probability"))
            .withColumn("sentiment", F.when(F.col("positive_probability") > 0.5, POSITIVE).otherwise(NEGATIVE)))
