"""Lexicon sentiment: polarity of cleaned review text and its label.

Tokens are the cleaned text split on single spaces. A lexicon ``term`` scores its
weight, times the weight of a ``modifier`` just before it, clamped to [-1, 1],
times -0.5 when a ``negator`` stands before the term (or before its modifier).
The polarity is the mean score over term tokens, 0 without terms. Scores are summed
as decimals, so a total of exactly 0 stays exactly 0.

Tokens are joined to the lexicon, so its size hardly matters, and only those that it
holds go on.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchpulse.functions.text import sentiment_label

NEGATION_FACTOR = Decimal("-0.5")
_TOTAL = "decimal(38,6)"


def _score(kind: Column, weight: Column, k1: Column, w1: Column, k2: Column) -> Column:
    """Score of one token given its own and its two predecessors' lexicon entries."""
    boosted = weight * F.when(k1 == "modifier", w1).otherwise(F.lit(Decimal("1.00")))
    clamped = F.least(F.greatest(boosted, F.lit(Decimal("-1"))), F.lit(Decimal("1")))
    negator_slot = F.when(k1 == "modifier", k2).otherwise(k1)
    signed = clamped * F.when(negator_slot == "negator", F.lit(NEGATION_FACTOR)).otherwise(F.lit(Decimal("1")))
    return F.when(kind == "term", signed.cast(_TOTAL))


def score_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "cleaned", key: str = "id") -> DataFrame:
    """Add ``polarity`` (double) and ``label`` computed from ``text_col``; ``key`` must be unique."""
    tokens = df.select(key, F.posexplode(F.split(F.col(text_col), " ")).alias("_pos", "_word"))
    entries = lexicon.select(F.col("word").alias("_word"), F.col("kind").alias("_kind"), F.col("weight").alias("_weight"))
    order = Window.partitionBy(key).orderBy("_pos")

    def before(column: str, steps: int) -> Column:
        """The lexicon entry ``steps`` tokens before: the nth hit before counts only if no other token lies between."""
        return F.when(F.lag("_pos", steps).over(order) == F.col("_pos") - steps, F.lag(column, steps).over(order))

    scored = tokens.join(entries, "_word").select(
        key, _score(F.col("_kind"), F.col("_weight"), before("_kind", 1), before("_weight", 1), before("_kind", 2)).alias("_score"))
    totals = scored.groupBy(key).agg(F.sum("_score").cast(_TOTAL).alias("_total"), F.count("_score").alias("_terms"))
    total = F.coalesce("_total", F.lit(Decimal("0")))
    mean = F.when(F.col("_terms") > 0, total.cast("double") / F.col("_terms")).otherwise(F.lit(0.0))
    return (df.join(totals, key, "left").withColumns({"label": sentiment_label(total), "polarity": mean})
            .drop("_total", "_terms"))
