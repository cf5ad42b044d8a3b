"""Tell which bank a branch belongs to from the branch's own name."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchpulse.functions.text import usable_rating


def brand_of(name: Column, brands: Sequence[str]) -> Column:
    """The listed brand whose words stand together in ``name``: the one with most words, then the first listed, or NULL.

    Words are runs of letters and digits. The collation makes case and accents equal.
    """
    words = {brand: re.findall(r"[^\W_]+", unicodedata.normalize("NFC", brand)) for brand in brands}
    spaced = F.collate(F.concat(F.lit(" "), F.regexp_replace(name, r"[^\p{L}\p{M}\p{N}]+", " "), F.lit(" ")), "UNICODE_CI_AI")
    shortest_first = sorted((b for b in reversed(list(words)) if words[b]), key=lambda b: len(words[b]))
    return reduce(lambda other, b: F.when(F.contains(spaced, F.collate(F.lit(f" {' '.join(words[b])} "), "UNICODE_CI_AI")), F.lit(b)).otherwise(other),
                  shortest_first, F.lit(None).cast("string"))


def brand_table(reviews: DataFrame, brands: Sequence[str]) -> DataFrame:
    """(bank_name, brand) of every distinct bank_name."""
    return reviews.select("bank_name").distinct().withColumn("brand", brand_of(F.col("bank_name"), brands))


def brand_figures(reviews: DataFrame, names: DataFrame) -> DataFrame:
    """(brand, places, reviews, rated, mean_rating, positive_share) from reviews and their ``brand_table``.

    Reviews are summed by place before they meet the names, so a busy place or brand is
    no single task's work. Names without a brand form the group NULL.
    """
    rating = usable_rating("rating")
    sums = ("reviews", "rated", "stars", "labelled", "positive")
    by_place = reviews.groupBy("bank_name", "place_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(rating).alias("rated"), F.sum(rating).alias("stars"),
        F.count("sentiment").alias("labelled"), F.count_if(F.col("sentiment") == "Positive").alias("positive"))
    named = by_place.join(names.withColumnRenamed("bank_name", "_name"), F.col("bank_name").eqNullSafe(F.col("_name")))
    for keys in (["brand", "place_id"], ["brand"]):
        places = [F.count("place_id").alias("places")] if keys == ["brand"] else []
        named = named.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums), *places)
    return named.select("brand", "places", "reviews", "rated", F.try_divide("stars", "rated").alias("mean_rating"),
                        F.try_divide("positive", "labelled").alias("positive_share"))
