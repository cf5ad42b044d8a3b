"""Histories of edited reviews.

A place is looked up again and again, and each lookup shows its reviews as they are then.
An author has one review per place, so different contents are versions of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchpulse.functions.text import epoch_to_timestamp
from branchpulse.operators.keys import number_in_order

_REVIEW = ["place_id", "author_ref"]


def review_versions(lookups: DataFrame) -> DataFrame:
    """Every version of every review, numbered from 1, with the first and last lookup that shows it.

    ``lookups`` has (place_id, fetched_at, author_ref, rating, text, time), one row per
    review seen. A version is a distinct rating, text and time. Rows without an author
    can't be followed and are left out. ``current`` marks a review's latest version.
    """
    seen = (lookups.where(F.col("author_ref").isNotNull()).groupBy(*_REVIEW, "rating", "text", "time")
            .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))
    # Numbered across tasks: an account that posts by the million is no single task's work.
    order = [F.col(c).asc_nulls_first() for c in (*_REVIEW, "first_seen", "time", "rating", "text")]
    numbered = number_in_order(seen, order, "_number")
    spans = numbered.groupBy(*_REVIEW).agg(F.min("_number").alias("_first"), F.max("_number").alias("_last"))
    return (numbered.join(spans, _REVIEW)
            .select(*_REVIEW, (F.col("_number") - F.col("_first") + 1).cast("int").alias("version"), "rating", "text",
                    epoch_to_timestamp("time").alias("review_date"), "first_seen", "last_seen",
                    (F.col("_number") == F.col("_last")).alias("current")))
