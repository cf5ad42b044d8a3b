"""Removing repeated reviews.

A group of copies can be huge (one review re-landed thousands of times), so the
copies are collapsed with an aggregate that combines map-side before the shuffle
(sort-based, as the kept row travels as a struct) instead of a window that would
pull a whole group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchpulse.schemas import EXPORT_REVIEW_COLUMNS, REVIEW_KEY


def dedup_reviews(df: DataFrame, keys: list[str] = REVIEW_KEY, order: str = "id") -> DataFrame:
    """Keep, per group of rows equal in ``keys``, the row with the lowest ``order``.

    NULL equals NULL and NaN equals NaN (Spark's grouping semantics); text compares
    exactly. Columns keep their input order.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    collapsed = df.groupBy(*keys).agg(first)
    return collapsed.select(*[
        F.col(f"_first.{c}").alias(c) if c == order or c in rest else F.col(c)
        for c in df.columns
    ])


def export_reviews(raw: DataFrame) -> DataFrame:
    """Reviews as the dashboard export keeps them: the stored row without its id,
    one row per distinct combination of the remaining ten columns."""
    return raw.select(*EXPORT_REVIEW_COLUMNS).distinct()
