"""Star schema over the review table: four label dimensions and a fact table.

Two forms exist. The rebuild keys each dimension by the dense rank of its label
(binary order, NULL last) and is recomputed from the review table every run; a
NULL label gets a key but joins nothing. The incremental form keeps existing keys
and appends unseen labels after the largest key; it matches NULL to NULL.
All four dimensions are keyed in one pass over a long (dimension, label) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchpulse.operators.keys import dense_keys
from branchpulse.schemas import DIMENSIONS, EXPORT_REVIEW_COLUMNS

DIMENSION_NAMES = [d[0] for d in DIMENSIONS]
_BY_NAME = {d[0]: d for d in DIMENSIONS}


def dimension_labels(reviews: DataFrame, names: list[str] = DIMENSION_NAMES, extra: list[str] | None = None) -> DataFrame:
    """Distinct (dimension, label) pairs of the review table, NULL labels included; ``extra`` names columns to go with them."""
    pairs = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(_BY_NAME[name][1]).cast("string").alias("label"))
        for name in names
    ])
    return reviews.select(*(extra or []), F.inline(pairs)).distinct()


def rank_dimensions(reviews: DataFrame, names: list[str] = DIMENSION_NAMES, collation: str | None = None) -> DataFrame:
    """Long form of the rebuilt dimensions: (dimension, label, key_id).

    Labels are ranked in binary order, or as ``collation`` sorts them (such as "UNICODE").

    The result (one row per label) is checkpointed: the fact, the checks and the
    export all read it, and it must not be recomputed for each of them.
    """
    keyed = dense_keys(dimension_labels(reviews, names), "label", "key_id", group_col="dimension", collation=collation)
    return keyed.select("dimension", "label", "key_id").checkpoint(eager=True)


def dimension_table(long_dims: DataFrame, name: str, key_first: bool = False) -> DataFrame:
    """One dimension as its own table: label column then key column (or key first)."""
    _, _, label_col, key_col = _BY_NAME[name]
    picked = (long_dims.filter(F.col("dimension") == name)
              .select(F.col("label").alias(label_col), F.col("key_id").cast("long").alias(key_col)))
    return picked.select(key_col, label_col) if key_first else picked


def build_dimension(reviews: DataFrame, name: str) -> DataFrame:
    """Rebuilt dimension ``name``: every distinct label with its dense-rank key."""
    return dimension_table(rank_dimensions(reviews, [name]), name)


def attach_keys(reviews: DataFrame, long_dims: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add bank_id, branch_id, location_id and sentiment_id by label lookup.

    Plain equality by default, so a NULL label gets a NULL key; ``null_safe``
    matches NULL labels too (the incremental form).
    """
    out = reviews
    for name, column, label_col, key_col in DIMENSIONS:
        dim = (long_dims.filter(F.col("dimension") == name)
               .select(F.col("label").alias(f"_{key_col}_label"), F.col("key_id").cast("long").alias(key_col)))
        left = out[column]
        right = dim[f"_{key_col}_label"]
        cond = left.eqNullSafe(right) if null_safe else left == right
        out = out.join(dim, cond, "left").drop(f"_{key_col}_label")
    return out


FACT_COLUMNS = ["place_id", "bank_id", "branch_id", "location_id", "sentiment_id",
                "review_text", "rating", "review_date"]


def build_fact_reviews(reviews: DataFrame, long_dims: DataFrame) -> DataFrame:
    """Fact rows: one per review row, labels swapped for rebuilt keys."""
    return attach_keys(reviews, long_dims).select(*FACT_COLUMNS)


def export_table(reviews: DataFrame, long_dims: DataFrame) -> DataFrame:
    """Flat dashboard table: the ten review columns, then the four keys; distinct;
    ordered by place_id descending with NULL first."""
    distinct_reviews = reviews.select(*EXPORT_REVIEW_COLUMNS).distinct()
    keyed = attach_keys(distinct_reviews, long_dims)
    return (keyed.select(*EXPORT_REVIEW_COLUMNS, "bank_id", "branch_id", "location_id", "sentiment_id")
            .orderBy(F.col("place_id").desc_nulls_first()))


def extend_dimensions(existing: DataFrame | None, reviews: DataFrame,
                      names: list[str] = DIMENSION_NAMES) -> DataFrame:
    """New (dimension, label, key_id) rows for labels not yet in ``existing``.

    Labels compare NULL-equal; new keys continue after the dimension's largest key
    in binary label order, NULL last.
    """
    labels = dimension_labels(reviews, names)
    if existing is None:
        return dense_keys(labels, "label", "key_id", group_col="dimension")
    existing = existing.select("dimension", "label", "key_id")
    fresh = labels.join(existing.select("dimension", "label"),
                        (labels["dimension"] == existing["dimension"])
                        & labels["label"].eqNullSafe(existing["label"]), "left_anti")
    numbered = dense_keys(fresh, "label", "_rank", group_col="dimension")
    tops = existing.groupBy("dimension").agg(F.max("key_id").alias("_top"))
    return (numbered.join(tops, "dimension", "left")
            .select("dimension", "label",
                    (F.coalesce(F.col("_top"), F.lit(0)) + F.col("_rank")).cast("long").alias("key_id")))


INCREMENTAL_FACT_COLUMNS = ["review_id"] + FACT_COLUMNS


def append_fact_rows(fact: DataFrame | None, reviews: DataFrame, long_dims: DataFrame) -> DataFrame:
    """Fact rows to append: reviews whose id is not yet a review_id, keys matched
    NULL-safe in the incremental dimensions. Appending the result twice adds nothing
    the second time."""
    fresh = reviews
    if fact is not None:
        fresh = reviews.join(fact.select(F.col("review_id").alias("id")), "id", "left_anti")
    keyed = attach_keys(fresh, long_dims, null_safe=True).withColumnRenamed("id", "review_id")
    return keyed.select(*INCREMENTAL_FACT_COLUMNS)
