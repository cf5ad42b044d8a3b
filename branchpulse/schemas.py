"""Table schemas and the column lists the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns that identify a landed review; copies agree on all of them.
REVIEW_KEY = ["place_id", "bank_name", "branch_name", "location",
              "review_text", "rating", "review_date"]

# Text columns of a landed review; '' in them is stored as NULL.
LANDING_TEXT_COLUMNS = ["place_id", "bank_name", "branch_name", "location", "review_text"]

ENRICHMENT_COLUMNS = ["language", "sentiment", "topic"]

LANDING_COLUMNS = REVIEW_KEY + ["landed_at"]

RAW_REVIEW_COLUMNS = ["id", "place_id", "bank_name", "branch_name", "location",
                      "language", "sentiment", "topic", "review_text", "rating", "review_date"]

# The dashboard view of a review: the stored row without its id.
EXPORT_REVIEW_COLUMNS = RAW_REVIEW_COLUMNS[1:]

LANDING_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review_date", T.TimestampNTZType()),
])

LANDING_BATCH_SCHEMA = T.StructType(LANDING_SCHEMA.fields + [
    T.StructField("landed_at", T.TimestampNTZType()),
])

RAW_REVIEWS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review_date", T.TimestampNTZType()),
])

REVIEW_ELEMENT = T.StructType([
    T.StructField("author_ref", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("time", T.LongType()),
])

PLACE_DETAILS_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("formatted_address", T.StringType()),
    T.StructField("reviews", T.ArrayType(REVIEW_ELEMENT)),
])

# Star-schema dimensions: (dimension name, review column, label column, key column).
DIMENSIONS = [
    ("bank", "bank_name", "bank_name", "bank_id"),
    ("branch", "branch_name", "branch_name", "branch_id"),
    ("location", "location", "location", "location_id"),
    ("sentiment", "sentiment", "sentiment_label", "sentiment_id"),
]
