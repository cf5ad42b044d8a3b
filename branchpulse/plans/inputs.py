"""The review table in the three shapes the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchpulse.operators.dedup import dedup_reviews, export_reviews
from branchpulse.operators.reports import filter_reviews
from branchpulse.sources.tables import read_table


def stored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """raw_reviews as stored."""
    return read_table(spark, root, "raw_reviews")


def unique_reviews(spark: SparkSession, root: str, **filters) -> DataFrame:
    """raw_reviews without repeated reviews: the lowest id of each group of copies.
    Filters are those of ``reports.filter_reviews``."""
    return filter_reviews(dedup_reviews(stored_reviews(spark, root)), **filters)


def dashboard_reviews(spark: SparkSession, root: str, **filters) -> DataFrame:
    """raw_reviews as the export keeps them: no id, distinct over the other ten columns.
    Filters are those of ``reports.filter_reviews``."""
    return filter_reviews(export_reviews(stored_reviews(spark, root)), **filters)


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")
