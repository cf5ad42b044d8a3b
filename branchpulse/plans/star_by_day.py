"""Load landed reviews into a lasting star schema, any number of landing days at a time.

Keys never change: a day's new labels follow after all earlier ones. The keys of many days
come from one pass, since a label's first day says when it got its key. Dimensions, facts
and the list of loaded days are committed together, so a day is loaded in full or not at
all, and never twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.operators import star
from branchpulse.operators.cleaning import clean_text_column
from branchpulse.operators.keys import number_in_order
from branchpulse.operators.landing import normalise_landed
from branchpulse.operators.sentiment import score_sentiment
from branchpulse.plans.inputs import stop_words, stored_reviews
from branchpulse.plans.landing_jobs import landed_days
from branchpulse.schemas import REVIEW_KEY
from branchpulse.session import scratch_path
from branchpulse.sources.store import TableStore
from branchpulse.sources.tables import read_table
from branchpulse.streaming.ingest import fingerprint

FACT_COLUMNS = ["landing_day", *star.FACT_COLUMNS]
_FACT_SCHEMA = ("landing_day date, place_id string, bank_id long, branch_id long, location_id long, sentiment_id long, "
                "review_text string, rating double, review_date timestamp_ntz")


class DailyStar:
    """The tables ``dimensions`` (dimension, label, key_id), ``fact_reviews`` and ``fingerprints`` of a store."""

    def __init__(self, store: TableStore):
        self.store = store

    def ensure_tables(self, history: DataFrame) -> None:
        """Create the tables if absent: dimensions of the stored reviews, no facts. Existing tables stay."""
        if self.store.exists("fact_reviews"):
            return
        known = normalise_landed(history.select(*REVIEW_KEY)).select(fingerprint().alias("fingerprint")).distinct()
        self.store.write_all({"dimensions": star.rank_dimensions(history), "fingerprints": known,
                              "fact_reviews": history.sparkSession.createDataFrame([], _FACT_SCHEMA)}, meta={"loaded_days": []})

    def load(self, landing: DataFrame, stop: DataFrame, lexicon: DataFrame, days: list[dt.date] | None = None) -> list[str]:
        """Load those of ``days`` (all days of ``landing`` by default) that aren't loaded yet, and return them."""
        loaded = self.store.meta()["loaded_days"]
        wanted = landed_days(landing) if days is None else [day.isoformat() for day in days]
        pending = sorted(set(wanted) - set(loaded))
        if not pending:
            return []
        landed = normalise_landed(landing.where(F.to_date("landed_at").cast("string").isin(pending)).select(*REVIEW_KEY, "landed_at"))
        reviews = (landed.groupBy(*REVIEW_KEY).agg(F.min(F.to_date("landed_at")).alias("landing_day"))
                   .withColumn("fingerprint", fingerprint()).join(self.store.read("fingerprints"), "fingerprint", "left_anti"))
        cleaned = clean_text_column(reviews, stop, out_col="cleaned").checkpoint()
        labelled = score_sentiment(cleaned, lexicon, key="fingerprint").withColumnRenamed("label", "sentiment").drop("cleaned", "polarity").checkpoint()
        dimensions = self.store.read("dimensions")
        added = new_labels(dimensions, labelled).checkpoint()
        facts = star.attach_keys(labelled, dimensions.unionByName(added)).select(*FACT_COLUMNS)
        staged = {"dimensions": added, "fact_reviews": facts, "fingerprints": labelled.select("fingerprint")}
        self.store.write_all({}, append=staged, meta={"loaded_days": sorted(loaded + pending)})
        return pending


def new_labels(dimensions: DataFrame, reviews: DataFrame) -> DataFrame:
    """(dimension, label, key_id) of the labels that ``dimensions`` lacks.

    Labels are numbered after each dimension's largest key: by the first ``landing_day`` of
    a review that has them, then in code-point order, NULL last.
    """
    labels = star.dimension_labels(reviews, extra=["landing_day"]).groupBy("dimension", "label").agg(F.min("landing_day").alias("day"))
    known = dimensions.select(F.col("dimension").alias("_dimension"), F.col("label").alias("_label"))
    fresh = labels.join(known, (F.col("dimension") == F.col("_dimension")) & F.col("label").eqNullSafe(F.col("_label")), "left_anti")
    numbered = number_in_order(fresh, [F.col("dimension"), F.col("day"), F.col("label").asc_nulls_last()], "_number")
    firsts = numbered.groupBy("dimension").agg(F.min("_number").alias("_first"))
    tops = dimensions.groupBy("dimension").agg(F.max("key_id").alias("_top"))
    return (numbered.join(firsts, "dimension").join(tops, "dimension", "left")
            .select("dimension", "label", (F.coalesce("_top", F.lit(0)) + F.col("_number") - F.col("_first") + 1).alias("key_id")))


def load_star_by_day(spark: SparkSession, root: str, store: str | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """Load the landing days that ``store`` lacks and return all facts loaded so far."""
    star_tables = DailyStar(TableStore(spark, store or scratch_path(spark, "star-by-day")))
    star_tables.ensure_tables(stored_reviews(spark, root))
    star_tables.load(read_table(spark, root, "landing_reviews"), stop_words(spark, root), read_table(spark, root, "lexicon"), days)
    return star_tables.store.read("fact_reviews")
