"""Incremental ingestion: append only reviews not stored yet, then enrich and
refresh the star schema, batch by batch.

A landed row is new when no stored row and no earlier-landed row equals it in
the seven review columns ('' read as NULL, NULL equal to NULL, exact text). History of
any age counts, so there is no event-time watermark here. Rows are recognised by a
256-bit fingerprint of these columns, kept in a table of its own, so stored text isn't
read again.

The star schema grows with each batch: new labels get new keys, and only new reviews
add facts. The export is published only when all checks pass; else the last one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.operators import language as lang
from branchpulse.operators.landing import normalise_landed
from branchpulse.operators.keys import assign_serial_ids, max_value
from branchpulse.operators.sentiment import score_sentiment
from branchpulse.operators.cleaning import clean_text_column
from branchpulse.operators import quality, star
from branchpulse.schemas import ENRICHMENT_COLUMNS, RAW_REVIEW_COLUMNS, REVIEW_KEY
from branchpulse.sources.store import TableStore
from branchpulse.streaming.runner import already_done


def fingerprint() -> Column:
    """SHA-256 of the seven review columns; lengths and a mark for NULL keep different rows apart."""
    written = [F.col(c) + F.lit(0.0) if c == "rating" else F.col(c) for c in REVIEW_KEY]
    text = [F.coalesce(F.concat(F.length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in written]
    return F.unhex(F.sha2(F.concat(*text), 256))


def new_reviews(batch: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Rows of the batch that repeat neither a fingerprinted review nor an earlier row of
    the batch; one row per review with its earliest landing time."""
    landed = normalise_landed(batch.select(*REVIEW_KEY, "landed_at"))
    firsts = landed.groupBy(*REVIEW_KEY).agg(F.min("landed_at").alias("landed_at"))
    return firsts.withColumn("fingerprint", fingerprint()).join(fingerprints, "fingerprint", "left_anti").drop("fingerprint")


class IngestHandler:
    """foreachBatch handler: append new reviews with fresh ids, label their
    language and sentiment, and bring the star schema and export up to date."""

    def __init__(self, spark: SparkSession, store: TableStore, stop_words: DataFrame, lexicon: DataFrame,
                 model: lang.LanguageModel, refresh_star: bool = True):
        self.spark, self.store = spark, store
        self.stop_words, self.lexicon, self.model = stop_words, lexicon, model
        self.refresh_star = refresh_star

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if already_done(self.store, batch_id):
            return
        stored = self.store.read("raw_reviews")
        if not self.store.exists("fingerprints"):
            self.store.write("fingerprints", normalise_landed(stored.select(*REVIEW_KEY)).select(fingerprint().alias("fingerprint")))
        fresh = new_reviews(batch, self.store.read("fingerprints"))
        last_id = int(self.store.meta().get("max_id", max_value(stored, "id")))
        numbered = assign_serial_ids(fresh, last_id, ["landed_at"])
        rows = numbered.select(*[F.col(c) if c not in ENRICHMENT_COLUMNS else F.lit(None).cast("string").alias(c)
                                 for c in RAW_REVIEW_COLUMNS])
        labelled = self._label(rows)
        segment = self.store.stage("raw_reviews", labelled)
        added = self.spark.read.parquet(segment)
        new_max = max_value(added, "id", last_id)
        replace, append = {}, {"raw_reviews": segment, "new_reviews": segment}
        append["fingerprints"] = self.store.stage("fingerprints", added.select(fingerprint().alias("fingerprint")))
        if self.refresh_star:
            self._extend_star(stored, added, replace, append)
        self.store.commit(replace=replace, append=append, meta={"last_batch": batch_id, "max_id": new_max})

    def _extend_star(self, stored: DataFrame, added: DataFrame, replace: dict[str, str], append: dict[str, str]) -> None:
        """Stage new labels, facts, the check report and, if all checks pass, the export."""
        known = self.store.read("dimensions") if self.store.exists("dimensions") else None
        reviews = stored.unionByName(added) if known is None else added
        labels = star.extend_dimensions(known, reviews)
        dimensions = (labels if known is None else known.unionByName(labels)).checkpoint(eager=True)
        replace["dimensions"] = self.store.stage("dimensions", dimensions)
        append["fact_reviews"] = self.store.stage("fact_reviews", star.append_fact_rows(None, reviews, dimensions))
        # Facts of earlier batches were checked with them, and keys never go away.
        report = quality.quality_report(self.spark.read.parquet(append["fact_reviews"]), dimensions)
        replace["check_report"] = self.store.stage("check_report", report)
        if self.spark.read.parquet(replace["check_report"]).where("not passed").limit(1).count() == 0:
            replace["export"] = self.store.stage("export", star.export_table(stored.unionByName(added), dimensions), fmt="csv")

    def _label(self, rows: DataFrame) -> DataFrame:
        # Detection and scoring both read the cleaned text: clean the new rows once.
        cleaned = clean_text_column(rows, self.stop_words, out_col="cleaned").checkpoint(eager=True)
        detected = lang.detect(cleaned, self.model, "cleaned").withColumn("language", F.col("detected"))
        scored = score_sentiment(detected, self.lexicon).withColumn("sentiment", F.col("label"))
        return scored.select(*RAW_REVIEW_COLUMNS)
