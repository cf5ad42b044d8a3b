"""The daily chain: load landed reviews, deduplicate, clean, label, rebuild and
check the star schema, and export the dashboard table.

Every step writes into one versioned store. The landing days of a load are
recorded in the same commit as its rows, so no day is ever loaded twice; the later
steps are recomputed from the stored table and give the same tables again.
The enriched table is written once and every later step reads it back. The
export is published only when all sixteen checks pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.functions.text import tokens
from branchpulse.operators import language as lang
from branchpulse.operators import quality, star
from branchpulse.operators.cleaning import clean_reviews
from branchpulse.operators.dedup import dedup_reviews
from branchpulse.operators.sentiment import score_sentiment
from branchpulse.plans.landing_jobs import load_batch
from branchpulse.plans.topic_jobs import relabel_topics
from branchpulse.schemas import RAW_REVIEW_COLUMNS, REVIEW_KEY
from branchpulse.session import scratch_path
from branchpulse.sources.store import TableStore
from branchpulse.sources.tables import read_table, table_path


@dataclass
class DailyResult:
    export: DataFrame
    report: list
    published: bool
    store: TableStore


def enrich(reviews: DataFrame, stop_words: DataFrame, lexicon: DataFrame, model: lang.LanguageModel) -> DataFrame:
    """Deduplicate, clean and impute, then fill missing language and sentiment
    from the cleaned text and relabel every topic."""
    # Cleaning reads its input twice, first for the mean rating: look for copies only once.
    cleaned = clean_reviews(dedup_reviews(reviews).checkpoint(), stop_words)
    pending = F.col("language").isNull()
    with_lang = (lang.detect(cleaned, model, "review_text", only=pending)
                 .withColumn("language", F.coalesce("language", "detected")).drop("detected"))
    scored = (score_sentiment(with_lang, lexicon, text_col="review_text")
              .withColumn("sentiment", F.coalesce("sentiment", "label")).select(*RAW_REVIEW_COLUMNS))
    # Labelled rows feed both the topic model's passes and the final table:
    # materialise them once so detection and scoring run a single time.
    scored = scored.checkpoint(eager=True)
    tokenized = scored.select("id", tokens("review_text").alias("tokens"))
    return relabel_topics(scored, tokenized)


def run_daily(spark: SparkSession, store_root: str, landing: DataFrame, history: str, stop_words: DataFrame,
              lexicon: DataFrame, samples: DataFrame, day: dt.date | None = None,
              strict: bool = False) -> DailyResult:
    """Run the chain for one landing day, or for every day not loaded yet when ``day`` is None.

    A failed check always withholds the export; with ``strict`` it also raises
    ``QualityGateError`` after the report is written.
    """
    store = TableStore(spark, store_root)
    if not store.exists("raw_reviews"):
        store.commit(replace={"raw_reviews": history})
    loaded = store.meta().get("loaded_days", [])
    landed_on = F.coalesce(F.to_date("landed_at").cast("string"), F.lit("undated"))
    days = [day.isoformat()] if day else [r[0] for r in landing.select(landed_on).distinct().collect()]
    pending = sorted(set(days) - set(loaded))
    if pending:
        batch = landing.filter(landed_on.isin(pending))
        load_batch(spark, store, batch.select(*REVIEW_KEY, "landed_at"), meta={"loaded_days": loaded + pending},
                   csv_snapshot=False)
    model = lang.fit_profiles(samples)
    enriched_rows = enrich(store.read("raw_reviews"), stop_words, lexicon, model)
    store.write("enriched", enriched_rows)
    enriched = store.read("enriched")
    long_dims = star.rank_dimensions(enriched)
    tables = {f"dim_{name}": star.dimension_table(long_dims, name) for name in star.DIMENSION_NAMES}
    tables["fact_reviews"] = star.build_fact_reviews(enriched, long_dims)
    store.write_all(tables)
    report = quality.quality_report(store.read("fact_reviews"), long_dims)
    store.write("check_report", report)
    rows = store.read("check_report").collect()
    export = star.export_table(enriched, long_dims)
    published = all(r["passed"] for r in rows)
    if published:
        store.write("export", export, fmt="csv")
    store.commit(meta={"export_published": published, "last_run": pending})
    if strict:
        quality.enforce(rows)
    return DailyResult(export, rows, published, store)


def daily_review_run(spark: SparkSession, root: str, store: str | None = None, day: dt.date | None = None) -> DataFrame:
    """The whole chain over the landed rows of ``root`` that ``store`` lacks, or those of
    one ``day``; returns the export rows (published as CSV only when the checks pass)."""
    result = run_daily(spark, store or scratch_path(spark, "daily"),
                       read_table(spark, root, "landing_reviews"), table_path(root, "raw_reviews"),
                       read_table(spark, root, "stop_words"), read_table(spark, root, "lexicon"),
                       read_table(spark, root, "language_samples"), day)
    return result.export
