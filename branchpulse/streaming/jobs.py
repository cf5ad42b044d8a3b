"""Restartable streaming jobs: each reads a landing folder and keeps its
checkpoint and its output store in one working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchpulse.operators import language as lang
from branchpulse.sources.store import TableStore
from branchpulse.streaming import ratings
from branchpulse.streaming.ingest import IngestHandler
from branchpulse.streaming.runner import run_stream


def _parts(work: str) -> tuple[str, str]:
    return f"{work.rstrip('/')}/checkpoint", f"{work.rstrip('/')}/store"


def ingest_landing_stream(spark: SparkSession, source: str, work: str, history: str, stop_words: DataFrame,
                          lexicon: DataFrame, samples: DataFrame, refresh_star: bool = True) -> TableStore:
    """Append new landed reviews to the review table that starts as the Parquet
    table at ``history``; labels, star schema and export are refreshed per batch."""
    checkpoint, root = _parts(work)
    store = TableStore(spark, root)
    if not store.exists("raw_reviews"):
        store.commit(replace={"raw_reviews": history})
    model = saved_language_model(store, samples)
    run_stream(spark, source, checkpoint, IngestHandler(spark, store, stop_words, lexicon, model, refresh_star))
    return store


def saved_language_model(store: TableStore, samples: DataFrame) -> lang.LanguageModel:
    """The language model kept in the store, fitted and saved on first use, so a
    restarted stream labels with the same model."""
    meta = store.meta()
    if store.exists("language_profiles") and "languages" in meta:
        return lang.LanguageModel(store.read("language_profiles"),
                                  [tuple(x) for x in meta["languages"]])
    model = lang.fit_profiles(samples)
    folder = store.stage("language_profiles", model.profiles)
    store.commit(replace={"language_profiles": folder},
                 meta={"languages": [list(x) for x in model.languages]})
    return lang.LanguageModel(store.read("language_profiles"), model.languages)


def ingested_reviews(store: TableStore) -> DataFrame:
    """Reviews the stream appended (all batches so far)."""
    return store.read("new_reviews")


def daily_rating_stream(spark: SparkSession, source: str, work: str) -> TableStore:
    checkpoint, root = _parts(work)
    store = TableStore(spark, root)
    run_stream(spark, source, checkpoint, ratings.DailyRatingHandler(spark, store))
    return store


def rating_alert_stream(spark: SparkSession, source: str, work: str) -> TableStore:
    checkpoint, root = _parts(work)
    store = TableStore(spark, root)
    run_stream(spark, source, checkpoint, ratings.WeeklyAlertHandler(spark, store))
    return store
