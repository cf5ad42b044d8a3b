"""Streaming rating aggregates over landed reviews.

``DailyRatingHandler`` keeps per-day rating windows under a 30-day event-time
watermark: for each landing day, in order, the watermark is the largest
review_date of all earlier landing days minus the delay; rows older than it (or
without a date) are late, go to a side output, and are not counted. Windows are
never closed early, so every kept row counts in its day window. Window partial
sums are merged into a state table that grows with the number of days of
review_date, not with the rows.

``WeeklyAlertHandler`` sums ratings per place and ISO week of landing. A week is
closed once a later landing week has been seen (landing time only grows); its
alerts are then emitted once to the alert sink and its state dropped, so state
holds only the open week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.functions.text import ntz_literal, week_start
from branchpulse.sources.store import TableStore
from branchpulse.streaming.runner import already_done

WATERMARK_DELAY = dt.timedelta(days=30)
ALERT_MIN_RATED = 3
ALERT_MAX_MEAN = 2.5


def _day_watermarks(batch: DataFrame, known: dict[str, str],
                    delay: dt.timedelta) -> tuple[dict, dict[str, str]]:
    """Watermark of every landing day in the batch, and the largest review_date of every
    landing day so far. A day's watermark comes from earlier days only, so it doesn't
    matter in how many parts a day arrives. One row per landing day reaches the driver."""
    largest = {dt.date.fromisoformat(d): dt.datetime.fromisoformat(m) for d, m in known.items()}
    days = [(r["d"], r["m"]) for r in batch.groupBy(F.to_date("landed_at").alias("d")).agg(F.max("review_date").alias("m")).collect()]
    for day, latest in days:
        if day is not None and latest is not None:
            largest[day] = max(latest, largest.get(day, latest))
    earlier = {day: [m for d, m in largest.items() if d < day] for day, _ in days if day is not None}
    marks = {day: max(found) - delay if found else None for day, found in earlier.items()}
    return marks, {d.isoformat(): m.isoformat() for d, m in largest.items()}


def _mark_column(marks: dict):
    day = F.to_date("landed_at")
    out = F.lit(None).cast("timestamp_ntz")
    for d, w in marks.items():
        if w is not None:
            out = F.when(day == F.lit(d), ntz_literal(w)).otherwise(out)
    return out


class DailyRatingHandler:
    """foreachBatch handler for daily event-time windows with a watermark."""

    def __init__(self, spark: SparkSession, store: TableStore, delay: dt.timedelta = WATERMARK_DELAY):
        self.spark, self.store, self.delay = spark, store, delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if already_done(self.store, batch_id):
            return
        marks, largest = _day_watermarks(batch, self.store.meta().get("max_review_dates", {}), self.delay)
        tagged = batch.withColumn("watermark", _mark_column(marks))
        # No watermark (first landing day): only a missing review_date is late.
        late_cond = F.col("review_date").isNull() | F.coalesce(F.col("review_date") < F.col("watermark"), F.lit(False))
        late = tagged.filter(late_cond).select("place_id", "review_date", "landed_at", "rating", "watermark")
        r = F.col("rating")
        rated = r.isNotNull() & ~F.isnan(r) & (r != 0)
        partial = (tagged.filter(~late_cond)
                   .groupBy(F.to_date("review_date").cast("timestamp_ntz").alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(rated).alias("rated"),
                        F.sum(F.when(rated, r)).alias("rating_sum")))
        if self.store.exists("windows"):
            old = self.store.read("windows")
            merged = (old.unionByName(partial).groupBy("window_start")
                      .agg(F.sum("reviews").alias("reviews"), F.sum("rated").alias("rated"),
                           F.sum("rating_sum").alias("rating_sum")))
        else:
            merged = partial
        self.store.write_all({"windows": merged}, append={"late_rows": late},
                             meta={"last_batch": batch_id, "max_review_dates": largest})


def daily_windows(store: TableStore) -> DataFrame:
    """(window_start, reviews, rated, mean_rating) of the windows kept so far."""
    w = store.read("windows")
    return w.select("window_start", F.col("reviews").cast("long"), F.col("rated").cast("long"),
                    F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).cast("double")
                    .alias("mean_rating"))


class WeeklyAlertHandler:
    """foreachBatch handler: weekly low-rating alerts per place, each emitted once."""

    def __init__(self, spark: SparkSession, store: TableStore, min_rated: int = ALERT_MIN_RATED,
                 max_mean: float = ALERT_MAX_MEAN):
        self.spark, self.store = spark, store
        self.min_rated, self.max_mean = min_rated, max_mean

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if already_done(self.store, batch_id):
            return
        r = F.col("rating")
        valid = r.isNotNull() & (r >= 1) & (r <= 5)
        partial = (batch.filter(valid).groupBy("place_id", week_start("landed_at").alias("week"))
                   .agg(F.count(F.lit(1)).alias("rated"), F.sum(r).alias("rating_sum")))
        seen = batch.agg(F.max(week_start("landed_at"))).first()[0]
        prior = self.store.meta().get("latest_week")
        known = [x for x in (seen, dt.date.fromisoformat(prior) if prior else None) if x is not None]
        if not known:
            self.store.commit(meta={"last_batch": batch_id})
            return
        latest = max(known)
        state = partial
        if self.store.exists("open_weeks"):
            state = (self.store.read("open_weeks").unionByName(partial).groupBy("place_id", "week")
                     .agg(F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum")))
        state = state.checkpoint(eager=True)
        closed = state.filter(F.col("week") < F.lit(latest))
        alerts = alert_rows(closed, self.min_rated, self.max_mean)
        if self.store.exists("alerts"):
            alerts = alerts.join(self.store.read("alerts").select("place_id", "week"), ["place_id", "week"], "left_anti")
        still_open = state.filter(F.col("week") >= F.lit(latest))
        self.store.write_all({"open_weeks": still_open}, append={"alerts": alerts},
                             meta={"last_batch": batch_id, "latest_week": latest.isoformat()})


def alert_rows(state: DataFrame, min_rated: int = ALERT_MIN_RATED, max_mean: float = ALERT_MAX_MEAN) -> DataFrame:
    mean = (F.col("rating_sum") / F.col("rated")).cast("double")
    return (state.select("place_id", "week", F.col("rated").cast("long"), mean.alias("mean_rating"))
            .filter((F.col("rated") >= min_rated) & (F.col("mean_rating") <= max_mean)))


def current_alerts(store: TableStore) -> DataFrame:
    """Alerts emitted for closed weeks plus those the open week meets so far."""
    emitted = store.read("alerts") if store.exists("alerts") else None
    pending = alert_rows(store.read("open_weeks")) if store.exists("open_weeks") else None
    parts = [p for p in (emitted, pending) if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
