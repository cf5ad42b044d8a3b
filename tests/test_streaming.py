"""Stream handlers on small landing batches built here (made-up rows)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from branchpulse.schemas import LANDING_BATCH_SCHEMA
from branchpulse.sources.landing import write_landing_batches
from branchpulse.streaming import jobs, ratings

D = dt.datetime


def _rows(spark, rows):
    return spark.createDataFrame(
        [(p, "B", "B Branch", "L", t, r, rd, la) for p, t, r, rd, la in rows], LANDING_BATCH_SCHEMA)


def test_daily_windows_watermark_restart_and_replay(spark, tmp_path):
    day1 = [("P1", "a", 5.0, D(2025, 1, 1, 10), D(2025, 1, 6, 1)), ("P1", "b", 0.0, D(2025, 1, 1, 11), D(2025, 1, 6, 2)),
            ("P2", "c", None, None, D(2025, 1, 6, 3))]
    day2 = [("P1", "d", 1.0, D(2024, 11, 1), D(2025, 1, 7, 1)), ("P1", "e", 3.0, D(2024, 12, 15), D(2025, 1, 7, 2)),
            ("P2", "f", float("nan"), D(2025, 1, 2), D(2025, 1, 7, 3))]
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    write_landing_batches(_rows(spark, day1), source)
    store = jobs.daily_rating_stream(spark, source, work)
    write_landing_batches(_rows(spark, day2), source)
    store = jobs.daily_rating_stream(spark, source, work)
    got = {r["window_start"]: (r["reviews"], r["rated"], r["mean_rating"]) for r in ratings.daily_windows(store).collect()}
    # watermark of day 2 = 2025-01-01 11:00 - 30 days = 2024-12-02 11:00: the 2024-11-01 row is late
    assert got == {D(2025, 1, 1): (2, 1, 5.0), D(2024, 12, 15): (1, 1, 3.0), D(2025, 1, 2): (1, 0, None)}
    late = sorted((r["place_id"], r["review_date"], r["watermark"]) for r in store.read("late_rows").collect())
    assert late == [("P1", D(2024, 11, 1), D(2024, 12, 2, 11)), ("P2", None, None)]
    before = store.snapshot()[0]
    handler = ratings.DailyRatingHandler(spark, store)
    handler(_rows(spark, day2), store.meta()["last_batch"])
    assert store.snapshot()[0] == before


def test_alerts_emitted_once_per_closed_week(spark, tmp_path):
    week1 = [("P1", str(i), 2.0, D(2025, 1, 1), D(2025, 1, 6, i)) for i in range(3)]
    week1 += [("P2", str(i), 5.0, D(2025, 1, 1), D(2025, 1, 7, i)) for i in range(3)]
    week2 = [("P1", "x", 1.0, D(2025, 1, 1), D(2025, 1, 13, 1)), ("P1", "y", 2.0, D(2025, 1, 1), D(2025, 1, 14, 1)),
             ("P1", "z", 0.0, D(2025, 1, 1), D(2025, 1, 14, 2)), ("P1", "w", 2.5, D(2025, 1, 1), D(2025, 1, 15, 1))]
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    write_landing_batches(_rows(spark, week1), source)
    jobs.rating_alert_stream(spark, source, work)
    write_landing_batches(_rows(spark, week2), source)
    store = jobs.rating_alert_stream(spark, source, work)
    emitted = [(r["place_id"], r["week"]) for r in store.read("alerts").collect()]
    assert emitted == [("P1", dt.date(2025, 1, 6))]
    final = sorted((r["place_id"], r["week"], r["rated"]) for r in ratings.current_alerts(store).collect())
    assert final == [("P1", dt.date(2025, 1, 6), 3), ("P1", dt.date(2025, 1, 13), 3)]
    jobs.rating_alert_stream(spark, source, work)
    assert store.read("alerts").count() == 1


def test_ingest_skips_known_and_repeated_reviews(spark, tmp_path):
    history = spark.createDataFrame(
        [(5, "P1", "B", "B Branch", "L", None, None, None, "old", 4.0, D(2024, 1, 1))],
        "id long, place_id string, bank_name string, branch_name string, location string, language string, "
        "sentiment string, topic string, review_text string, rating double, review_date timestamp_ntz")
    hist_path = str(tmp_path / "history")
    history.write.parquet(hist_path)
    batch = [("P1", "old", 4.0, D(2024, 1, 1), D(2025, 1, 6, 1)), ("P1", "new", 5.0, D(2024, 2, 1), D(2025, 1, 6, 2)),
             ("P1", "new", 5.0, D(2024, 2, 1), D(2025, 1, 6, 3)), ("P2", "", 1.0, D(2024, 3, 1), D(2025, 1, 7, 1))]
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    write_landing_batches(_rows(spark, batch), source)
    stop = spark.createDataFrame([("the", "en")], "word string, lang string")
    lexicon = spark.createDataFrame([("new", "term", Decimal("0.50"))], "word string, kind string, weight decimal(4,2)")
    samples = spark.createDataFrame([(1, "en", "the new branch"), (2, "fr", "la nouvelle agence")],
                                    "sample_id long, lang string, text string")
    store = jobs.ingest_landing_stream(spark, source, work, hist_path, stop, lexicon, samples, refresh_star=False)
    rows = sorted((r["id"], r["place_id"], r["review_text"], r["sentiment"]) for r in jobs.ingested_reviews(store).collect())
    assert rows == [(6, "P1", "new", "Positive"), (7, "P2", None, "Neutral")]
    jobs.ingest_landing_stream(spark, source, work, hist_path, stop, lexicon, samples, refresh_star=False)
    assert store.read("raw_reviews").count() == 3
    assert store.read("raw_reviews").filter(F.col("id") == 5).count() == 1


def test_a_landing_day_may_arrive_in_parts(spark, tmp_path):
    # the second part's review is older than the first part's by over 30 days, but no earlier day was landed
    parts = [[("P1", "a", 5.0, D(2025, 1, 1), D(2025, 1, 6, 1))], [("P1", "b", 4.0, D(2024, 6, 1), D(2025, 1, 6, 9))]]
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for part in parts:
        write_landing_batches(_rows(spark, part), source)
        store = jobs.daily_rating_stream(spark, source, work)
    assert store.read("late_rows").count() == 0
    assert ratings.daily_windows(store).count() == 2


def test_failed_check_keeps_the_published_export(spark, tmp_path):
    columns = ("id long, place_id string, bank_name string, branch_name string, location string, language string, "
               "sentiment string, topic string, review_text string, rating double, review_date timestamp_ntz")
    history = str(tmp_path / "history")
    spark.createDataFrame([(1, "P1", "B", "B Branch", "L", "en", "Neutral", None, "old", 4.0, D(2024, 1, 1))], columns).write.parquet(history)
    stop = spark.createDataFrame([("the", "en")], "word string, lang string")
    lexicon = spark.createDataFrame([("new", "term", Decimal("0.50"))], "word string, kind string, weight decimal(4,2)")
    samples = spark.createDataFrame([(1, "en", "the new branch")], "sample_id long, lang string, text string")
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")

    def land(text, location, day):
        row = [("P1", "B", "B Branch", location, text, 5.0, D(2024, 2, 1), D(2025, 1, day))]
        write_landing_batches(spark.createDataFrame(row, LANDING_BATCH_SCHEMA), source)
        return jobs.ingest_landing_stream(spark, source, work, history, stop, lexicon, samples)

    store = land("new", "L", 6)
    published = store.folders("export")
    assert len(published) == 1 and store.read("fact_reviews").count() == 2
    store = land("newer", None, 7)  # a NULL location fails its not-null check
    assert store.folders("export") == published
    assert store.read("fact_reviews").count() == 3
    assert store.read("check_report").where("not passed").count() == 1
