import datetime as dt

import pytest

from branchpulse.plans import star_by_day
from branchpulse.schemas import LANDING_BATCH_SCHEMA, RAW_REVIEWS_SCHEMA
from branchpulse.sources.store import TableStore
from tests.duckdb_compare import normalised


def load(spark, root, store, steps):
    """Load in the given steps; returns the facts and the keys."""
    for days in steps:
        facts = star_by_day.load_star_by_day(spark, root, store, days)
    return normalised(facts.collect()), normalised(TableStore(spark, store).read("dimensions").collect())


@pytest.fixture
def planted(spark, tmp_path):
    """Made-up reviews: one stored, then three landing days with copies, new labels and missing text."""
    written, landed = dt.datetime(2024, 5, 1), lambda day, hour=8: dt.datetime(2025, 1, day, hour)
    spark.createDataFrame([(7, "p1", "Beta", "Beta Branch", "Old St", "en", "Positive", None, "good", 5.0, written)], RAW_REVIEWS_SCHEMA) \
        .write.parquet(str(tmp_path / "raw_reviews.parquet"))
    known, zeta = ("p1", "Beta", "Beta Branch", "Old St", "good", 5.0, written), ("p2", "Zeta", "Zeta Branch", "", "bad", 1.0, written)
    alpha = ("p3", "Alpha", "Alpha Branch", "New St", "", None, None)
    rows = [(*known, landed(1)), (*zeta, landed(1)), (*zeta, landed(1, 9)), (*alpha, landed(2)), (*zeta, landed(2)), (*alpha, landed(3)),
            ("p3", "Beta", "Alpha Branch", "New St", "good", 3.0, written, landed(3))]
    spark.createDataFrame(rows, LANDING_BATCH_SCHEMA).write.parquet(str(tmp_path / "landing_reviews.parquet"))
    spark.createDataFrame([("good", "term", 1), ("bad", "term", -1)], "word string, kind string, weight int") \
        .selectExpr("word", "kind", "CAST(weight AS DECIMAL(4,2)) AS weight").write.parquet(str(tmp_path / "lexicon.parquet"))
    spark.createDataFrame([("the", "en")], "word string, lang string").write.parquet(str(tmp_path / "stop_words.parquet"))
    return str(tmp_path)


def test_keys_follow_the_days_and_never_change(spark, planted, tmp_path):
    days = [dt.date(2025, 1, n) for n in (1, 2, 3)]
    facts, keys = load(spark, planted, str(tmp_path / "once"), [None])
    want = {("bank", "Beta"): 1, ("bank", "Zeta"): 2, ("bank", "Alpha"): 3, ("branch", "Beta Branch"): 1, ("branch", "Zeta Branch"): 2,
            ("branch", "Alpha Branch"): 3, ("location", "Old St"): 1, ("location", None): 2, ("location", "New St"): 3,
            ("sentiment", "Positive"): 1, ("sentiment", "Negative"): 2, ("sentiment", "Neutral"): 3}
    assert {(d, label): key for d, label, key in keys} == want and len(keys) == len(want)
    assert [(str(f[0]), *f[1:7]) for f in sorted(facts, key=lambda f: (f[0], f[2]))] == [
        ("2025-01-01", "p2", 2, 2, None, 2, "bad"), ("2025-01-02", "p3", 3, 3, 3, 3, None), ("2025-01-03", "p3", 1, 3, 3, 1, "good")]
    assert load(spark, planted, str(tmp_path / "daily"), [[day] for day in days] + [[days[0]], None]) == (facts, keys)


def test_loading_in_parts_gives_the_same_star(spark, sf0001, tmp_path):
    half = [dt.date(2025, 1, 6) + dt.timedelta(days=n) for n in range(40)]
    assert load(spark, sf0001, str(tmp_path / "parts"), [half, None, None]) == load(spark, sf0001, str(tmp_path / "once"), [None])
