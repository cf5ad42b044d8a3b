import pytest
from pyspark.sql import functions as F

from branchpulse.operators.rating_sentiment import learn_word_sentiment, rating_target, score_word_sentiment
from branchpulse.plans import enrichment
from branchpulse.plans.text_prep import CLEANED_REVIEWS_CTE
from tests.duckdb_compare import duckdb_rows


def test_unseen_reviews_are_judged_right(spark, sf001):
    """At least 85% of held-back reviews get the sentiment that their stars say; equal texts get equal probabilities."""
    _, rows = duckdb_rows(sf001, f"WITH {CLEANED_REVIEWS_CTE} SELECT id, cleaned, rating, review_text FROM cleaned")
    rated = {i: 4 <= rating <= 5 for i, _, rating, _ in rows if rating in (1, 2, 4, 5)}
    learned = {text for i, text, _, _ in rows if i in rated and i % 5}
    assert sum(1 for i in rated if i % 5) >= 1000
    got = {r["id"]: r for r in enrichment.sentiment_from_ratings(spark, sf001).collect()}
    assert set(got) == {row[0] for row in rows}
    unseen = [i for i, text, _, raw in rows if i in rated and i % 5 == 0 and text not in learned and any(c.isalpha() for c in raw or "")]
    right = sum((got[i]["sentiment"] == "Positive") == rated[i] for i in unseen)
    assert right >= 0.85 * len(unseen)
    by_text = {}
    for i, text, _, _ in rows:
        by_text.setdefault(text, set()).add(got[i]["positive_probability"])
        assert got[i]["target"] == ({True: "Positive", False: "Negative"}[rated[i]] if i in rated else None)
    assert all(len(values) == 1 for values in by_text.values())


def test_words_decide_and_unknown_ones_say_nothing(spark):
    texts = [(1, "good staff", 5.0), (2, "good", 4.0), (3, "bad staff", 1.0), (4, "bad bad", 2.0), (5, "odd", 3.0), (6, "", None)]
    frame = spark.createDataFrame(texts, "id long, cleaned string, rating double").withColumn("target", rating_target(F.col("rating")))
    got = {r["id"]: r for r in score_word_sentiment(frame, learn_word_sentiment(frame)).collect()}
    assert [got[i]["sentiment"] for i in (1, 2, 3, 4)] == ["Positive", "Positive", "Negative", "Negative"]
    assert got[5]["positive_probability"] == got[6]["positive_probability"] == pytest.approx(0.5)
    nothing = score_word_sentiment(frame, learn_word_sentiment(frame.limit(0))).collect()
    assert {r["positive_probability"] for r in nothing} == {0.5}
