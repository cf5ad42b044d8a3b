from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchpulse.plans import enrichment as en
from tests.duckdb_compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentiment_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(en.score_review_sentiment(spark, root), root, en.SCORE_REVIEW_SENTIMENT_SQL)


CASES = [  # cleaned text, polarity, label
    ("great service", 0.8, "Positive"),
    ("terrible slow staff", -0.65, "Negative"),
    ("good", 0.7, "Positive"),
    ("really good advice", 0.91, "Positive"),
    ("never helpful", -0.25, "Negative"),
    ("dont like atm", 0.0, "Neutral"),
    ("slowslow slow slow", -0.3, "Negative"),
    ("", 0.0, "Neutral"),
    ("Avis non disponible", 0.0, "Neutral"),
    ("not really good", -0.455, "Negative"),
    ("really really terrible", -1.0, "Negative"),
    ("good x y", 0.7, "Positive"),
    ("not x good", 0.7, "Positive"),
    ("good slow slow", 0.1 / 3, "Positive"),
]


def test_sentiment_cases(spark):
    import branchpulse.operators.sentiment as s
    lexicon = spark.createDataFrame(
        [("good", "term", Decimal("0.70")), ("great", "term", Decimal("0.80")), ("helpful", "term", Decimal("0.50")),
         ("slow", "term", Decimal("-0.30")), ("terrible", "term", Decimal("-1.00")),
         ("really", "modifier", Decimal("1.30")), ("no", "negator", Decimal("-0.50")),
         ("not", "negator", Decimal("-0.50")), ("never", "negator", Decimal("-0.50"))],
        "word string, kind string, weight decimal(4,2)")
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "id long, cleaned string")
    got = {r["id"]: (r["polarity"], r["label"]) for r in s.score_sentiment(df, lexicon).collect()}
    for i, (_, pol, label) in enumerate(CASES):
        assert got[i][0] == pytest.approx(pol, abs=1e-12), CASES[i]
        assert got[i][1] == label, CASES[i]


def test_language_holdout_accuracy(spark, data_root):
    rows = en.language_holdout_accuracy(spark, f"{data_root}/sf0.1").collect()
    assert {r["lang"] for r in rows} == {"fr", "en", "es", "ar"}
    for r in rows:
        assert r["accuracy"] >= 0.9, r


def test_detection_on_cleaned_holdout_meets_bar(spark, data_root):
    from branchpulse.operators import language as lang
    from branchpulse.plans.inputs import stop_words
    root = f"{data_root}/sf0.1"
    samples = spark.read.parquet(f"{root}/language_samples.parquet")
    held = F.col("sample_id") % 5 == 0
    model = lang.fit_profiles(samples.filter(~held))
    test = en.with_cleaned(samples.filter(held & (F.col("text") != "")).withColumnRenamed("sample_id", "id")
                           .withColumnRenamed("text", "review_text"), stop_words(spark, root))
    out = lang.detect(test, model, "cleaned").filter(F.col("cleaned").rlike(r"\p{L}"))
    n = out.count()
    correct = out.filter(F.col("detected") == F.col("lang")).count()
    assert correct >= 0.95 * n


def test_detection_adds_up_all_grams_without_a_row_for_each(spark, capsys):
    """The samples and texts are made up."""
    from branchpulse.operators import language as lang
    samples = [(0, "aa", "ab a cab b"), (1, "bb", "ba bb 𝒳 éa b"), (2, "cc", "c ca é cc a")]
    model = lang.fit_profiles(spark.createDataFrame(samples, "sample_id long, lang string, text string"))
    texts = ["ab", "b a b a", "É, é 𝒳a", "c", "cab ba éa 𝒳 𝒳", "zz z", "12 !", "", None]
    found = lang.detect(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), model, "text")
    deltas = {(r["lang"], r["gram"]): r["delta"] for r in model.profiles.collect()}
    for row in found.withColumn("grams", lang.grams(lang.normalised(F.col("text")))).collect():
        scores = {name: prior + sum(unseen + deltas.get((name, g), 0) for g in row["grams"] or []) for name, prior, unseen in model.languages}
        assert row["detected"] == (max(sorted(scores), key=scores.get) if row["grams"] else "unknown"), row
    found.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "Generate" not in plan and "Exchange" not in plan


def test_update_keeps_stored_labels(spark, odd):
    out = en.update_review_labels(spark, odd)
    stored = {r["id"]: (r["language"], r["sentiment"]) for r in spark.read.parquet(f"{odd}/raw_reviews.parquet").collect()}
    for r in out.collect():
        lang0, sent0 = stored[r["id"]]
        assert r["language"] is not None and r["sentiment"] is not None
        if lang0 is not None:
            assert r["language"] == lang0
        if sent0 is not None:
            assert r["sentiment"] == sent0
