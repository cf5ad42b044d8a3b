import pytest

from branchpulse.operators import terms
from branchpulse.plans import text_prep as t
from tests.duckdb_compare import assert_matches_sql, duckdb_rows, normalised

CASES = [
    (t.remove_duplicate_reviews, t.REMOVE_DUPLICATE_REVIEWS_SQL),
    (t.clean_review_text, t.CLEAN_REVIEW_TEXT_SQL),
    (t.impute_mean_rating, t.IMPUTE_MEAN_RATING_SQL),
    (t.tokenize_reviews, t.TOKENIZE_REVIEWS_SQL),
    (t.pending_enrichment, t.PENDING_ENRICHMENT_SQL),
    (t.build_vocabulary, t.BUILD_VOCABULARY_SQL),
    (t.bag_of_words, t.BAG_OF_WORDS_SQL),
    (t.negative_terms_by_bank, t.NEGATIVE_TERMS_BY_BANK_SQL),
    (t.words_behind_ratings, t.WORDS_BEHIND_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_job_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_frequent_terms_meet_bounds(spark, sf001):
    _, vocab = duckdb_rows(sf001, f"{t.BUILD_VOCABULARY_SQL}")
    total = sum(r[2] for r in vocab)
    true = {r[0]: r[2] for r in vocab}
    got = {r["term"]: r["est_count"] for r in t.approx_frequent_terms(spark, sf001).collect()}
    must = {w for w, c in true.items() if c >= 0.001 * total}
    assert must <= set(got)
    assert all(true[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - true[w]) <= 0.0005 * total for w in got)


def test_dedup_is_idempotent(spark, odd):
    from branchpulse.operators.dedup import dedup_reviews
    once = t.remove_duplicate_reviews(spark, odd)
    twice = dedup_reviews(once)
    assert normalised(once.collect()) == normalised(twice.collect())


def test_rating_effects_without_anything_to_compare(spark):
    """Ratings are made up: one word stands in every review, then all ratings are equal."""
    frame = lambda rows: spark.createDataFrame(rows, "rating double, tokens array<string>")
    got = {r["term"]: tuple(r)[1:] for r in terms.rating_effects(frame([(5.0, ["all", "good", "good"]), (1.0, ["all"]), (3.0, ["all"])])).collect()}
    assert got["all"] == (3, 3.0, None, None, None)
    assert got["good"][:4] == (1, 5.0, 2.0, 3.0) and got["good"][4] == pytest.approx(3 / ((8 / 3) ** 0.5 * 1.5**0.5), abs=1e-8)
    assert [tuple(r)[1:] for r in terms.rating_effects(frame([(2.0, ["a"]), (2.0, [])])).collect()] == [(1, 2.0, 2.0, 0.0, None)]
    assert terms.rating_effects(frame([])).count() == 0


def test_long_stop_word_lists_clean_alike(spark):
    """A list too long to inline is joined; the words added here are made up and occur in no text."""
    from branchpulse.operators.cleaning import MAX_INLINE_WORDS, clean_text_column
    texts = ["The bank, and THE queue!", "the and", "", None, "  spaced\nout the  words ", "the the bank bank", "...", "été the"]
    reviews = spark.createDataFrame([*enumerate(texts), (0, "another text of the same id"), (8, texts[0])], "id long, review_text string")
    words = spark.createDataFrame([("the", "en"), ("and", "en"), ("bank", "fr")], "word string, lang string")
    more = spark.range(MAX_INLINE_WORDS).selectExpr("concat('zz', id) AS word", "'en' AS lang")
    for out in (None, "cleaned"):
        short, long = (sorted(clean_text_column(reviews, w, out_col=out).collect(), key=lambda r: (r["id"], r["review_text"] or "")) for w in (words, words.unionByName(more)))
        assert short == long
    assert {r["cleaned"] for r in short if r["id"] in (0, 8)} == {"bank queue", "another text of same id"}
