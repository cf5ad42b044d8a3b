"""Deduplication, cleaning, imputation and token jobs, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.functions.text import tokens, usable_rating
from branchpulse.operators import cleaning, terms
from branchpulse.plans.dashboards import UNIQUE_REVIEWS_CTE
from branchpulse.plans.inputs import stop_words, unique_reviews
from branchpulse.session import scratch_path
from branchpulse.sources.store import TableStore

# Cleaned text in DuckDB's dialect: lower-case, drop ASCII punctuation, split on
# Unicode white space (plus U+001C..U+001F), drop English stop words, re-join.
_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]+"
CLEANED_REVIEWS_CTE = UNIQUE_REVIEWS_CTE + rf""",
sw AS (SELECT coalesce(list(word), []) AS words FROM stop_words WHERE lang = 'en'),
cleaned AS (
  SELECT u.*, CASE WHEN review_text IS NULL OR review_text = '' THEN 'Avis non disponible'
    ELSE array_to_string(list_filter(
           regexp_split_to_array(regexp_replace(lower(review_text), '[[:punct:]]', '', 'g'), '{_WS}'),
           lambda w: w <> '' AND NOT list_contains(sw.words, w)), ' ') END AS cleaned
  FROM uniq u, sw),
toks AS (
  SELECT id, list_filter(regexp_split_to_array(lower(cleaned), '{_WS}'), lambda w: w <> '') AS tokens FROM cleaned)"""


def _new_version(spark: SparkSession, store: str | None, name: str, table: DataFrame) -> DataFrame:
    """Write ``table`` as the new version of the review table in ``store`` (a fresh
    scratch store when None) and return the written rows."""
    target = TableStore(spark, store or scratch_path(spark, name))
    target.write("raw_reviews", table)
    return target.read("raw_reviews")


def remove_duplicate_reviews(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored reviews without copies (lowest id kept), written as a new version of
    the review table."""
    return _new_version(spark, store, "dedup", unique_reviews(spark, root))


REMOVE_DUPLICATE_REVIEWS_SQL = f"WITH {UNIQUE_REVIEWS_CTE} SELECT * FROM uniq"


def clean_review_text(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Deduplicated reviews with cleaned text and imputed ratings, written as a new
    version of the review table."""
    result = cleaning.clean_reviews(unique_reviews(spark, root), stop_words(spark, root))
    return _new_version(spark, store, "cleaned", result)


CLEAN_REVIEW_TEXT_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
m AS (SELECT avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS mean FROM uniq)
SELECT id, place_id, bank_name, branch_name, location, language, sentiment, topic, cleaned AS review_text,
       coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, m.mean) AS rating, review_date
FROM cleaned, m"""


def impute_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """(id, rating, imputed): missing ratings filled with the deduplicated mean."""
    imputed = cleaning.impute_mean_rating(unique_reviews(spark, root).select("id", "rating"), flag="imputed")
    return imputed.select("id", "rating", "imputed")


IMPUTE_MEAN_RATING_SQL = f"""WITH {UNIQUE_REVIEWS_CTE},
m AS (SELECT avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS mean FROM uniq)
SELECT id, coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, m.mean) AS rating,
       (rating IS NULL OR isnan(rating)) AS imputed
FROM uniq, m"""


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.tokenize_reviews(unique_reviews(spark, root), stop_words(spark, root))


TOKENIZE_REVIEWS_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM toks"""


def pending_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.pending_enrichment(unique_reviews(spark, root))


PENDING_ENRICHMENT_SQL = f"""WITH {UNIQUE_REVIEWS_CTE},
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE language IS NULL) AS language,
             count(*) FILTER (WHERE sentiment IS NULL) AS sentiment,
             count(*) FILTER (WHERE topic IS NULL) AS topic FROM uniq)
SELECT column_name, pending, total, CASE WHEN total > 0 THEN pending / total END AS share_pending
FROM (SELECT 'language' AS column_name, language AS pending, total FROM t
      UNION ALL SELECT 'sentiment', sentiment, total FROM t
      UNION ALL SELECT 'topic', topic, total FROM t)"""


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.tokenize_reviews(unique_reviews(spark, root), stop_words(spark, root))


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return terms.build_vocabulary(review_tokens(spark, root))


_VOCAB_VIEW = """occ AS (SELECT id, unnest(tokens) AS term FROM toks),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INTEGER) AS term_id,
         count(*) AS term_count, count(DISTINCT id) AS doc_count
  FROM occ GROUP BY term)"""

BUILD_VOCABULARY_SQL = f"WITH {CLEANED_REVIEWS_CTE}, {_VOCAB_VIEW} SELECT * FROM vocab"


def bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    tokenized = review_tokens(spark, root)
    return terms.bag_of_words(tokenized, terms.build_vocabulary(tokenized))


BAG_OF_WORDS_SQL = f"""WITH {CLEANED_REVIEWS_CTE}, {_VOCAB_VIEW}
SELECT o.id, o.term, v.term_id, CAST(count(*) AS INTEGER) AS term_count
FROM occ o JOIN vocab v USING (term) GROUP BY o.id, o.term, v.term_id"""


def negative_terms_by_bank(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words of each bank's Negative reviews."""
    negative = unique_reviews(spark, root).filter(F.col("sentiment") == "Negative")
    tokenized = cleaning.tokenize_reviews(negative, stop_words(spark, root))
    with_bank = tokenized.join(negative.select("id", "bank_name"), "id")
    return terms.top_terms_by_group(with_bank, "bank_name", k)


NEGATIVE_TERMS_BY_BANK_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
c AS (SELECT u.bank_name, unnest(t.tokens) AS term FROM toks t JOIN uniq u USING (id)
      WHERE u.sentiment = 'Negative'),
g AS (SELECT bank_name, term, count(*) AS term_count FROM c GROUP BY 1, 2),
r AS (SELECT bank_name, CAST(row_number() OVER (PARTITION BY bank_name ORDER BY term_count DESC, term) AS INTEGER) AS rank,
             term, term_count FROM g)
SELECT * FROM r WHERE rank <= 10"""


def approx_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    return terms.frequent_terms(review_tokens(spark, root))


def words_behind_ratings(spark: SparkSession, root: str) -> DataFrame:
    """How many more or fewer stars reviews with a word have than all others, for every word."""
    has_text = F.col("review_text").isNotNull() & (F.col("review_text") != "")
    rated = unique_reviews(spark, root).where(usable_rating("rating").isNotNull() & has_text).select("id", "rating", "review_text")
    cleaned = cleaning.clean_text_column(rated, stop_words(spark, root), out_col="cleaned")
    return terms.rating_effects(cleaned.select("rating", tokens("cleaned").alias("tokens")).checkpoint())


WORDS_BEHIND_RATINGS_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
r AS (SELECT u.rating, list_distinct(t.tokens) AS tokens FROM toks t JOIN uniq u USING (id)
      WHERE u.rating IS NOT NULL AND NOT isnan(u.rating) AND u.review_text <> ''),
a AS (SELECT count(*) AS n, sum(rating) AS total, nullif(stddev_pop(rating), 0) AS s FROM r),
w AS (SELECT term, count(*) AS reviews, sum(rating) AS own FROM (SELECT rating, unnest(tokens) AS term FROM r) GROUP BY term),
m AS (SELECT term, reviews, own / reviews AS mean_with, CASE WHEN n > reviews THEN (total - own) / (n - reviews) END AS mean_without,
             s * sqrt(1 / reviews + 1 / nullif(n - reviews, 0)) AS error FROM w, a)
SELECT term, reviews, mean_with, mean_without, round(mean_with - mean_without, 9) AS effect,
       round((mean_with - mean_without) / error, 9) AS certainty FROM m"""
