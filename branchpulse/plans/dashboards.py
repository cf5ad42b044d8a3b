"""Dashboard jobs over the stored reviews, with reference SQL for each.

Every job takes the dashboard's filters (date_from, date_to, banks, sentiments, languages,
locations; unset ones keep everything), and trends a time grain besides:
``rating_trend(spark, root, banks=["Atlas Bank"], grain="week")``.

The SQL constants state each result over the same tables in DuckDB's dialect;
the test suite runs both and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.functions.text import usable_rating
from branchpulse.operators import reports
from branchpulse.operators.neighbours import neighbour_gaps, peer_gaps
from branchpulse.plans.inputs import dashboard_reviews, unique_reviews
from branchpulse.sources.tables import read_table

# The export view of the reviews, shared by the SQL below.
EXPORT_REVIEWS_CTE = """reviews AS (
  SELECT DISTINCT place_id, bank_name, branch_name, location, language, sentiment, topic,
         review_text, rating, review_date
  FROM raw_reviews)"""

_USABLE = "CASE WHEN isnan(rating) THEN NULL ELSE rating END"

# Rows of raw_reviews with the lowest id of each group of copies.
UNIQUE_REVIEWS_CTE = """uniq AS (
  SELECT * FROM raw_reviews
  QUALIFY row_number() OVER (PARTITION BY place_id, bank_name, branch_name, location, review_text,
                                          rating, review_date ORDER BY id) = 1)"""

FILTER_DEFAULTS = dict(date_from=dt.date(2024, 1, 1), date_to=dt.date(2025, 1, 1),
                       sentiments=["Positive", "Negative"], languages=["fr", "en"])


def filter_reviews(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Dashboard filters over the export view (defaults: 2024, Positive or
    Negative, French or English)."""
    return dashboard_reviews(spark, root, **(filters or FILTER_DEFAULTS))


FILTER_REVIEWS_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT * FROM reviews
WHERE review_date >= TIMESTAMP '2024-01-01' AND review_date < TIMESTAMP '2025-01-01'
  AND sentiment IN ('Positive', 'Negative') AND language IN ('fr', 'en')"""


def rating_trend(spark: SparkSession, root: str, grain: str = "month", **filters) -> DataFrame:
    return reports.rating_trend(dashboard_reviews(spark, root, **filters), grain)


RATING_TREND_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT bank_name, branch_name, CAST(date_trunc('month', review_date) AS DATE) AS month,
       count(*) AS reviews, count({_USABLE}) AS rated, avg({_USABLE}) AS mean_rating
FROM reviews WHERE review_date IS NOT NULL GROUP BY 1, 2, 3"""


def sentiment_trend(spark: SparkSession, root: str, grain: str = "month", **filters) -> DataFrame:
    return reports.sentiment_trend(dashboard_reviews(spark, root, **filters), grain)


SENTIMENT_TREND_SQL = f"""WITH {EXPORT_REVIEWS_CTE},
c AS (SELECT bank_name, branch_name, CAST(date_trunc('month', review_date) AS DATE) AS month, sentiment,
             count(*) AS reviews
      FROM reviews WHERE review_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, reviews / sum(reviews) OVER (PARTITION BY bank_name, branch_name, month) AS share FROM c"""


def top_topics(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.top_topics(dashboard_reviews(spark, root, **filters))


TOP_TOPICS_SQL = f"""WITH {EXPORT_REVIEWS_CTE},
c AS (SELECT sentiment, topic, count(*) AS reviews FROM reviews
      WHERE sentiment IN ('Positive', 'Negative') AND topic IS NOT NULL GROUP BY 1, 2),
r AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY reviews DESC, topic) AS INTEGER) AS rank,
             topic, reviews FROM c)
SELECT * FROM r WHERE rank <= 5"""


def branch_ranking(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.branch_ranking(dashboard_reviews(spark, root, **filters))


BRANCH_RANKING_SQL = f"""WITH {EXPORT_REVIEWS_CTE},
s AS (SELECT branch_name, count(*) AS reviews, count({_USABLE}) AS rated, avg({_USABLE}) AS mean_rating
      FROM reviews GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC NULLS LAST, reviews DESC, branch_name NULLS LAST) AS INTEGER) AS rank,
       branch_name, reviews, rated, mean_rating FROM s"""


def top_branches(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.top_branches(dashboard_reviews(spark, root, **filters))


TOP_BRANCHES_SQL = f"SELECT * FROM ({BRANCH_RANKING_SQL}) WHERE rank <= 10"


def sentiment_distribution(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.sentiment_distribution(dashboard_reviews(spark, root, **filters))


SENTIMENT_DISTRIBUTION_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT sentiment, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share FROM reviews GROUP BY 1"""


def language_distribution(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.language_distribution(dashboard_reviews(spark, root, **filters))


LANGUAGE_DISTRIBUTION_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT language, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share FROM reviews GROUP BY 1"""


def rating_distribution(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.rating_distribution(dashboard_reviews(spark, root, **filters))


RATING_DISTRIBUTION_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT round({_USABLE}, 4) AS rating, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM reviews GROUP BY 1"""


def experience_curve(spark: SparkSession, root: str, grain: str = "month", **filters) -> DataFrame:
    return reports.experience_curve(dashboard_reviews(spark, root, **filters), grain)


EXPERIENCE_CURVE_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,
       avg({_USABLE}) AS mean_rating, count(sentiment) AS labelled,
       CASE WHEN count(sentiment) > 0
            THEN count(*) FILTER (WHERE sentiment = 'Positive') / count(sentiment) END AS positive_share
FROM reviews WHERE review_date IS NOT NULL GROUP BY 1"""


def bank_scorecard(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.bank_scorecard(dashboard_reviews(spark, root, **filters))


BANK_SCORECARD_SQL = f"""WITH {EXPORT_REVIEWS_CTE},
s AS (SELECT bank_name, count(*) AS reviews, count(DISTINCT place_id) AS places, avg({_USABLE}) AS mean_rating,
             CASE WHEN count(sentiment) > 0 THEN count(*) FILTER (WHERE sentiment = 'Positive') / count(sentiment) END AS positive_share,
             CASE WHEN count(sentiment) > 0 THEN count(*) FILTER (WHERE sentiment = 'Negative') / count(sentiment) END AS negative_share
      FROM reviews GROUP BY 1),
l AS (SELECT bank_name, language, row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, language) AS r
      FROM reviews WHERE language IS NOT NULL GROUP BY 1, 2),
t AS (SELECT bank_name, topic, row_number() OVER (PARTITION BY bank_name ORDER BY count(*) DESC, topic) AS r
      FROM reviews WHERE topic IS NOT NULL GROUP BY 1, 2)
SELECT s.*, l.language AS top_language, t.topic AS top_topic
FROM s LEFT JOIN l ON s.bank_name IS NOT DISTINCT FROM l.bank_name AND l.r = 1
       LEFT JOIN t ON s.bank_name IS NOT DISTINCT FROM t.bank_name AND t.r = 1"""


def rating_sentiment_crosstab(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.rating_sentiment_crosstab(dashboard_reviews(spark, root, **filters))


RATING_SENTIMENT_CROSSTAB_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT round({_USABLE}, 4) AS rating, sentiment, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY round({_USABLE}, 4)) AS share_of_rating
FROM reviews GROUP BY 1, 2"""


def sentiment_share_by_language(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.sentiment_share_by_language(dashboard_reviews(spark, root, **filters))


SENTIMENT_SHARE_BY_LANGUAGE_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT language, sentiment, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY language) AS share
FROM reviews GROUP BY 1, 2"""


def topic_trend(spark: SparkSession, root: str, grain: str = "month", **filters) -> DataFrame:
    return reports.topic_trend(unique_reviews(spark, root, **filters), grain)


TOPIC_TREND_SQL = f"""WITH {UNIQUE_REVIEWS_CTE}
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, topic, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', review_date) AS DATE)) AS share
FROM uniq WHERE review_date IS NOT NULL GROUP BY 1, 2"""


def rating_sentiment_disagreement(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.rating_sentiment_disagreement(unique_reviews(spark, root, **filters))


RATING_SENTIMENT_DISAGREEMENT_SQL = f"""WITH {UNIQUE_REVIEWS_CTE}
SELECT id, place_id, rating, sentiment,
       CASE WHEN rating >= 4 AND sentiment = 'Negative' THEN 'high_negative' ELSE 'low_positive' END AS kind
FROM uniq
WHERE NOT isnan(rating) AND ((rating >= 4 AND sentiment = 'Negative')
                             OR (rating BETWEEN 1 AND 2 AND sentiment = 'Positive'))"""


def rolling_branch_rating(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.rolling_place_rating(unique_reviews(spark, root, **filters))


ROLLING_BRANCH_RATING_SQL = f"""WITH {UNIQUE_REVIEWS_CTE},
d AS (SELECT place_id, CAST(review_date AS DATE) AS day FROM uniq WHERE review_date IS NOT NULL GROUP BY 1, 2)
SELECT d.place_id, d.day, count(*) AS reviews_30d, count({_USABLE}) AS rated_30d, avg({_USABLE}) AS mean_rating_30d
FROM d JOIN uniq u ON u.place_id = d.place_id AND u.review_date IS NOT NULL
 AND CAST(u.review_date AS DATE) BETWEEN d.day - INTERVAL 29 DAY AND d.day
GROUP BY 1, 2"""


def branch_rank_change(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.place_rank_change(unique_reviews(spark, root, **filters))


BRANCH_RANK_CHANGE_SQL = f"""WITH {UNIQUE_REVIEWS_CTE},
m AS (SELECT place_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS rated,
             avg(rating) AS mean_rating
      FROM uniq WHERE review_date IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
      GROUP BY 1, 2 HAVING count(*) >= 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY mean_rating DESC) AS INTEGER) AS rank FROM m)
SELECT a.place_id, a.month, a.rated, a.mean_rating, a.rank, b.rank AS prev_rank,
       CAST(b.rank - a.rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON a.place_id = b.place_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


def approx_rating_quantiles(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.approx_rating_quantiles(dashboard_reviews(spark, root, **filters))


def place_language_mix(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.place_language_mix(dashboard_reviews(spark, root, **filters))


PLACE_LANGUAGE_MIX_SQL = f"""WITH {EXPORT_REVIEWS_CTE}
SELECT place_id, language, count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY place_id) AS share
FROM reviews GROUP BY 1, 2"""


def sentiment_momentum(spark: SparkSession, root: str, **filters) -> DataFrame:
    return reports.sentiment_momentum(dashboard_reviews(spark, root, **filters))


SENTIMENT_MOMENTUM_SQL = f"""WITH {EXPORT_REVIEWS_CTE},
m AS (SELECT place_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS labelled,
             count(*) FILTER (WHERE sentiment = 'Positive') / count(*) AS positive_share
      FROM reviews WHERE review_date IS NOT NULL AND sentiment IS NOT NULL GROUP BY 1, 2)
SELECT a.place_id, a.month, a.labelled, a.positive_share, b.positive_share AS prev_positive_share,
       a.positive_share - b.positive_share AS change
FROM m a LEFT JOIN m b ON a.place_id = b.place_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


def customer_experience_page(spark: SparkSession, root: str, grain: str = "week", **filters) -> DataFrame:
    """The customer-experience page's five charts in one table (default filters as in ``filter_reviews``)."""
    return reports.customer_experience_page(filter_reviews(spark, root, **filters), grain)


_PAGE_FIGURES = f"""count(*) AS reviews, count(*) / (SELECT count(*) FROM kept) AS share, avg({_USABLE}) AS mean_rating,
       CASE WHEN count(sentiment) > 0 THEN count(*) FILTER (WHERE sentiment = 'Positive') / count(sentiment) END AS positive_share"""
_NO_LABEL, _NO_RATING, _NO_PERIOD = "CAST(NULL AS VARCHAR)", "CAST(NULL AS DOUBLE)", "CAST(NULL AS DATE)"

CUSTOMER_EXPERIENCE_PAGE_SQL = f"""WITH kept AS ({FILTER_REVIEWS_SQL})
SELECT 'sentiment' AS chart, sentiment AS label, {_NO_RATING} AS rating_value, {_NO_PERIOD} AS period, {_PAGE_FIGURES}
FROM kept GROUP BY sentiment
UNION ALL SELECT 'language', language, {_NO_RATING}, {_NO_PERIOD}, {_PAGE_FIGURES} FROM kept GROUP BY language
UNION ALL SELECT 'rating', {_NO_LABEL}, round({_USABLE}, 4), {_NO_PERIOD}, {_PAGE_FIGURES} FROM kept GROUP BY round({_USABLE}, 4)
UNION ALL SELECT 'curve', {_NO_LABEL}, {_NO_RATING}, CAST(date_trunc('week', review_date) AS DATE), {_PAGE_FIGURES}
FROM kept WHERE review_date IS NOT NULL GROUP BY date_trunc('week', review_date)
UNION ALL (SELECT 'top_branches', branch_name, {_NO_RATING}, {_NO_PERIOD}, {_PAGE_FIGURES} FROM kept GROUP BY branch_name
           ORDER BY mean_rating DESC NULLS LAST, reviews DESC, branch_name NULLS LAST LIMIT 10)"""


def branch_peer_gap(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Each branch's mean rating of a month beside that of the same bank's other branches."""
    rated = (unique_reviews(spark, root, **filters).where(usable_rating("rating").isNotNull() & F.col("review_date").isNotNull())
             .select("bank_name", "place_id", reports.month_start("review_date").alias("month"), "rating"))
    return (peer_gaps(rated, ["bank_name", "month"], "place_id")
            .select("bank_name", "place_id", "month", "rated", "mean_rating", "peers", "peer_mean", "gap"))


BRANCH_PEER_GAP_SQL = f"""WITH {UNIQUE_REVIEWS_CTE},
m AS (SELECT bank_name, place_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS rated, avg(rating) AS mean_rating
      FROM uniq WHERE review_date IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1, 2, 3)
SELECT a.bank_name, a.place_id, a.month, any_value(a.rated) AS rated, any_value(a.mean_rating) AS mean_rating, count(b.place_id) AS peers,
       avg(b.mean_rating) AS peer_mean, round(any_value(a.mean_rating) - avg(b.mean_rating), 9) AS gap
FROM m a LEFT JOIN m b ON a.bank_name IS NOT DISTINCT FROM b.bank_name AND a.month = b.month AND a.place_id <> b.place_id
GROUP BY 1, 2, 3"""


def nearby_bank_gap(spark: SparkSession, root: str, radius_m: float = 2_000.0, place_type: str = "bank", **filters) -> DataFrame:
    """Each bank place's mean rating beside that of the banks at most ``radius_m`` away."""
    rating = usable_rating("rating")
    means = (unique_reviews(spark, root, **filters).where(rating.isNotNull()).groupBy("place_id")
             .agg(F.count(F.lit(1)).alias("rated"), F.avg("rating").alias("mean_rating")))
    banks = read_table(spark, root, "places", ["place_id", "lat", "lng", "types"]).where(F.array_contains("types", place_type))
    return neighbour_gaps(banks.drop("types").join(means, "place_id"), radius_m)


NEARBY_BANK_GAP_SQL = f"""WITH {UNIQUE_REVIEWS_CTE},
b AS (SELECT p.place_id, p.lat, p.lng, count(*) AS rated, avg(u.rating) AS mean_rating
      FROM places p JOIN uniq u USING (place_id)
      WHERE list_contains(p.types, 'bank') AND u.rating IS NOT NULL AND NOT isnan(u.rating) GROUP BY ALL)
SELECT a.place_id, any_value(a.rated) AS rated, any_value(a.mean_rating) AS mean_rating, count(o.place_id) AS neighbours,
       avg(o.mean_rating) AS neighbour_mean, round(any_value(a.mean_rating) - avg(o.mean_rating), 9) AS gap
FROM b a LEFT JOIN b o ON a.place_id <> o.place_id AND 2 * 6371008.8 * asin(least(1.0, sqrt(
    pow(sin(radians(o.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(o.lat)) * pow(sin(radians(o.lng - a.lng) / 2), 2)))) <= 2000
GROUP BY a.place_id"""
