"""Topic-model jobs over the deduplicated review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.operators import topics
from branchpulse.plans.inputs import unique_reviews
from branchpulse.plans.text_prep import review_tokens
from branchpulse.schemas import RAW_REVIEW_COLUMNS
from branchpulse.session import scratch_path
from branchpulse.sources.store import TableStore


def fitted(spark: SparkSession, root: str) -> tuple[topics.TopicModel, DataFrame]:
    """The seeded three-topic model of the whole corpus and the tokens it saw."""
    tokenized = review_tokens(spark, root).checkpoint(eager=True)
    return topics.fit_topic_model(tokenized), tokenized


def fit_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model's ten heaviest terms per topic with their weights."""
    tm, _ = fitted(spark, root)
    return topics.topic_matrix(tm)


def topic_distribution(spark: SparkSession, root: str) -> DataFrame:
    tm, tokenized = fitted(spark, root)
    return topics.topic_distribution(tm, tokenized)


def topic_top_terms(spark: SparkSession, root: str) -> DataFrame:
    tm, _ = fitted(spark, root)
    return topics.topic_terms(tm)


def choose_topic_count(spark: SparkSession, root: str, smallest: int = 2, largest: int = 10) -> DataFrame:
    """How well models with different numbers of topics find words held back from them, and the number to choose."""
    return topics.compare_topic_counts(review_tokens(spark, root), list(range(smallest, largest + 1))).orderBy("topic_count")


def extract_review_topics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """(id, topic_id, topic) for every deduplicated review, relabelled each run;
    the topic is written back to every row of the review table (a new version)."""
    tm, tokenized = fitted(spark, root)
    assigned = topics.assign_topics(tm, tokenized).checkpoint(eager=True)
    table = (unique_reviews(spark, root).drop("topic")
             .join(assigned.select("id", "topic"), "id", "left").select(*RAW_REVIEW_COLUMNS))
    TableStore(spark, store or scratch_path(spark, "topics")).write("raw_reviews", table)
    return assigned


def relabel_topics(reviews: DataFrame, tokenized: DataFrame) -> DataFrame:
    """Fit the model on ``tokenized`` and replace every review's topic."""
    tm = topics.fit_topic_model(tokenized)
    assigned = topics.assign_topics(tm, tokenized).select("id", F.col("topic").alias("_topic"))
    return (reviews.join(assigned, "id", "left").withColumn("topic", F.col("_topic"))
            .drop("_topic").select(*reviews.columns))
