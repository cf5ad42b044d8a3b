"""Dashboard queries over the review table.

Each takes reviews (normally the export view: stored rows without id, distinct)
and returns a small aggregate. Means skip NULL and NaN ratings; 0 is a rating.
Shares are computed with a window over the already-aggregated groups, so the
window never sees review-sized data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchpulse.functions.text import month_start, ntz_literal, period_start, usable_rating
from branchpulse.operators.keys import number_in_order, rank_in_group


def _share(count_col: str, *partition: str) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return (F.col(count_col) / F.sum(count_col).over(w)).cast("double")


def _rating_stats(rating: str = "rating") -> list[Column]:
    r = usable_rating(rating)
    return [F.count(F.lit(1)).alias("reviews"), F.count(r).alias("rated"),
            F.avg(r).alias("mean_rating")]


def filter_reviews(df: DataFrame, date_from: dt.date | None = None, date_to: dt.date | None = None,
                   banks: list[str] | None = None, sentiments: list[str] | None = None,
                   languages: list[str] | None = None, locations: list[str] | None = None) -> DataFrame:
    """Dashboard filters, AND-combined; unset filters keep everything. Dates form
    the half-open range [date_from, date_to); a set filter drops NULLs."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("review_date") >= ntz_literal(date_from))
    if date_to is not None:
        cond = cond & (F.col("review_date") < ntz_literal(date_to))
    for column, values in (("bank_name", banks), ("sentiment", sentiments),
                           ("language", languages), ("location", locations)):
        if values is not None:
            cond = cond & F.col(column).isin(list(values))
    return df.filter(cond)


def rating_trend(df: DataFrame, grain: str = "month") -> DataFrame:
    """Mean rating per bank, branch and period (a column named for the grain)."""
    return (df.filter(F.col("review_date").isNotNull())
            .groupBy("bank_name", "branch_name", period_start("review_date", grain).alias(grain))
            .agg(*_rating_stats()))


def sentiment_trend(df: DataFrame, grain: str = "month") -> DataFrame:
    """Count and share of each sentiment per bank, branch and period."""
    counts = (df.filter(F.col("review_date").isNotNull())
              .groupBy("bank_name", "branch_name", period_start("review_date", grain).alias(grain), "sentiment")
              .agg(F.count(F.lit(1)).alias("reviews")))
    return counts.withColumn("share", _share("reviews", "bank_name", "branch_name", grain))


def top_topics(df: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent topics among Positive and among Negative reviews."""
    counts = (df.filter(F.col("sentiment").isin("Positive", "Negative") & F.col("topic").isNotNull())
              .groupBy("sentiment", "topic").agg(F.count(F.lit(1)).alias("reviews")))
    w = Window.partitionBy("sentiment").orderBy(F.col("reviews").desc(), F.col("topic").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("sentiment", "rank", "topic", "reviews"))


def branch_ranking(df: DataFrame, by: str = "branch_name") -> DataFrame:
    """Every branch ranked by mean rating (NULL last), then volume, then name."""
    stats = df.groupBy(by).agg(*_rating_stats())
    # Branch names are distinct after the group-by, so the order is total and the
    # distributed numbering equals row_number() without a single-task window.
    ranked = number_in_order(stats, _branch_order(by), "rank")
    return (ranked.select(F.col("rank").cast("int"), by, "reviews", "rated", "mean_rating")
            .orderBy("rank"))


def _branch_order(by: str) -> list[Column]:
    return [F.col("mean_rating").desc_nulls_last(), F.col("reviews").desc(), F.col(by).asc_nulls_last()]


def top_branches(df: DataFrame, k: int = 10, by: str = "branch_name") -> DataFrame:
    """The k best-rated branches, in rank order. A per-partition top-k merged on
    one task (take-ordered), so only k rows per partition move."""
    stats = df.groupBy(by).agg(*_rating_stats())
    best = stats.orderBy(*_branch_order(by)).limit(k)
    w = Window.orderBy(*_branch_order(by))
    return (best.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", by, "reviews", "rated", "mean_rating").orderBy("rank"))


def value_distribution(df: DataFrame, column: str | Column, name: str) -> DataFrame:
    counts = df.groupBy((F.col(column) if isinstance(column, str) else column).alias(name)).agg(
        F.count(F.lit(1)).alias("reviews"))
    return counts.withColumn("share", _share("reviews"))


def sentiment_distribution(df: DataFrame) -> DataFrame:
    return value_distribution(df, "sentiment", "sentiment")


def language_distribution(df: DataFrame) -> DataFrame:
    return value_distribution(df, "language", "language")


def rating_bucket(rating: str = "rating") -> Column:
    """Rating rounded half-up to 4 decimals; NULL and NaN share the NULL bucket."""
    return F.round(usable_rating(rating), 4)


def rating_distribution(df: DataFrame) -> DataFrame:
    return value_distribution(df, rating_bucket(), "rating")


def experience_curve(df: DataFrame, grain: str = "month") -> DataFrame:
    """Mean rating and share of Positive among labelled reviews per period."""
    labelled = F.count("sentiment")
    positive = F.count_if(F.col("sentiment") == "Positive")
    stats = (df.filter(F.col("review_date").isNotNull())
             .groupBy(period_start("review_date", grain).alias(grain))
             .agg(F.count(F.lit(1)).alias("reviews"), F.avg(usable_rating("rating")).alias("mean_rating"),
                  labelled.alias("labelled"), positive.alias("_positive")))
    return stats.select(grain, "reviews", "mean_rating", "labelled",
                        F.when(F.col("labelled") > 0, F.col("_positive") / F.col("labelled"))
                        .cast("double").alias("positive_share"))


def _most_frequent(df: DataFrame, group: str, column: str, out: str) -> DataFrame:
    """Most frequent non-NULL value of ``column`` per group, ties to the smallest.
    Two partial-aggregated group-bys; no window over the reviews."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(group, column).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(group).agg(F.min(F.struct(F.negative("_n").alias("n"), F.col(column).alias("v"))).alias("_b"))
    return best.select(group, F.col("_b.v").alias(out))


def bank_scorecard(df: DataFrame) -> DataFrame:
    """One row per bank: volume, places, mean rating, sentiment shares, main
    language and main topic."""
    labelled = F.count("sentiment")
    stats = df.groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.countDistinct("place_id").alias("places"),
        F.avg(usable_rating("rating")).alias("mean_rating"), labelled.alias("_labelled"),
        F.count_if(F.col("sentiment") == "Positive").alias("_pos"),
        F.count_if(F.col("sentiment") == "Negative").alias("_neg"))
    lang = _most_frequent(df, "bank_name", "language", "top_language")
    topic = _most_frequent(df, "bank_name", "topic", "top_topic")

    def share(c: str) -> Column:
        return F.when(F.col("_labelled") > 0, F.col(c) / F.col("_labelled")).cast("double")

    lang = lang.withColumnRenamed("bank_name", "_lang_bank")
    topic = topic.withColumnRenamed("bank_name", "_topic_bank")
    out = (stats.join(lang, stats["bank_name"].eqNullSafe(lang["_lang_bank"]), "left")
           .join(topic, stats["bank_name"].eqNullSafe(topic["_topic_bank"]), "left"))
    return out.select("bank_name", "reviews", "places", "mean_rating", share("_pos").alias("positive_share"),
                      share("_neg").alias("negative_share"), "top_language", "top_topic")


def rating_sentiment_crosstab(df: DataFrame) -> DataFrame:
    counts = df.groupBy(rating_bucket().alias("rating"), "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.withColumn("share_of_rating", _share("reviews", "rating"))


def sentiment_share_by_language(df: DataFrame) -> DataFrame:
    counts = df.groupBy("language", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.withColumn("share", _share("reviews", "language"))


def topic_trend(df: DataFrame, grain: str = "month") -> DataFrame:
    """Count and share of each stored topic label per period (NULL is a group)."""
    counts = (df.filter(F.col("review_date").isNotNull())
              .groupBy(period_start("review_date", grain).alias(grain), "topic")
              .agg(F.count(F.lit(1)).alias("reviews")))
    return counts.withColumn("share", _share("reviews", grain))


def rating_sentiment_disagreement(df: DataFrame) -> DataFrame:
    """Reviews whose stars contradict their sentiment label."""
    kind = (F.when((F.col("rating") >= 4) & (F.col("sentiment") == "Negative"), F.lit("high_negative"))
            .when((F.col("rating") >= 1) & (F.col("rating") <= 2) & (F.col("sentiment") == "Positive"),
                  F.lit("low_positive")))
    r = F.col("rating")
    return (df.filter(r.isNotNull() & ~F.isnan(r))
            .select("id", "place_id", "rating", "sentiment", kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def rolling_place_rating(df: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day counts and mean rating per place, for each day the
    place received a review. Reviews are first reduced to one row per place and
    day, so the range window runs over daily partial sums."""
    daily = (df.filter(F.col("review_date").isNotNull())
             .withColumn("day", F.to_date("review_date"))
             .groupBy("place_id", "day")
             .agg(F.count(F.lit(1)).alias("_n"), F.count(usable_rating("rating")).alias("_rated"),
                  F.sum(usable_rating("rating")).alias("_sum")))
    w = (Window.partitionBy("place_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    out = daily.select("place_id", "day",
                       F.sum("_n").over(w).alias("reviews_30d"),
                       F.sum("_rated").over(w).alias("rated_30d"),
                       F.sum("_sum").over(w).alias("_sum_30d"))
    return out.select("place_id", "day", F.col("reviews_30d").cast("long"), F.col("rated_30d").cast("long"),
                      F.when(F.col("rated_30d") > 0, F.col("_sum_30d") / F.col("rated_30d"))
                      .cast("double").alias("mean_rating_30d"))


def place_rank_change(df: DataFrame, min_rated: int = 3) -> DataFrame:
    """Monthly rank of each place by mean rating (ties share the lowest rank) and
    its move since the previous calendar month."""
    r = usable_rating("rating")
    monthly = (df.filter(F.col("review_date").isNotNull() & r.isNotNull())
               .groupBy("place_id", month_start("review_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("rated"), F.avg(r).alias("mean_rating"))
               .filter(F.col("rated") >= min_rated))
    ranked = rank_in_group(monthly, "month", "mean_rating", "rank")
    prev = ranked.select("place_id", F.add_months("month", 1).alias("month"), F.col("rank").alias("prev_rank"))
    out = ranked.join(prev, ["place_id", "month"], "left")
    return out.select("place_id", "month", "rated", "mean_rating", F.col("rank").cast("int"),
                      F.col("prev_rank").cast("int"),
                      (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def approx_rating_quantiles(df: DataFrame, group: str = "bank_name", accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count of usable ratings and approximate median and 90th
    percentile (values taken from the data, rank error at most n/accuracy). Each
    group keeps a fixed-size summary, whatever its row count."""
    r = usable_rating("rating")
    q = F.percentile_approx(r, [0.5, 0.9], accuracy)
    stats = df.filter(r.isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("rated"), q.alias("_q"))
    return stats.select(group, "rated", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def place_language_mix(df: DataFrame) -> DataFrame:
    """Per place: reviews in each stored language (NULL is a value) and their share
    of the place's reviews, to staff replies in the right languages."""
    counts = df.groupBy("place_id", "language").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.withColumn("share", _share("reviews", "place_id"))


def sentiment_momentum(df: DataFrame) -> DataFrame:
    """Per place and month: labelled reviews, share of Positive among them, the
    share of the previous calendar month (NULL when that month has no labelled
    review) and the change between the two."""
    monthly = (df.filter(F.col("review_date").isNotNull() & F.col("sentiment").isNotNull())
               .groupBy("place_id", month_start("review_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("labelled"),
                    F.count_if(F.col("sentiment") == "Positive").alias("_pos"))
               .withColumn("positive_share", (F.col("_pos") / F.col("labelled")).cast("double"))
               .drop("_pos"))
    prev = monthly.select("place_id", F.add_months("month", 1).alias("month"),
                          F.col("positive_share").alias("prev_positive_share"))
    out = monthly.join(prev, ["place_id", "month"], "left")
    return out.select("place_id", "month", "labelled", "positive_share", "prev_positive_share",
                      (F.col("positive_share") - F.col("prev_positive_share")).alias("change"))


PAGE_GRAINS = ("day", "week", "month")


def customer_experience_page(df: DataFrame, grain: str = "month", branches: int = 10) -> DataFrame:
    """All charts of the customer-experience page, one row per chart and item, from one pass over the reviews.

    Charts: ``sentiment``, ``language`` and ``rating`` distributions, the ``curve`` over time
    and the best-rated ``top_branches``. Only the columns that name a chart's items are set.
    """
    if grain not in PAGE_GRAINS:
        raise ValueError(f"grain is one of {', '.join(PAGE_GRAINS)}, not {grain!r}")
    keys = ["sentiment", "language", "rating_value", "period", "branch_name"]
    items = df.select("sentiment", "language", rating_bucket().alias("rating_value"), period_start("review_date", grain).alias("period"),
                      "branch_name", usable_rating("rating").alias("rating"), F.col("sentiment").alias("label"))
    # The grouping id has a 1 for every key that a row is not grouped by.
    sums = (items.groupingSets([*([F.col(k)] for k in keys), []], *keys)
            .agg(F.grouping_id().alias("set"), F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
                 F.count("label").alias("labelled"), F.count_if(F.col("label") == "Positive").alias("positive"))).checkpoint()
    none = 2 ** len(keys) - 1
    total = sums.where(F.col("set") == none).agg(F.sum("reviews")).first()[0]
    of = lambda key: sums.where(F.col("set") == none - 2 ** (len(keys) - 1 - keys.index(key)))
    best = of("branch_name").orderBy(*_branch_order("branch_name")).limit(branches)
    charts = [("sentiment", of("sentiment"), "sentiment"), ("language", of("language"), "language"), ("rating", of("rating_value"), None),
              ("curve", of("period").where(F.col("period").isNotNull()), None), ("top_branches", best, "branch_name")]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("chart"), (F.col(label) if label else F.lit(None).cast("string")).alias("label"), "rating_value", "period",
                    "reviews", (F.col("reviews") / F.lit(total)).cast("double").alias("share"), "mean_rating",
                    F.when(F.col("labelled") > 0, F.col("positive") / F.col("labelled")).cast("double").alias("positive_share"))
        for name, rows, label in charts])
