"""Operators on landed review batches: validation, loading and batch reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchpulse.functions.text import LETTER, empty_to_null, week_start
from branchpulse.operators.keys import assign_serial_ids
from branchpulse.schemas import ENRICHMENT_COLUMNS, LANDING_TEXT_COLUMNS, RAW_REVIEW_COLUMNS, REVIEW_KEY

# Unicode white space for "blank" tests (with U+001C..U+001F, as in cleaning).
_BLANK = r"(?U)^[\s\x1c-\x1f]*$"


def rejection_reason(df: DataFrame) -> Column:
    """Why a landed row cannot be loaded, or NULL when it can; the first failing
    rule names the reason."""
    r = F.col("rating")
    return (F.when(F.col("review_date").isNull(), F.lit("missing_review_date"))
            .when(F.col("place_id").isNull() | (F.trim(F.col("place_id")) == ""), F.lit("missing_place_id"))
            .when(F.isnan(r) | (r.isNotNull() & ((r < 0) | (r > 5))), F.lit("bad_rating")))


def split_batch(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, rejected rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", rejection_reason(df))
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull())
    return accepted, rejected


def normalise_landed(df: DataFrame) -> DataFrame:
    """'' in the landing text columns becomes NULL, as the review table stores it."""
    return df.select(*[empty_to_null(c).alias(c) if c in LANDING_TEXT_COLUMNS else F.col(c) for c in df.columns])


def batch_to_reviews(batch: DataFrame, last_id: int) -> DataFrame:
    """Stored-review rows for a landed batch: new serial ids after ``last_id``,
    '' as NULL, empty enrichment columns. Repeats are kept."""
    order = ["landed_at"] if "landed_at" in batch.columns else []
    numbered = assign_serial_ids(normalise_landed(batch), last_id, order)
    return numbered.select(*[F.col(c) if c not in ENRICHMENT_COLUMNS else F.lit(None).cast("string").alias(c)
                             for c in RAW_REVIEW_COLUMNS])


def text_quality_profile(landing: DataFrame) -> DataFrame:
    t = F.col("review_text")
    blank = t.isNotNull() & t.rlike(_BLANK)
    return (landing.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_text"),
        F.count_if(blank).alias("blank_text"),
        F.count_if(t.isNotNull() & ~blank & ~t.rlike(LETTER)).alias("no_letters"),
        F.count_if(F.lower(F.regexp_replace(t, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")) == "n/a")
        .alias("na_text"),
        F.count_if(F.length(t) > 2000).alias("long_text"),
        F.avg(F.length(t)).alias("mean_length")))


def bank_name_variants(landing: DataFrame) -> DataFrame:
    """Places whose bank name arrives in several exact spellings."""
    per_name = landing.groupBy("place_id", "bank_name").agg(F.count(F.lit(1)).alias("_n"))
    names = F.collect_list(F.struct(F.col("bank_name").isNull().alias("_null"), F.col("bank_name").alias("v")))
    per_place = per_name.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("variants"), F.transform(F.array_sort(names), lambda x: x["v"]).alias("names"),
        F.sum("_n").alias("rows"),
        F.size(F.array_distinct(F.collect_list(F.struct(F.lower(F.trim("bank_name")).alias("f"))))).alias("_folded"))
    return (per_place.filter(F.col("variants") >= 2)
            .select("place_id", "variants", "names", F.col("rows").cast("long"),
                    F.col("_folded").cast("long").alias("folded_variants")))


def refetch_report(landing: DataFrame, stored: DataFrame) -> DataFrame:
    """Per landing day: rows, rows already stored or landed on an earlier day,
    same-day repeats beyond the first, and new rows. Rows are reduced to one
    row per (review, day) before any join, so repeats never multiply."""
    landed = normalise_landed(landing.select(*REVIEW_KEY, "landed_at")).withColumn("day", F.to_date("landed_at"))
    groups = landed.groupBy(*REVIEW_KEY, "day").agg(F.count(F.lit(1)).alias("_n"))
    # One row per review and landing day, so each window partition holds at most
    # one row per day; NULL keys group together as they should.
    g = groups.withColumn("_first", F.min("day").over(Window.partitionBy(*REVIEW_KEY)))
    known = normalise_landed(stored.select(*REVIEW_KEY)).distinct().withColumn("_stored", F.lit(True))
    cond = F.lit(True)
    for c in REVIEW_KEY:
        cond = cond & g[c].eqNullSafe(known[c])
    flagged = g.join(known, cond, "left").select(g["day"], g["_n"], g["_first"], known["_stored"])
    seen = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("day") > F.col("_first"))
    per_day = flagged.groupBy(F.col("day").alias("landing_day")).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(seen, F.col("_n")).otherwise(0)).alias("seen_before"),
        F.sum(F.when(seen, 0).otherwise(F.col("_n") - 1)).alias("repeated_same_day"))
    return per_day.select("landing_day", F.col("rows").cast("long"), F.col("seen_before").cast("long"),
                          F.col("repeated_same_day").cast("long"),
                          (F.col("rows") - F.col("seen_before") - F.col("repeated_same_day")).cast("long")
                          .alias("new_rows"))


LAG_BUCKETS = [("future", None, -1), ("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-365", 31, 365),
               (">365", 366, None)]


def lag_bucket(review_date: Column, landed_at: Column) -> Column:
    """Whole days (rounded down) from writing to landing, bucketed."""
    lag = F.floor(F.timestamp_diff("MICROSECOND", review_date, landed_at) / F.lit(86_400_000_000))
    out = F.when(review_date.isNull(), F.lit("no_date"))
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        out = out.when(cond, F.lit(name))
    return out


def landing_lag_report(landing: DataFrame) -> DataFrame:
    return (landing.groupBy(F.to_date("landed_at").alias("landing_day"),
                            lag_bucket(F.col("review_date"), F.col("landed_at")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def weekly_place_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per place and ISO week (Monday) and their share of that week."""
    counts = (reviews.filter(F.col("review_date").isNotNull())
              .groupBy("place_id", week_start("review_date").alias("week"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    # A joined total instead of a window, which would put all places of a week in one task.
    totals = counts.groupBy("week").agg(F.sum("reviews").alias("_total"))
    return (counts.join(totals, "week")
            .select("place_id", "week", "reviews", (F.col("reviews") / F.col("_total")).cast("double").alias("share_of_week")))


def top_places_by_rows(landing: DataFrame, k: int = 20) -> DataFrame:
    """The k places with most landed rows and their share of all rows."""
    counts = landing.groupBy("place_id").agg(F.count(F.lit(1)).alias("rows"))
    total = landing.agg(F.count(F.lit(1))).first()[0]
    order = [F.col("rows").desc(), F.col("place_id").asc_nulls_last()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "place_id", "rows",
                       (F.col("rows") / F.lit(total)).cast("double").alias("share")).orderBy("rank")


def approx_distinct_per_day(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per landing day and an HyperLogLog++ estimate of its distinct
    (place_id, review_text, review_date) triples; memory per group is fixed."""
    triple = F.struct("place_id", "review_text", "review_date")
    return landing.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(triple, rsd).alias("est_distinct"))
