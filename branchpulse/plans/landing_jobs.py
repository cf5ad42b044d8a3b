"""Jobs on landed review batches, with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.operators import landing as ld
from branchpulse.operators.keys import max_value
from branchpulse.operators.spellings import standardise_names
from branchpulse.schemas import LANDING_COLUMNS, RAW_REVIEW_COLUMNS, REVIEW_KEY
from branchpulse.session import scratch_path
from branchpulse.sources.landing import read_landing_folder
from branchpulse.sources.store import TableStore
from branchpulse.sources.tables import read_table, table_path


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_reviews", LANDING_COLUMNS)


def validate_landing_batch(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Landed rows that cannot be loaded, with the reason. They go to the table
    ``quarantine`` of a store (a fresh scratch store when none is given). All others go
    to its table ``accepted``, unchanged, for a loader to take from there."""
    accepted, rejected = ld.split_batch(_landing(spark, root))
    target = TableStore(spark, quarantine or scratch_path(spark, "quarantine"))
    target.write_all({"quarantine": rejected, "accepted": accepted})
    return target.read("quarantine")


VALIDATE_LANDING_BATCH_SQL = """SELECT *, CASE
    WHEN review_date IS NULL THEN 'missing_review_date'
    WHEN place_id IS NULL OR trim(place_id) = '' THEN 'missing_place_id'
    ELSE 'bad_rating' END AS reason
FROM landing_reviews
WHERE review_date IS NULL OR place_id IS NULL OR trim(place_id) = ''
   OR isnan(rating) OR (rating IS NOT NULL AND (rating < 0 OR rating > 5))"""


def landed_days(landing: DataFrame) -> list[str]:
    """The landing days of a table as ISO dates, in order."""
    day = F.to_date("landed_at")
    return sorted(r[0] for r in landing.where(day.isNotNull()).select(day.cast("string")).distinct().collect())


def latest_landing_day(landing: DataFrame) -> dt.date | None:
    return landing.agg(F.max(F.to_date("landed_at"))).first()[0]


def load_batch(spark: SparkSession, store: TableStore, landed: DataFrame, meta: dict | None = None,
               csv_snapshot: bool = True) -> DataFrame:
    """Append landed rows to the store's review table with new serial ids and, by
    default, publish a headed CSV snapshot of the whole table in the same commit
    (with ``meta`` progress values, if any)."""
    existing = store.read("raw_reviews") if store.exists("raw_reviews") else None
    last_id = max_value(existing, "id") if existing is not None else 0
    appended = ld.batch_to_reviews(landed, last_id)
    segment = store.stage("raw_reviews", appended)
    new_rows = spark.read.parquet(segment)
    replace = {}
    if csv_snapshot:
        whole = new_rows if existing is None else existing.unionByName(new_rows)
        replace["raw_reviews_csv"] = store.stage("raw_reviews_csv", whole.select(*RAW_REVIEW_COLUMNS), fmt="csv")
    store.commit(replace=replace, append={"raw_reviews": segment}, meta=meta)
    return new_rows


def load_landing_batch(spark: SparkSession, root: str, batch_day: dt.date | None = None,
                       store: str | None = None) -> DataFrame:
    """Load one landing day (the latest by default) into the review table.

    The day's rows are landed as a headed CSV file, read back with the fixed
    schema and header check, numbered after the stored ids and appended; the
    stored table starts as ``raw_reviews`` of ``root``. Returns the appended rows.
    """
    landing = _landing(spark, root)
    day = batch_day or latest_landing_day(landing)
    target = TableStore(spark, store or scratch_path(spark, "reviews"))
    if not target.exists("raw_reviews"):
        target.commit(replace={"raw_reviews": table_path(root, "raw_reviews")})
    batch = landing.filter(F.to_date("landed_at") == F.lit(day)).select(*REVIEW_KEY)
    folder = target.stage("landing", batch, fmt="csv")
    landed = read_landing_folder(spark, folder)
    return load_batch(spark, target, landed)


def text_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return ld.text_quality_profile(_landing(spark, root))


_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
TEXT_QUALITY_PROFILE_SQL = rf"""SELECT CAST(landed_at AS DATE) AS landing_day, count(*) AS rows,
  count(*) FILTER (WHERE review_text IS NULL) AS null_text,
  count(*) FILTER (WHERE regexp_full_match(review_text, '{_WS}*')) AS blank_text,
  count(*) FILTER (WHERE review_text IS NOT NULL AND NOT regexp_full_match(review_text, '{_WS}*')
                   AND NOT regexp_matches(review_text, '\p{{L}}')) AS no_letters,
  count(*) FILTER (WHERE lower(regexp_replace(review_text, '^{_WS}+|{_WS}+$', '', 'g')) = 'n/a') AS na_text,
  count(*) FILTER (WHERE length(review_text) > 2000) AS long_text,
  avg(length(review_text)) AS mean_length
FROM landing_reviews GROUP BY 1"""


def bank_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return ld.bank_name_variants(_landing(spark, root))


BANK_NAME_VARIANTS_SQL = """WITH g AS (SELECT place_id, bank_name, count(*) AS n FROM landing_reviews GROUP BY 1, 2)
SELECT place_id, count(*) AS variants, list(bank_name ORDER BY bank_name NULLS LAST) AS names, sum(n)::BIGINT AS rows,
       count(DISTINCT coalesce(lower(trim(bank_name)), chr(0))) AS folded_variants
FROM g GROUP BY 1 HAVING count(*) >= 2"""


def refetch_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return ld.refetch_report(_landing(spark, root), read_table(spark, root, "raw_reviews", REVIEW_KEY))


_NULLED = ("nullif(place_id, '') AS place_id, nullif(bank_name, '') AS bank_name, "
           "nullif(branch_name, '') AS branch_name, nullif(location, '') AS location, "
           "nullif(review_text, '') AS review_text, rating, review_date")
REFETCH_DUPLICATE_REPORT_SQL = f"""WITH
l AS (SELECT {_NULLED}, CAST(landed_at AS DATE) AS day FROM landing_reviews),
r AS (SELECT DISTINCT {_NULLED} FROM raw_reviews),
g AS (SELECT place_id, bank_name, branch_name, location, review_text, rating, review_date, day, count(*) AS n
      FROM l GROUP BY ALL),
f AS (SELECT *, min(day) OVER (PARTITION BY place_id, bank_name, branch_name, location, review_text, rating,
                                             review_date) AS first_day FROM g),
s AS (SELECT f.*, EXISTS (SELECT 1 FROM r WHERE r.place_id IS NOT DISTINCT FROM f.place_id
        AND r.bank_name IS NOT DISTINCT FROM f.bank_name AND r.branch_name IS NOT DISTINCT FROM f.branch_name
        AND r.location IS NOT DISTINCT FROM f.location AND r.review_text IS NOT DISTINCT FROM f.review_text
        AND r.rating IS NOT DISTINCT FROM f.rating AND r.review_date IS NOT DISTINCT FROM f.review_date) AS stored
      FROM f)
SELECT day AS landing_day, sum(n)::BIGINT AS rows,
       sum(CASE WHEN stored OR day > first_day THEN n ELSE 0 END)::BIGINT AS seen_before,
       sum(CASE WHEN stored OR day > first_day THEN 0 ELSE n - 1 END)::BIGINT AS repeated_same_day,
       sum(CASE WHEN stored OR day > first_day THEN 0 ELSE 1 END)::BIGINT AS new_rows
FROM s GROUP BY 1"""


def landing_lag_report(spark: SparkSession, root: str) -> DataFrame:
    return ld.landing_lag_report(_landing(spark, root))


LANDING_LAG_REPORT_SQL = """WITH l AS (
  SELECT CAST(landed_at AS DATE) AS landing_day,
         floor(date_diff('microsecond', review_date, landed_at) / 86400000000) AS lag, review_date FROM landing_reviews)
SELECT landing_day, CASE WHEN review_date IS NULL THEN 'no_date' WHEN lag < 0 THEN 'future'
  WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 365 THEN '31-365'
  ELSE '>365' END AS bucket, count(*) AS rows
FROM l GROUP BY 1, 2"""


def place_review_velocity(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root).select(*REVIEW_KEY)
    unique = landing.groupBy(*REVIEW_KEY).agg(F.lit(1).alias("_one"))
    return ld.weekly_place_counts(unique)


PLACE_REVIEW_VELOCITY_SQL = """WITH u AS (SELECT DISTINCT place_id, bank_name, branch_name, location, review_text,
                               rating, review_date FROM landing_reviews WHERE review_date IS NOT NULL),
c AS (SELECT place_id, CAST(date_trunc('week', review_date) AS DATE) AS week, count(*) AS reviews FROM u GROUP BY 1, 2)
SELECT *, reviews / sum(reviews) OVER (PARTITION BY week) AS share_of_week FROM c"""


def landing_top_places(spark: SparkSession, root: str) -> DataFrame:
    return ld.top_places_by_rows(_landing(spark, root))


LANDING_TOP_PLACES_SQL = """WITH c AS (SELECT place_id, count(*) AS rows FROM landing_reviews GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rows DESC, place_id NULLS LAST) AS INTEGER) AS rank, place_id, rows,
         rows / (SELECT count(*) FROM landing_reviews) AS share FROM c) WHERE rank <= 20"""


def approx_distinct_reviews_per_day(spark: SparkSession, root: str) -> DataFrame:
    return ld.approx_distinct_per_day(_landing(spark, root))


def standardise_place_names(spark: SparkSession, root: str) -> DataFrame:
    """All landed reviews, with one name and one address for each place."""
    return standardise_names(_landing(spark, root))


STANDARDISE_PLACE_NAMES_SQL = """WITH spelt AS (
  SELECT place_id, 'name' AS part, bank_name AS spelling, landed_at FROM landing_reviews
  UNION ALL SELECT place_id, 'address', location, landed_at FROM landing_reviews),
best AS (
  SELECT place_id, part, spelling FROM spelt GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY place_id, part ORDER BY regexp_matches(spelling, '[^\\s\\p{Z}]') DESC,
                                                                  count(*) DESC, max(landed_at) DESC, spelling) = 1)
SELECT l.place_id, n.spelling AS bank_name, n.spelling || ' Branch' AS branch_name, a.spelling AS location,
       review_text, rating, review_date, min(landed_at) AS landed_at
FROM landing_reviews l JOIN best n ON n.place_id = l.place_id AND n.part = 'name'
JOIN best a ON a.place_id = l.place_id AND a.part = 'address' GROUP BY ALL"""
