"""Collection jobs: search places near the probes, flatten their lookups into
landing rows, and report on the catalog and the lookups. Reference SQL included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.operators import places as pl
from branchpulse.operators import versions
from branchpulse.operators.lookups import parse_lookup_records
from branchpulse.operators.search_points import plan_searches
from branchpulse.schemas import REVIEW_KEY
from branchpulse.session import scratch_path
from branchpulse.sources.store import TableStore
from branchpulse.sources.tables import read_table

_HITS_VIEW = """hits AS (
  SELECT q.probe_id, p.place_id,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(p.lat - q.lat) / 2), 2)
           + cos(radians(q.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - q.lng) / 2), 2)))) AS distance_m,
         q.radius_m
  FROM probes q JOIN places p ON list_contains(p.types, q.place_type)),
near AS (SELECT probe_id, place_id, distance_m FROM hits WHERE distance_m <= radius_m)"""


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return pl.places_near(read_table(spark, root, "places", ["place_id", "lat", "lng", "types"]),
                          read_table(spark, root, "probes"))


def places_near_probes(spark: SparkSession, root: str) -> DataFrame:
    return _hits(spark, root)


PLACES_NEAR_PROBES_SQL = f"WITH {_HITS_VIEW} SELECT * FROM near"


def flatten_place_reviews(spark: SparkSession, root: str) -> DataFrame:
    flat = pl.flatten_reviews(read_table(spark, root, "place_details"))
    return flat.select("place_id", "fetched_at", "review_pos", "author_ref", "rating", "text", "time", "review_date")


FLATTEN_PLACE_REVIEWS_SQL = """SELECT place_id, fetched_at, CAST(pos - 1 AS INTEGER) AS review_pos,
       r.author_ref, r.rating, r.text, r.time,
       CAST(TIMESTAMP '1970-01-01' + to_seconds(r.time) AS TIMESTAMP) AS review_date
FROM (SELECT place_id, fetched_at, unnest(reviews) AS r, unnest(range(1, len(reviews) + 1)) AS pos
      FROM place_details WHERE len(reviews) > 0)"""


def _collected(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    found = pl.found_places(_hits(spark, root))
    lookups = pl.latest_lookups(read_table(spark, root, "place_details"), found)
    return found, pl.flatten_reviews(lookups)


def collect_place_reviews(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """One collection run: landing rows for every review of every found bank place.

    The rows are written as a headed CSV landing folder (a new version replacing
    the previous one) under ``landing``, or a fresh scratch folder. Review
    elements without a time are set aside with their place_id beside it, and the
    run's counts (places found, reviews collected and set aside) are committed
    with the folder.
    """
    found, flat = _collected(spark, root)
    flat = flat.checkpoint(eager=True)
    rows = pl.landing_rows(flat)
    store = TableStore(spark, landing or scratch_path(spark, "landing"))
    landed = store.stage("landing", rows, fmt="csv")
    aside = store.stage("set_aside", pl.set_aside_rows(flat))
    report = {"places_found": found.count(), "reviews_collected": rows.count(),
              "reviews_set_aside": spark.read.parquet(aside).count()}
    store.commit(replace={"landing": landed, "set_aside": aside}, meta=report)
    return rows


_LATEST_VIEW = f"""{_HITS_VIEW},
found AS (SELECT DISTINCT place_id FROM near),
latest AS (SELECT d.* FROM place_details d JOIN found USING (place_id)
           QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY place_id)),
elems AS (SELECT place_id, name, formatted_address, unnest(reviews) AS r FROM latest)"""

COLLECT_PLACE_REVIEWS_SQL = f"""WITH {_LATEST_VIEW}
SELECT place_id, coalesce(name, '') AS bank_name, coalesce(name, '') || ' Branch' AS branch_name,
       coalesce(formatted_address, '') AS location, coalesce(r.text, '') AS review_text,
       coalesce(r.rating, 0.0) AS rating, CAST(TIMESTAMP '1970-01-01' + to_seconds(r.time) AS TIMESTAMP) AS review_date
FROM elems WHERE r.time IS NOT NULL"""


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: places found and looked up, reviews collected and set aside, and
    found places that contributed no review."""
    found, flat = _collected(spark, root)
    lookups = pl.latest_lookups(read_table(spark, root, "place_details", ["place_id", "fetched_at"]), found)
    per_place = flat.groupBy("place_id").agg(
        F.count_if(F.col("time").isNotNull()).alias("collected"), F.count_if(F.col("time").isNull()).alias("aside"))
    looked = lookups.select("place_id").distinct().withColumn("_looked", F.lit(1))
    joined = found.join(looked, "place_id", "left").join(per_place, "place_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("places_found"),
        F.count("_looked").alias("places_looked_up"),
        F.coalesce(F.sum("collected"), F.lit(0)).cast("long").alias("reviews_collected"),
        F.coalesce(F.sum("aside"), F.lit(0)).cast("long").alias("reviews_set_aside"),
        F.count_if(F.col("collected").isNull()).alias("places_without_reviews"))


COLLECTION_SUMMARY_SQL = f"""WITH {_LATEST_VIEW},
per AS (SELECT place_id, count(*) FILTER (WHERE r.time IS NOT NULL) AS collected,
               count(*) FILTER (WHERE r.time IS NULL) AS aside FROM elems GROUP BY 1)
SELECT count(*) AS places_found,
       count(*) FILTER (WHERE place_id IN (SELECT place_id FROM latest)) AS places_looked_up,
       coalesce(sum(collected), 0)::BIGINT AS reviews_collected, coalesce(sum(aside), 0)::BIGINT AS reviews_set_aside,
       count(*) FILTER (WHERE collected IS NULL) AS places_without_reviews
FROM found LEFT JOIN per USING (place_id)"""


def place_review_history(spark: SparkSession, root: str) -> DataFrame:
    """Per place: lookups made, first and last fetch, distinct reviews ever seen
    and lookups that returned none."""
    details = read_table(spark, root, "place_details", ["place_id", "fetched_at", "reviews"])
    per_lookup = details.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("lookups"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_if(F.coalesce(F.size("reviews"), F.lit(0)) <= 0).alias("empty_lookups"))
    distinct_elems = (details.select("place_id", F.explode("reviews").alias("r"))
                      .groupBy("place_id", "r").agg(F.lit(1).alias("_one"))
                      .groupBy("place_id").agg(F.count(F.lit(1)).alias("distinct_reviews")))
    out = per_lookup.join(distinct_elems, "place_id", "left")
    return out.select("place_id", "lookups", "first_fetched_at", "last_fetched_at",
                      F.coalesce("distinct_reviews", F.lit(0)).cast("long").alias("distinct_reviews"),
                      "empty_lookups")


PLACE_REVIEW_HISTORY_SQL = """WITH
per AS (SELECT place_id, count(*) AS lookups, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
               count(*) FILTER (WHERE coalesce(len(reviews), 0) = 0) AS empty_lookups
        FROM place_details GROUP BY 1),
el AS (SELECT place_id, count(*) AS distinct_reviews
       FROM (SELECT DISTINCT place_id, r FROM (SELECT place_id, unnest(reviews) AS r FROM place_details)) GROUP BY 1)
SELECT per.place_id, lookups, first_fetched_at, last_fetched_at, coalesce(distinct_reviews, 0) AS distinct_reviews,
       empty_lookups
FROM per LEFT JOIN el USING (place_id)"""


def unreviewed_places(spark: SparkSession, root: str) -> DataFrame:
    """Bank places for which no lookup ever returned a review."""
    banks = read_table(spark, root, "places", ["place_id", "name", "types"]).filter(
        F.array_contains("types", "bank"))
    details = read_table(spark, root, "place_details", ["place_id", "reviews"])
    per = details.groupBy("place_id").agg(F.count(F.lit(1)).alias("lookups"),
                                          F.max(F.coalesce(F.size("reviews"), F.lit(0))).alias("_most"))
    out = banks.join(per, "place_id", "left").filter(F.coalesce(F.col("_most"), F.lit(0)) <= 0)
    return out.select("place_id", "name", F.coalesce("lookups", F.lit(0)).cast("long").alias("lookups"))


UNREVIEWED_PLACES_SQL = """WITH per AS (SELECT place_id, count(*) AS lookups, max(coalesce(len(reviews), 0)) AS most
             FROM place_details GROUP BY 1)
SELECT p.place_id, p.name, coalesce(per.lookups, 0) AS lookups
FROM places p LEFT JOIN per USING (place_id)
WHERE list_contains(p.types, 'bank') AND coalesce(per.most, 0) = 0"""


def probe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per probe: places found, how many of them another probe also finds, and the share."""
    hits = _hits(spark, root).select("probe_id", "place_id").distinct()
    finders = hits.groupBy("place_id").agg(F.count(F.lit(1)).alias("_probes"))
    per_probe = (hits.join(finders, "place_id")
                 .groupBy("probe_id").agg(F.count(F.lit(1)).alias("places_found"),
                                          F.count_if(F.col("_probes") > 1).alias("places_shared")))
    probes = read_table(spark, root, "probes", ["probe_id"])
    out = probes.join(per_probe, "probe_id", "left").select(
        "probe_id", F.coalesce("places_found", F.lit(0)).cast("long").alias("places_found"),
        F.coalesce("places_shared", F.lit(0)).cast("long").alias("places_shared"))
    return out.withColumn("share_shared", F.when(F.col("places_found") > 0,
                                                 F.col("places_shared") / F.col("places_found")).cast("double"))


PROBE_COVERAGE_SQL = f"""WITH {_HITS_VIEW},
h AS (SELECT DISTINCT probe_id, place_id FROM near),
f AS (SELECT place_id, count(*) AS n FROM h GROUP BY 1),
pp AS (SELECT probe_id, count(*) AS places_found, count(*) FILTER (WHERE f.n > 1) AS places_shared
       FROM h JOIN f USING (place_id) GROUP BY 1)
SELECT q.probe_id, coalesce(places_found, 0) AS places_found, coalesce(places_shared, 0) AS places_shared,
       CASE WHEN coalesce(places_found, 0) > 0 THEN places_shared / places_found END AS share_shared
FROM probes q LEFT JOIN pp USING (probe_id)"""


def place_catalog_quality(spark: SparkSession, root: str) -> DataFrame:
    """One row summarising gaps in the place catalog and its lookups."""
    places = read_table(spark, root, "places", ["place_id", "name", "formatted_address", "types"])
    details = read_table(spark, root, "place_details", ["place_id"])
    base = places.agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if(F.coalesce(F.array_contains("types", "bank"), F.lit(False))).alias("bank_places"),
        F.count_if(F.col("types").isNull()).alias("null_types"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("formatted_address").isNull()).alias("null_address"))
    shared = (places.filter(F.col("name").isNotNull() & F.col("formatted_address").isNotNull())
              .groupBy("name", "formatted_address").agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long")
                   .alias("shared_name_address")))
    never = (places.select("place_id").join(details.distinct(), "place_id", "left_anti")
             .agg(F.count(F.lit(1)).alias("never_looked_up")))
    orphan = (details.join(places.select("place_id"), "place_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("orphan_lookups")))
    # Four one-row aggregates placed side by side.
    one = F.lit(1)
    out = (base.withColumn("_k", one).join(shared.withColumn("_k", one), "_k")
           .join(never.withColumn("_k", one), "_k").join(orphan.withColumn("_k", one), "_k"))
    return out.select("places", "bank_places", "null_types", "null_name", "null_address", "shared_name_address",
                      "never_looked_up", "orphan_lookups")


PLACE_CATALOG_QUALITY_SQL = """SELECT
  (SELECT count(*) FROM places) AS places,
  (SELECT count(*) FROM places WHERE list_contains(types, 'bank')) AS bank_places,
  (SELECT count(*) FROM places WHERE types IS NULL) AS null_types,
  (SELECT count(*) FROM places WHERE name IS NULL) AS null_name,
  (SELECT count(*) FROM places WHERE formatted_address IS NULL) AS null_address,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM places
     WHERE name IS NOT NULL AND formatted_address IS NOT NULL GROUP BY name, formatted_address HAVING count(*) > 1))::BIGINT
     AS shared_name_address,
  (SELECT count(*) FROM places WHERE place_id NOT IN (SELECT place_id FROM place_details)) AS never_looked_up,
  (SELECT count(*) FROM place_details WHERE place_id NOT IN (SELECT place_id FROM places)) AS orphan_lookups"""


def review_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each author's review of a place; the current one is marked."""
    return versions.review_versions(pl.flatten_reviews(read_table(spark, root, "place_details")))


REVIEW_VERSIONS_SQL = """WITH seen AS (
  SELECT place_id, r.author_ref, r.rating, r.text, r.time, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
  FROM (SELECT place_id, fetched_at, unnest(reviews) AS r FROM place_details) WHERE r.author_ref IS NOT NULL GROUP BY ALL),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY place_id, author_ref ORDER BY first_seen, time NULLS FIRST, rating NULLS FIRST,
                                    text NULLS FIRST) AS INTEGER) AS version FROM seen)
SELECT place_id, author_ref, version, rating, text, CAST(TIMESTAMP '1970-01-01' + to_seconds(time) AS TIMESTAMP) AS review_date,
       first_seen, last_seen, version = max(version) OVER (PARTITION BY place_id, author_ref) AS "current"
FROM numbered"""


def land_lookup_records(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Land the reviews of raw lookups, the lines of JSON in the text files at ``path``.

    Rows without a problem go to the table ``landing`` of ``store`` as headed CSV, the others,
    broken lines included, to ``quarantine``. Returns all of them.
    """
    target = TableStore(spark, store or scratch_path(spark, "lookup-records"))
    parsed = spark.read.parquet(target.stage("parsed", parse_lookup_records(spark.read.text(path))))
    good = F.col("problem").isNull()
    target.commit(replace={"landing": target.stage("landing", parsed.where(good).select(*REVIEW_KEY), fmt="csv"),
                           "quarantine": target.stage("quarantine", parsed.where(~good))})
    return parsed


def plan_search_points(spark: SparkSession, root: str, page_size: int = 20, max_radius_m: float = 70_000.0,
                       place_type: str = "bank") -> DataFrame:
    """Search points and radii that together find every bank, none meeting more than one result page holds."""
    banks = read_table(spark, root, "places", ["lat", "lng", "types"]).where(F.array_contains("types", place_type))
    return plan_searches(banks.select("lat", "lng"), page_size, max_radius_m)
