"""Star-schema jobs over the stored reviews, with reference SQL.

The rebuild keys every dimension by dense rank and is published as one set of
five tables. The incremental form keeps existing keys across loads.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.functions.text import empty_to_null, ntz_literal
from branchpulse.operators import quality, star
from branchpulse.operators.comparison import surviving_rows
from branchpulse.operators.keys import assign_serial_ids as number_rows
from branchpulse.operators.keys import max_value
from branchpulse.plans.inputs import stored_reviews
from branchpulse.schemas import DIMENSIONS, LANDING_COLUMNS
from branchpulse.session import scratch_path
from branchpulse.sources.csv_io import read_csv, write_csv
from branchpulse.sources.store import TableStore
from branchpulse.sources.tables import read_table


def _dim_sql(column: str, label: str, key: str) -> str:
    return (f"SELECT {column} AS {label}, CAST(dense_rank() OVER (ORDER BY {column} NULLS LAST) AS BIGINT) AS {key} "
            f"FROM (SELECT DISTINCT {column} FROM raw_reviews)")


def dim_bank(spark: SparkSession, root: str) -> DataFrame:
    return star.build_dimension(stored_reviews(spark, root), "bank")


def dim_branch(spark: SparkSession, root: str) -> DataFrame:
    return star.build_dimension(stored_reviews(spark, root), "branch")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return star.build_dimension(stored_reviews(spark, root), "location")


def dim_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return star.build_dimension(stored_reviews(spark, root), "sentiment")


DIM_BANK_SQL = _dim_sql("bank_name", "bank_name", "bank_id")
DIM_BRANCH_SQL = _dim_sql("branch_name", "branch_name", "branch_id")
DIM_LOCATION_SQL = _dim_sql("location", "location", "location_id")
DIM_SENTIMENT_SQL = _dim_sql("sentiment", "sentiment_label", "sentiment_id")

_DIMS_VIEW = f"""db AS ({DIM_BANK_SQL}), dbr AS ({DIM_BRANCH_SQL}),
dl AS ({DIM_LOCATION_SQL}), ds AS ({DIM_SENTIMENT_SQL})"""


def build_fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    reviews = stored_reviews(spark, root)
    return star.build_fact_reviews(reviews, star.rank_dimensions(reviews))


BUILD_FACT_REVIEWS_SQL = f"""WITH {_DIMS_VIEW}
SELECT r.place_id, db.bank_id, dbr.branch_id, dl.location_id, ds.sentiment_id, r.review_text, r.rating, r.review_date
FROM raw_reviews r
LEFT JOIN db ON r.bank_name = db.bank_name LEFT JOIN dbr ON r.branch_name = dbr.branch_name
LEFT JOIN dl ON r.location = dl.location LEFT JOIN ds ON r.sentiment = ds.sentiment_label"""


def rebuild_star(reviews: DataFrame, store: TableStore, collation: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rebuild and publish dim_* and fact_reviews together; returns (long dims, fact)
    read back from the published versions. Keys follow binary order, or ``collation``."""
    long_dims = star.rank_dimensions(reviews, collation=collation)
    tables = {f"dim_{name}": star.dimension_table(long_dims, name) for name in star.DIMENSION_NAMES}
    tables["fact_reviews"] = star.build_fact_reviews(reviews, long_dims)
    # Dimensions are staged first, the fact last; nothing is visible before all five are written.
    store.write_all(tables)
    published = reduce(DataFrame.unionByName, [
        store.read(f"dim_{name}").select(F.lit(name).alias("dimension"), F.col(label).alias("label"),
                                         F.col(key).alias("key_id"))
        for name, _, label, key in DIMENSIONS])
    return published, store.read("fact_reviews")


def rebuild_star_schema(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the four dimensions and the fact into ``store`` (a fresh scratch
    folder when not given) and return the published fact."""
    target = TableStore(spark, store or scratch_path(spark, "star"))
    _, fact = rebuild_star(stored_reviews(spark, root), target)
    return fact


REBUILD_STAR_SCHEMA_SQL = BUILD_FACT_REVIEWS_SQL


def _long_dims_and_fact(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    reviews = stored_reviews(spark, root)
    long_dims = star.rank_dimensions(reviews)
    return long_dims, star.build_fact_reviews(reviews, long_dims)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(star.rank_dimensions(stored_reviews(spark, root)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(star.rank_dimensions(stored_reviews(spark, root)))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    long_dims, fact = _long_dims_and_fact(spark, root)
    return quality.check_foreign_keys(fact, long_dims)


def test_star_schema(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All sixteen checks; the report is kept as table ``check_report`` of ``store``."""
    long_dims, fact = _long_dims_and_fact(spark, root)
    target = TableStore(spark, store or scratch_path(spark, "checks"))
    target.write("check_report", quality.quality_report(fact, long_dims))
    return target.read("check_report")


_NOT_NULL_PARTS = " UNION ALL ".join(
    f"SELECT 'dim_{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {v}"
    for n, v, cols in [("bank", "db", ("bank_id", "bank_name")), ("branch", "dbr", ("branch_id", "branch_name")),
                       ("location", "dl", ("location_id", "location")),
                       ("sentiment", "ds", ("sentiment_id", "sentiment_label"))]
    for c in cols)
CHECK_NOT_NULL_SQL = f"WITH {_DIMS_VIEW} {_NOT_NULL_PARTS}"

_UNIQUE_PARTS = " UNION ALL ".join(
    f"SELECT 'dim_{n}' AS table_name, '{k}' AS column_name, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {v} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS failures"
    for n, v, k in [("bank", "db", "bank_id"), ("branch", "dbr", "branch_id"), ("location", "dl", "location_id"),
                    ("sentiment", "ds", "sentiment_id")])
CHECK_UNIQUE_SQL = f"WITH {_DIMS_VIEW} {_UNIQUE_PARTS}"

_FK_PARTS = " UNION ALL ".join(
    f"SELECT 'fact_reviews' AS table_name, '{k}' AS column_name, "
    f"(SELECT count(*) FROM fact f WHERE f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {v})) AS failures"
    for v, k in [("db", "bank_id"), ("dbr", "branch_id"), ("dl", "location_id"), ("ds", "sentiment_id")])
CHECK_FOREIGN_KEYS_SQL = f"WITH fact AS ({BUILD_FACT_REVIEWS_SQL}), {_DIMS_VIEW} {_FK_PARTS}"

TEST_STAR_SCHEMA_SQL = f"""WITH fact AS ({BUILD_FACT_REVIEWS_SQL}), {_DIMS_VIEW},
checks AS (
  SELECT *, 'not_null' AS "check" FROM ({_NOT_NULL_PARTS})
  UNION ALL SELECT *, 'unique' FROM ({_UNIQUE_PARTS})
  UNION ALL SELECT *, 'relationship' FROM ({_FK_PARTS}))
SELECT table_name, column_name, "check", failures, failures = 0 AS passed FROM checks"""


def export_dashboard_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The flat export: labels and keys side by side, distinct, place_id descending.

    The sixteen checks run first; only when all pass is the export published as
    a headed CSV (a new version replacing the previous one) in ``store``, or a
    fresh scratch store.
    """
    reviews = stored_reviews(spark, root)
    long_dims = star.rank_dimensions(reviews)
    export = star.export_table(reviews, long_dims)
    report = quality.quality_report(star.build_fact_reviews(reviews, long_dims), long_dims).collect()
    target = TableStore(spark, store or scratch_path(spark, "export"))
    target.write("check_report", spark.createDataFrame(report, "table_name string, column_name string, "
                                                               "`check` string, failures bigint, passed boolean"))
    if all(r["passed"] for r in report):
        target.write("export", export, fmt="csv")
    return export


EXPORT_DASHBOARD_TABLE_SQL = f"""WITH {_DIMS_VIEW},
e AS (SELECT DISTINCT place_id, bank_name, branch_name, location, language, sentiment, topic, review_text, rating,
             review_date FROM raw_reviews)
SELECT e.*, db.bank_id, dbr.branch_id, dl.location_id, ds.sentiment_id
FROM e LEFT JOIN db ON e.bank_name = db.bank_name LEFT JOIN dbr ON e.branch_name = dbr.branch_name
LEFT JOIN dl ON e.location = dl.location LEFT JOIN ds ON e.sentiment = ds.sentiment_label
ORDER BY e.place_id DESC NULLS FIRST"""


def assign_serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows numbered after the stored table's largest id, in landing order."""
    start = max_value(stored_reviews(spark, root), "id")
    landing = read_table(spark, root, "landing_reviews", LANDING_COLUMNS)
    return number_rows(landing, start, ["landed_at"])


def extend_dimension(spark: SparkSession, root: str) -> DataFrame:
    """dim_location over the stored reviews, plus the unseen landed locations with
    keys after the largest existing key."""
    existing = star.rank_dimensions(stored_reviews(spark, root), ["location"])
    landed = read_table(spark, root, "landing_reviews", ["location"]).select(
        empty_to_null("location").alias("location"))
    added = star.extend_dimensions(existing, landed, ["location"])
    both = existing.unionByName(added)
    return star.dimension_table(both, "location")


EXTEND_DIMENSION_SQL = f"""WITH dl AS ({DIM_LOCATION_SQL}),
landed AS (SELECT DISTINCT nullif(location, '') AS location FROM landing_reviews),
new AS (SELECT location FROM landed l WHERE NOT EXISTS (
          SELECT 1 FROM dl WHERE dl.location IS NOT DISTINCT FROM l.location))
SELECT * FROM dl
UNION ALL
SELECT location, (SELECT coalesce(max(location_id), 0) FROM dl)
       + CAST(row_number() OVER (ORDER BY location NULLS LAST) AS BIGINT) FROM new"""


def append_fact_reviews(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Incremental fact over every stored review, keys matched NULL-safe. When
    ``store`` is given the rows are appended there idempotently."""
    reviews = stored_reviews(spark, root)
    if store:
        inc = IncrementalStar(TableStore(spark, store))
        inc.load(reviews, load_number=1)
        return inc.store.read("fact_reviews")
    long_dims = star.extend_dimensions(None, reviews)
    return star.append_fact_rows(None, reviews, long_dims)


_INC_DIMS = {n: (f"SELECT {c} AS label, CAST(row_number() OVER (ORDER BY {c} NULLS LAST) AS BIGINT) AS key_id "
                 f"FROM (SELECT DISTINCT {c} FROM raw_reviews)")
             for n, c in [("bank", "bank_name"), ("branch", "branch_name"), ("location", "location"),
                          ("sentiment", "sentiment")]}

APPEND_FACT_REVIEWS_SQL = f"""WITH ib AS ({_INC_DIMS['bank']}), ibr AS ({_INC_DIMS['branch']}),
il AS ({_INC_DIMS['location']}), isn AS ({_INC_DIMS['sentiment']})
SELECT r.id AS review_id, r.place_id, ib.key_id AS bank_id, ibr.key_id AS branch_id, il.key_id AS location_id,
       isn.key_id AS sentiment_id, r.review_text, r.rating, r.review_date
FROM raw_reviews r
LEFT JOIN ib ON r.bank_name IS NOT DISTINCT FROM ib.label
LEFT JOIN ibr ON r.branch_name IS NOT DISTINCT FROM ibr.label
LEFT JOIN il ON r.location IS NOT DISTINCT FROM il.label
LEFT JOIN isn ON r.sentiment IS NOT DISTINCT FROM isn.label"""


class IncrementalStar:
    """Key-first dimensions and a review_id-keyed fact that grow load by load.

    Each load adds unseen labels after the largest key and appends fact rows
    whose review_id is new; the dimensions and the fact of a load are published
    together, so a failed load leaves the previous state intact.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def ensure_tables(self) -> None:
        """Create the empty dimension and fact tables when absent; existing tables stay."""
        spark = self.store.spark
        missing = {}
        if not self.store.exists("dimensions"):
            missing["dimensions"] = spark.createDataFrame(
                [], "dimension string, label string, key_id bigint, added_in_load int")
        if not self.store.exists("fact_reviews"):
            missing["fact_reviews"] = spark.createDataFrame(
                [], "review_id bigint, place_id string, bank_id bigint, branch_id bigint, location_id bigint, "
                    "sentiment_id bigint, review_text string, rating double, review_date timestamp_ntz")
        if missing:
            self.store.write_all(missing)

    def dimensions(self) -> DataFrame | None:
        return self.store.read("dimensions") if self.store.exists("dimensions") else None

    def fact(self) -> DataFrame | None:
        return self.store.read("fact_reviews") if self.store.exists("fact_reviews") else None

    def load(self, reviews: DataFrame, load_number: int) -> None:
        self.ensure_tables()
        existing = self.dimensions()
        added = star.extend_dimensions(existing, reviews).withColumn("added_in_load", F.lit(load_number))
        dims = added if existing is None else existing.unionByName(added)
        dims = dims.checkpoint(eager=True)
        new_rows = star.append_fact_rows(self.fact(), reviews, dims)
        # Dimensions are replaced (they are small); fact rows are appended as a new
        # segment. Both become visible in the same snapshot.
        self.store.write_all({"dimensions": dims}, append={"fact_reviews": new_rows})


INCREMENTAL_CUTOFF = dt.datetime(2024, 1, 1)


def incremental_dimensions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Two incremental loads (reviews written before 2024, then all reviews) into
    a store; returns the final (dimension, label, key_id, added_in_load)."""
    reviews = stored_reviews(spark, root)
    inc = IncrementalStar(TableStore(spark, store or scratch_path(spark, "incremental-star")))
    inc.load(reviews.filter(F.col("review_date") < ntz_literal(INCREMENTAL_CUTOFF)), 1)
    inc.load(reviews, 2)
    return inc.dimensions()


def model_star_incremental(spark: SparkSession, root: str) -> DataFrame:
    dims = incremental_dimensions(spark, root)
    return dims.select("dimension", "label", "key_id", F.col("added_in_load").cast("int"))


_LOAD_LABELS = " UNION ALL ".join(
    f"SELECT DISTINCT '{n}' AS dimension, {c} AS label FROM raw_reviews WHERE {{cond}}"
    for n, c in [("bank", "bank_name"), ("branch", "branch_name"), ("location", "location"),
                 ("sentiment", "sentiment")])

MODEL_STAR_INCREMENTAL_SQL = f"""WITH
l1 AS ({_LOAD_LABELS.format(cond="review_date < TIMESTAMP '2024-01-01'")}),
k1 AS (SELECT dimension, label,
              CAST(row_number() OVER (PARTITION BY dimension ORDER BY label NULLS LAST) AS BIGINT) AS key_id,
              1 AS added_in_load FROM l1),
l2 AS ({_LOAD_LABELS.format(cond="TRUE")}),
n2 AS (SELECT * FROM l2 WHERE NOT EXISTS (SELECT 1 FROM k1 WHERE k1.dimension = l2.dimension
                                          AND k1.label IS NOT DISTINCT FROM l2.label)),
k2 AS (SELECT n2.dimension, n2.label,
              coalesce((SELECT max(key_id) FROM k1 WHERE k1.dimension = n2.dimension), 0)
              + CAST(row_number() OVER (PARTITION BY n2.dimension ORDER BY n2.label NULLS LAST) AS BIGINT) AS key_id,
              2 AS added_in_load FROM n2)
SELECT dimension, label, key_id, CAST(added_in_load AS INTEGER) AS added_in_load FROM k1
UNION ALL SELECT dimension, label, key_id, CAST(added_in_load AS INTEGER) FROM k2"""


def reconcile_incremental_star(spark: SparkSession, root: str) -> DataFrame:
    """Incremental keys beside rebuilt rank keys, label by label."""
    inc = incremental_dimensions(spark, root).select("dimension", "label", F.col("key_id").alias("incremental_key"))
    rebuilt = star.rank_dimensions(stored_reviews(spark, root)).select(
        F.col("dimension").alias("_d"), F.col("label").alias("_l"), F.col("key_id").alias("rebuild_key"))
    joined = inc.join(rebuilt, (inc["dimension"] == rebuilt["_d"]) & inc["label"].eqNullSafe(rebuilt["_l"]), "full")
    return joined.select(F.coalesce("dimension", "_d").alias("dimension"),
                         F.when(F.col("dimension").isNull(), F.col("_l")).otherwise(F.col("label")).alias("label"),
                         "incremental_key", "rebuild_key",
                         F.coalesce(F.col("incremental_key") == F.col("rebuild_key"), F.lit(False)).alias("same"))


RECONCILE_INCREMENTAL_STAR_SQL = f"""WITH inc AS ({MODEL_STAR_INCREMENTAL_SQL}),
reb AS ({" UNION ALL ".join(
    f"SELECT '{n}' AS dimension, {c} AS label, CAST(dense_rank() OVER (ORDER BY {c} NULLS LAST) AS BIGINT) AS key_id "
    f"FROM (SELECT DISTINCT {c} FROM raw_reviews)"
    for n, c in [("bank", "bank_name"), ("branch", "branch_name"), ("location", "location"), ("sentiment", "sentiment")])})
SELECT coalesce(inc.dimension, reb.dimension) AS dimension, CASE WHEN inc.dimension IS NULL THEN reb.label ELSE inc.label END AS label,
       inc.key_id AS incremental_key, reb.key_id AS rebuild_key, coalesce(inc.key_id = reb.key_id, false) AS same
FROM inc FULL JOIN reb ON inc.dimension = reb.dimension AND inc.label IS NOT DISTINCT FROM reb.label"""


def export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole export as CSV, read it back and count the rows that came through, by what their text holds.

    The file goes to a place of its own, so the published export and its checks play no part.
    """
    reviews = stored_reviews(spark, root)
    path = scratch_path(spark, "export-round-trip")
    star.export_table(reviews, star.rank_dimensions(reviews)).write.parquet(f"{path}/table")
    exported = spark.read.parquet(f"{path}/table")
    write_csv(exported, f"{path}/csv")
    return surviving_rows(exported, read_csv(spark, f"{path}/csv", exported.schema))


# What an undamaged export gives.
EXPORT_ROUND_TRIP_SQL = f"""WITH e AS ({EXPORT_DASHBOARD_TABLE_SQL}),
t AS (SELECT concat_ws(chr(1), place_id, bank_name, branch_name, location, language, sentiment, topic, review_text) AS all_text,
             [place_id, bank_name, branch_name, location, language, sentiment, topic, review_text] AS texts FROM e),
c AS (SELECT 'all' AS "check", count(*) AS n FROM t
      UNION ALL SELECT 'quote', count(*) FILTER (WHERE contains(all_text, '"')) FROM t
      UNION ALL SELECT 'newline', count(*) FILTER (WHERE contains(all_text, chr(10)) OR contains(all_text, chr(13))) FROM t
      UNION ALL SELECT 'edge_space', count(*) FILTER (WHERE len(list_filter(texts, lambda x: x LIKE ' %' OR x LIKE '% ')) > 0) FROM t)
SELECT "check", n AS exported, n AS read_back, n AS survived FROM c"""


def star_in_dictionary_order(spark: SparkSession, root: str, store: str | None = None, collation: str = "UNICODE") -> DataFrame:
    """The star schema with keys in dictionary order: accented labels stand beside their plain letters.

    Writes the four dimensions and the fact with these keys to ``store`` and returns all
    labels as (dimension, label, key_id).
    """
    dimensions, _ = rebuild_star(stored_reviews(spark, root), TableStore(spark, store or scratch_path(spark, "dictionary-star")), collation)
    return dimensions
