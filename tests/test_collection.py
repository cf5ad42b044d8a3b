import pytest

from branchpulse.plans import collection as c
from tests.duckdb_compare import assert_matches_sql

CASES = [
    (c.places_near_probes, c.PLACES_NEAR_PROBES_SQL),
    (c.flatten_place_reviews, c.FLATTEN_PLACE_REVIEWS_SQL),
    (c.collect_place_reviews, c.COLLECT_PLACE_REVIEWS_SQL),
    (c.collection_summary, c.COLLECTION_SUMMARY_SQL),
    (c.place_review_history, c.PLACE_REVIEW_HISTORY_SQL),
    (c.unreviewed_places, c.UNREVIEWED_PLACES_SQL),
    (c.probe_coverage, c.PROBE_COVERAGE_SQL),
    (c.place_catalog_quality, c.PLACE_CATALOG_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collection_job_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_collection_summary_on_planted_tables(spark, tmp_path):
    import datetime as dt
    # made-up catalog: A reviewed (two tied latest lookups), B looked up with no reviews,
    # C never looked up, D not a bank, E too far away
    root = str(tmp_path)
    spark.createDataFrame([(1, 33.0, -7.0, 70000.0, "bank")],
                          "probe_id int, lat double, lng double, radius_m double, place_type string") \
        .write.parquet(f"{root}/probes.parquet")
    spark.createDataFrame([("A", "Bank A", None, 33.1, -7.0, ["bank"]), ("B", None, "Addr B", 33.0, -7.1, ["bank"]),
                           ("C", "Bank C", "Addr C", 32.9, -7.0, ["bank"]), ("D", "Cafe", "Addr D", 33.0, -7.0, ["cafe"]),
                           ("E", "Bank E", "Addr E", 40.0, 2.0, ["bank"])],
                          "place_id string, name string, formatted_address string, lat double, lng double, "
                          "types array<string>").write.parquet(f"{root}/places.parquet")
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    spark.createDataFrame(
        [("A", t1, "Bank A", None, [("u", 5.0, "old", 1)]),
         ("A", t2, "Bank A", None, [("u", 4.0, "x", 1700000000), (None, None, None, None)]),
         ("A", t2, "Bank A", None, [("v", None, None, 1700000001)]),
         ("B", t2, None, "Addr B", []), ("E", t2, "Bank E", "Addr E", [("w", 1.0, "far", 5)])],
        "place_id string, fetched_at timestamp_ntz, name string, formatted_address string, "
        "reviews array<struct<author_ref:string,rating:double,text:string,time:bigint>>") \
        .write.parquet(f"{root}/place_details.parquet")
    summary = c.collection_summary(spark, root).first().asDict()
    assert summary == {"places_found": 3, "places_looked_up": 2, "reviews_collected": 2,
                       "reviews_set_aside": 1, "places_without_reviews": 2}
    rows = sorted((r["place_id"], r["bank_name"], r["location"], r["review_text"], r["rating"])
                  for r in c.collect_place_reviews(spark, root, landing=f"{root}/landing").collect())
    assert rows == [("A", "Bank A", "", "", 0.0), ("A", "Bank A", "", "x", 4.0)]
