import pytest

from branchpulse.plans import landing_jobs as lj
from branchpulse.sources.store import TableStore
from tests.duckdb_compare import assert_matches_sql, duckdb_rows, normalised

CASES = [
    (lj.validate_landing_batch, lj.VALIDATE_LANDING_BATCH_SQL),
    (lj.text_quality_profile, lj.TEXT_QUALITY_PROFILE_SQL),
    (lj.bank_name_variants, lj.BANK_NAME_VARIANTS_SQL),
    (lj.refetch_duplicate_report, lj.REFETCH_DUPLICATE_REPORT_SQL),
    (lj.landing_lag_report, lj.LANDING_LAG_REPORT_SQL),
    (lj.place_review_velocity, lj.PLACE_REVIEW_VELOCITY_SQL),
    (lj.landing_top_places, lj.LANDING_TOP_PLACES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_job_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_approx_distinct_within_five_percent(spark, odd):
    _, exact = duckdb_rows(odd, """SELECT CAST(landed_at AS DATE), count(*),
        count(DISTINCT (place_id, review_text, review_date)) FROM landing_reviews GROUP BY 1""")
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r["landing_day"]: (r["rows"], r["est_distinct"]) for r in lj.approx_distinct_reviews_per_day(spark, odd).collect()}
    assert set(got) == set(want)
    for day, (rows, est) in got.items():
        assert rows == want[day][0]
        assert abs(est - want[day][1]) <= 0.05 * want[day][1]


def test_load_batch_appends_after_stored_ids(spark, odd, tmp_path):
    _, r = duckdb_rows(odd, """SELECT (SELECT max(id) FROM raw_reviews),
        (SELECT count(*) FROM landing_reviews WHERE CAST(landed_at AS DATE) =
           (SELECT max(CAST(landed_at AS DATE)) FROM landing_reviews))""")
    top, n = r[0]
    store = str(tmp_path / "reviews")
    rows = lj.load_landing_batch(spark, odd, store=store).collect()
    assert sorted(x["id"] for x in rows) == list(range(top + 1, top + n + 1))
    assert all(x["language"] is None and x["sentiment"] is None and x["topic"] is None for x in rows)
    assert all(x[c] != "" for x in rows for c in ("bank_name", "branch_name", "location", "review_text"))
    from branchpulse.sources.store import TableStore
    ts = TableStore(spark, store)
    assert ts.read("raw_reviews").count() == spark.read.parquet(f"{odd}/raw_reviews.parquet").count() + n


def test_empty_batch_appends_nothing(spark, sf0001, tmp_path):
    import datetime as dt
    from branchpulse.sources.store import TableStore
    store = str(tmp_path / "reviews")
    rows = lj.load_landing_batch(spark, sf0001, batch_day=dt.date(2000, 1, 1), store=store)
    assert rows.count() == 0
    assert TableStore(spark, store).read("raw_reviews").count() == \
        spark.read.parquet(f"{sf0001}/raw_reviews.parquet").count()


def test_accepted_and_quarantined_rows_make_up_the_batch(spark, odd, tmp_path):
    rejected = lj.validate_landing_batch(spark, odd, quarantine=str(tmp_path))
    accepted = TableStore(spark, str(tmp_path)).read("accepted")
    landed = spark.read.parquet(f"{odd}/landing_reviews.parquet").select(*accepted.columns)
    assert 0 < rejected.count() < landed.count()
    assert normalised(accepted.unionByName(rejected.drop("reason")).collect()) == normalised(landed.collect())
