import pytest
from pyspark.sql import functions as F

from branchpulse.operators import quality, star
from branchpulse.plans import star_jobs as s
from tests.duckdb_compare import assert_matches_sql, duckdb_rows, normalised

CASES = [
    (s.dim_bank, s.DIM_BANK_SQL),
    (s.dim_branch, s.DIM_BRANCH_SQL),
    (s.dim_location, s.DIM_LOCATION_SQL),
    (s.dim_sentiment, s.DIM_SENTIMENT_SQL),
    (s.build_fact_reviews, s.BUILD_FACT_REVIEWS_SQL),
    (s.rebuild_star_schema, s.REBUILD_STAR_SCHEMA_SQL),
    (s.check_not_null, s.CHECK_NOT_NULL_SQL),
    (s.check_unique, s.CHECK_UNIQUE_SQL),
    (s.check_foreign_keys, s.CHECK_FOREIGN_KEYS_SQL),
    (s.test_star_schema, s.TEST_STAR_SCHEMA_SQL),
    (s.export_dashboard_table, s.EXPORT_DASHBOARD_TABLE_SQL),
    (s.extend_dimension, s.EXTEND_DIMENSION_SQL),
    (s.append_fact_reviews, s.APPEND_FACT_REVIEWS_SQL),
    (s.model_star_incremental, s.MODEL_STAR_INCREMENTAL_SQL),
    (s.reconcile_incremental_star, s.RECONCILE_INCREMENTAL_STAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_job_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_export_is_sorted_by_place_descending_nulls_first(spark, odd):
    ids = [r["place_id"] for r in s.export_dashboard_table(spark, odd).collect()]
    non_null = [i for i in ids if i is not None]
    assert ids[: len(ids) - len(non_null)] == [None] * (len(ids) - len(non_null))
    assert non_null == sorted(non_null, reverse=True)


def test_serial_ids_follow_landing_order(spark, odd):
    _, top = duckdb_rows(odd, "SELECT max(id), (SELECT count(*) FROM landing_reviews) FROM raw_reviews")
    start, n = top[0]
    rows = s.assign_serial_ids(spark, odd).select("id", "landed_at").collect()
    ids = sorted(r["id"] for r in rows)
    assert ids == list(range(start + 1, start + n + 1))
    by_id = sorted(rows, key=lambda r: r["id"])
    assert all(a["landed_at"] <= b["landed_at"] for a, b in zip(by_id, by_id[1:]))


def test_serial_ids_do_not_depend_on_partitioning(spark, odd):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = {(tuple(r[1:]), r[0]) for r in s.assign_serial_ids(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = {(tuple(r[1:]), r[0]) for r in s.assign_serial_ids(spark, odd).collect()}
    assert a == b


def test_keys_do_not_depend_on_partitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        a = sorted(map(tuple, s.dim_location(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, s.dim_location(spark, sf001).collect()), key=repr)
    assert a == b


def test_incremental_append_is_idempotent(spark, sf0001, tmp_path):
    store = str(tmp_path / "inc")
    first = s.append_fact_reviews(spark, sf0001, store=store).count()
    second = s.append_fact_reviews(spark, sf0001, store=store)
    assert second.count() == first
    assert second.select("review_id").distinct().count() == first


def test_rebuild_publishes_all_tables(spark, sf0001, tmp_path):
    from branchpulse.sources.store import TableStore
    store = str(tmp_path / "star")
    s.rebuild_star_schema(spark, sf0001, store=store)
    s.rebuild_star_schema(spark, sf0001, store=store)
    ts = TableStore(spark, store)
    assert {"dim_bank", "dim_branch", "dim_location", "dim_sentiment", "fact_reviews"} <= set(ts.snapshot()[1])
    assert ts.read("dim_bank").columns == ["bank_name", "bank_id"]
    assert ts.read("fact_reviews").count() == spark.read.parquet(f"{sf0001}/raw_reviews.parquet").count()
    assert ts.read("dim_sentiment").filter(F.col("sentiment_id").isNull()).count() == 0


def test_export_published_only_when_checks_pass(spark, tmp_path):
    import datetime as dt
    from branchpulse.schemas import RAW_REVIEWS_SCHEMA
    from branchpulse.sources.store import TableStore
    # made-up review rows: the first folder has no NULL label, the second has one
    good = [(1, "P1", "Beta", "Beta Branch", "1 Main St", "en", "Positive", "a, b, c", 'said "hi",\n ok ', 5.0,
             dt.datetime(2024, 1, 1)),
            (2, "P2", "Alpha", "Alpha Branch", "2 Side St", "fr", "Negative", "a, b, c", "", float("nan"),
             dt.datetime(2024, 2, 1))]
    bad = good + [(3, "P3", "Alpha", "Alpha Branch", None, "fr", "Neutral", None, None, None, None)]
    for name, rows, publish in (("good", good, True), ("bad", bad, False)):
        root = tmp_path / name
        spark.createDataFrame(rows, RAW_REVIEWS_SCHEMA).write.parquet(str(root / "raw_reviews.parquet"))
        store = str(tmp_path / f"{name}-store")
        export = s.export_dashboard_table(spark, str(root), store=store)
        ts = TableStore(spark, store)
        assert ts.exists("export") is publish
        if publish:
            back = ts.read("export", csv_schema=export.schema)
            # A CSV file can't tell '' from NULL; every other value must be the same.
            assert normalised(back.collect()) == normalised(export.replace("", None, subset=["review_text"]).collect())


def test_checks_count_planted_failures(spark):
    """Made-up tables with a NULL key, a NULL label, a repeated key and facts whose key no dimension has."""
    labels = [("bank", "A", 1), ("bank", "B", 1), ("bank", None, 2), ("branch", "A", None), ("branch", "B", 3), ("location", "L", 1), ("sentiment", "S", 1)]
    dims = spark.createDataFrame(labels, "dimension string, label string, key_id long")
    facts = spark.createDataFrame([(1, 3, 1, 1), (9, 3, None, 1), (9, None, 4, 1)], "bank_id long, branch_id long, location_id long, sentiment_id long")
    report = quality.quality_report(facts, dims).collect()
    failed = {(r["check"], r["table_name"], r["column_name"]): r["failures"] for r in report if not r["passed"]}
    assert failed == {("not_null", "dim_bank", "bank_name"): 1, ("not_null", "dim_branch", "branch_id"): 1, ("unique", "dim_bank", "bank_id"): 1,
                      ("relationship", "fact_reviews", "bank_id"): 2, ("relationship", "fact_reviews", "location_id"): 1}
    with pytest.raises(quality.QualityGateError, match="dim_bank.bank_id=1"):
        quality.enforce(report)
    quality.enforce([r for r in report if r["passed"]])


def test_dictionary_order_puts_accents_beside_plain_letters(spark):
    words = ["Credit C", "Crédit B", "credit a", "Credit A", "9 Lives", "Zeta", "(x)", None, "Élan", "elan", "a\u0000b", "ab", "Credit A "]
    reviews = spark.createDataFrame([(w,) * 4 for w in words], "bank_name string, branch_name string, location string, sentiment string")
    keys = star.rank_dimensions(reviews, ["bank"], collation="UNICODE").orderBy("key_id").collect()
    assert [r["key_id"] for r in keys] == list(range(1, len(words) + 1))
    assert [r["label"] for r in keys] == ["(x)", "9 Lives", "a\u0000b", "ab", "credit a", "Credit A", "Credit A ", "Crédit B", "Credit C", "elan", "Élan", "Zeta", None]
