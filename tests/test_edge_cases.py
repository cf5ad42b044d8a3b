"""Edge cases on small rows built here (all text made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from branchpulse.functions.text import clean_text, tokens
from branchpulse.operators import places as pl
from branchpulse.operators import star
from branchpulse.operators.cleaning import impute_mean_rating
from branchpulse.operators.dedup import dedup_reviews
from branchpulse.schemas import LANDING_SCHEMA, RAW_REVIEWS_SCHEMA
from branchpulse.sources.csv_io import write_csv
from branchpulse.sources.landing import read_landing_folder

STOP = ["i", "don", "the", "it", "is", "what", "not", "no", "a"]

CLEANING = [
    ("Great service!", "great service"),
    ("Terrible, slow staff.", "terrible slow staff"),
    ("Not good.", "good"),
    ("I don't like the ATM", "dont like atm"),
    ("slow,slow  slow slow", "slowslow slow slow"),
    ("L'agence est « TRÈS » bien", "lagence est « très » bien"),
    ("It is what it is", ""),
    ("?! ...", ""),
    (None, "Avis non disponible"),
    ("", "Avis non disponible"),
    ("  tabs\tand nbsp\x1csep  ", "tabs and nbsp sep"),
    ("Émoji 😀 stays, digits 42 too", "émoji 😀 stays digits 42 too"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_text("t", STOP).alias("c")).collect()}
    for i, (_, want) in enumerate(CLEANING):
        assert got[i] == want, CLEANING[i]


def test_placeholder_tokens(spark):
    df = spark.createDataFrame([("Avis non disponible",), ("",)], "c string")
    assert [r[0] for r in df.select(tokens("c")).collect()] == [["avis", "non", "disponible"], []]


def _small_reviews(spark):
    base = ("P1", "Branch", "1 Main St", dt.datetime(2024, 5, 1))
    rows = [(1, "Beta", "Great service!", 5.0), (2, "Beta", "Great service!", 5.0), (3, "Beta", "great service", 5.0),
            (4, "Alpha", None, None), (5, "Alpha", None, None), (6, None, "Slow.", 2.0)]
    data = [(i, base[0], b, (b or "") + " Branch", base[2], None, None, None, t, r, base[3]) for i, b, t, r in rows]
    return spark.createDataFrame(data, RAW_REVIEWS_SCHEMA)


def test_dedup_keeps_lowest_ids_and_imputes_after(spark):
    uniq = dedup_reviews(_small_reviews(spark))
    assert sorted(r["id"] for r in uniq.collect()) == [1, 3, 4, 6]
    imputed = {r["id"]: r["rating"] for r in impute_mean_rating(uniq).collect()}
    assert imputed[4] == pytest.approx(4.0)


def test_rank_keys_fact_and_export(spark):
    reviews = _small_reviews(spark)
    dims = star.rank_dimensions(reviews)
    bank = {r["bank_name"]: r["bank_id"] for r in star.dimension_table(dims, "bank").collect()}
    assert bank == {"Alpha": 1, "Beta": 2, None: 3}
    fact = star.build_fact_reviews(reviews, dims).collect()
    assert len(fact) == 6 and [r["bank_id"] for r in fact if r["review_text"] == "Slow."] == [None]
    with_able = reviews.unionByName(reviews.limit(1).withColumn("id", F.lit(7).cast("long"))
                                    .withColumn("bank_name", F.lit("Able")))
    rebuilt = {r["bank_name"]: r["bank_id"] for r in star.build_dimension(with_able, "bank").collect()}
    assert rebuilt == {"Able": 1, "Alpha": 2, "Beta": 3, None: 4}
    extended = star.extend_dimensions(dims.filter("dimension = 'bank'"), with_able, ["bank"]).collect()
    assert [(r["label"], r["key_id"]) for r in extended] == [("Able", 4)]


def test_flatten_defaults_and_set_aside(spark):
    details = spark.createDataFrame(
        [("P1", dt.datetime(2025, 1, 1), None, None, [(None, None, None, 1700000000), ("a", 4.0, "ok", None)]),
         ("P2", dt.datetime(2025, 1, 1), "Bank", "Addr", []),
         ("P3", dt.datetime(2025, 1, 1), "Bank", "Addr", None)],
        "place_id string, fetched_at timestamp_ntz, name string, formatted_address string, "
        "reviews array<struct<author_ref:string,rating:double,text:string,time:bigint>>")
    flat = pl.flatten_reviews(details)
    rows = pl.landing_rows(flat).collect()
    assert [tuple(r) for r in rows] == [("P1", "", " Branch", "", "", 0.0, dt.datetime(2023, 11, 14, 22, 13, 20))]
    assert [r["place_id"] for r in pl.set_aside_rows(flat).collect()] == ["P1"]


def test_places_near_equals_filtered_brute_force(spark):
    import math
    probes = spark.createDataFrame([(1, 33.5, -7.6, 70000.0, "bank"), (2, 0.0, 179.9, 50000.0, "bank"),
                                    (3, 89.9, 0.0, 70000.0, "bank")],
                                   "probe_id int, lat double, lng double, radius_m double, place_type string")
    pts = [(f"p{i}", 33.5 + (i % 7 - 3) * 0.2, -7.6 + (i // 7 - 3) * 0.3, ["bank"]) for i in range(49)]
    pts += [("w1", 0.1, -179.9, ["bank"]), ("w2", 0.0, 179.0, ["atm"]), ("n1", 89.5, 120.0, ["bank"]),
            ("x", 10.0, 10.0, None)]
    places = spark.createDataFrame(pts, "place_id string, lat double, lng double, types array<string>")

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371008.8 * math.asin(min(1, math.sqrt(h)))
    want = {(q[0], p[0]) for q in probes.collect() for p in pts
            if p[3] and q[4] in p[3] and hav(q[1], q[2], p[1], p[2]) <= q[3]}
    got = {(r["probe_id"], r["place_id"]) for r in pl.places_near(places, probes).collect()}
    assert got == want and (2, "w1") in want and (3, "n1") in want


def test_csv_takes_whole_seconds_and_literal_markers(spark, tmp_path):
    header = "place_id,bank_name,branch_name,location,review_text,rating,review_date\n"
    (tmp_path / "batch.csv").write_text(header + "P1,B,B Branch,L,\\N,4.0,2024-01-02 03:04:05\nP2,B,B Branch,,x,,2024-01-02 03:04:05.000600\n")
    rows = {r["place_id"]: r for r in read_landing_folder(spark, str(tmp_path)).collect()}
    assert (rows["P1"]["review_text"], rows["P1"]["review_date"]) == ("\\N", dt.datetime(2024, 1, 2, 3, 4, 5))
    assert (rows["P2"]["location"], rows["P2"]["rating"]) == (None, None)
    assert rows["P2"]["review_date"] == dt.datetime(2024, 1, 2, 3, 4, 5, 600)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    text = ' lead, "quoted"\nnew line, trail '
    df = spark.createDataFrame([("P1", "B", "B Branch", "", text, 4.0, dt.datetime(2024, 1, 2, 3, 4, 5, 600)),
                                ("P2", None, "x", None, None, float("nan"), None)], LANDING_SCHEMA)
    folder = str(tmp_path / "landing")
    write_csv(df, folder)
    back = {r["place_id"]: r for r in read_landing_folder(spark, folder).collect()}
    assert back["P1"]["review_text"] == text and back["P1"]["location"] is None
    assert back["P1"]["review_date"] == dt.datetime(2024, 1, 2, 3, 4, 5, 600)
    assert back["P2"]["bank_name"] is None and back["P2"]["review_text"] is None


def test_landing_folder_errors_and_empty_files(spark, tmp_path):
    with pytest.raises(Exception):
        read_landing_folder(spark, str(tmp_path / "missing")).count()
    header_only = tmp_path / "header"
    header_only.mkdir()
    (header_only / "a.csv").write_text("place_id,bank_name,branch_name,location,review_text,rating,review_date\n")
    assert read_landing_folder(spark, str(header_only)).count() == 0
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "a.csv").write_text("")
    assert read_landing_folder(spark, str(empty)).count() == 0
    wrong = tmp_path / "wrong"
    wrong.mkdir()
    (wrong / "a.csv").write_text("place_id,bank,branch_name,location,review_text,rating,review_date\nP,B,C,L,T,1.0,\n")
    with pytest.raises(Exception):
        read_landing_folder(spark, str(wrong)).collect()
    assert os.path.isdir(str(wrong))


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    from branchpulse.plans import collection, dashboards, landing_jobs
    from tests.duckdb_compare import normalised
    jobs = [dashboards.filter_reviews, dashboards.rating_trend, landing_jobs.landing_lag_report,
            collection.flatten_place_reviews, dashboards.rolling_branch_rating]
    base = [normalised(j(spark, odd).collect()) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [normalised(j(spark, odd).collect()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
