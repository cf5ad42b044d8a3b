"""Made-up branch names and ratings; whole tables are compared with SQL."""

import datetime as dt

import pytest

from branchpulse.operators.brands import brand_figures, brand_table
from branchpulse.operators.shifts import rating_shifts
from branchpulse.plans import bank_jobs
from tests.duckdb_compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(bank_jobs.compare_bank_brands, bank_jobs.COMPARE_BANK_BRANDS_SQL),
                                     (bank_jobs.branch_rating_shifts, bank_jobs.BRANCH_RATING_SHIFTS_SQL)], ids=["brands", "shifts"])
def test_matches_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, root), root, sql)


def test_brand_is_the_longest_run_of_whole_words(spark):
    brands = ["Crédit", "Banque Été", "Crédit du Nord", "Nord Banque", "--", "L'Union"]
    want = {"CREDIT DU NORD - Centre": "Crédit du Nord", "Le credit, du Sud": "Crédit", "Accredit": None, "banque été 2": "Banque Été",
            "Banque Etè": "Banque Été", "nord-banque été": "Banque Été", "L’UNION": "L'Union", "Unions": None, "": None, None: None, "du Nord Crédit": "Crédit"}
    reviews = spark.createDataFrame([(name, "p", 4.0, None) for name in want], "bank_name string, place_id string, rating double, sentiment string")
    names = brand_table(reviews, brands)
    assert {r["bank_name"]: r["brand"] for r in names.collect()} == want
    figures = {r["brand"]: tuple(r)[1:] for r in brand_figures(reviews, names).collect()}
    assert figures["Banque Été"] == (1, 3, 3, 4.0, None) and figures[None] == (1, 4, 4, 4.0, None)


def test_shift_is_found_on_its_first_day(spark):
    day = lambda n: dt.datetime(2024, 1, 1, 23) + dt.timedelta(n)
    rows = [("fell", day(i), 5.0 if i < 12 else 2.0) for i in range(20)] + [("steady", day(i), 3.0) for i in range(11)]
    rows += [("few", day(i), float(i % 5)) for i in range(9)] + [("one day", day(0), 1.0)] * 30
    frame = spark.createDataFrame(rows, "place_id string, review_date timestamp_ntz, rating double")
    got = {r["place_id"]: tuple(r)[1:] for r in rating_shifts(frame).collect()}
    assert got == {"fell": (dt.date(2024, 1, 13), 12, 8, 5.0, 2.0, -3.0), "steady": (dt.date(2024, 1, 6), 5, 6, 3.0, 3.0, 0.0)}
    assert rating_shifts(frame.limit(0)).count() == 0
