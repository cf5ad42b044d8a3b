"""Made-up landed reviews with variant spellings."""

import datetime as dt

import pytest

from branchpulse.operators.spellings import standardise_names
from branchpulse.plans import landing_jobs
from tests.duckdb_compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(landing_jobs.standardise_place_names(spark, root), root, landing_jobs.STANDARDISE_PLACE_NAMES_SQL)


def test_usual_spelling_wins_and_copies_merge(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    nan = float("nan")
    landed = [("p", "Atlas", "", "good", 5.0, day(3)), ("p", "Atlas", " ", "good", 5.0, day(1)), ("p", "ATLAS ", "", None, nan, day(2)),
              ("p", "Atlas ", "1 Main St", None, nan, day(4)),  # the only address that isn't blank
              ("q", "b", "x", "t", 1.0, day(1)), ("q", "a", "x", "t", 1.0, day(2)),  # a tie goes to the later spelling
              ("r", "b", "x", "t", 1.0, day(1)), ("r", "a", "x", "t ", 1.0, day(1)),  # then to the first in order
              ("s", "", "", "t", None, day(1))]
    rows = [(p, name, f"{name} Branch", address, text, rating, None, at) for p, name, address, text, rating, at in landed]
    frame = spark.createDataFrame(rows, "place_id string, bank_name string, branch_name string, location string, review_text string, "
                                        "rating double, review_date timestamp_ntz, landed_at timestamp_ntz")
    got = sorted((r["place_id"], r["bank_name"], r["branch_name"], r["location"], r["review_text"] or "", r["landed_at"]) for r in standardise_names(frame).collect())
    assert got == [("p", "Atlas", "Atlas Branch", "1 Main St", "", day(2)), ("p", "Atlas", "Atlas Branch", "1 Main St", "good", day(1)),
                   ("q", "a", "a Branch", "x", "t", day(1)), ("r", "a", "a Branch", "x", "t", day(1)), ("r", "a", "a Branch", "x", "t ", day(1)),
                   ("s", "", " Branch", "", "t", day(1))]
