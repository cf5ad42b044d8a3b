import datetime as dt

import pytest

from branchpulse.operators.versions import review_versions
from branchpulse.plans import collection
from tests.duckdb_compare import assert_matches_sql

SCHEMA = "place_id string, fetched_at timestamp_ntz, author_ref string, rating double, text string, time long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(collection.review_versions(spark, root), root, collection.REVIEW_VERSIONS_SQL)


def test_edits_are_versions_and_repeated_lookups_change_nothing(spark):
    """The lookups are made up: an edited review, one edited back in effect, and one without an author."""
    day = lambda n: dt.datetime(2025, 1, n)
    seen = [("p", day(1), "a", 5.0, "great", 100), ("p", day(3), "a", 2.0, "not great", 300), ("p", day(4), "a", 2.0, "not great", 300),
            ("p", day(2), "a", 5.0, "great", 100), ("p", day(1), "b", float("nan"), None, None), ("p", day(2), "b", float("nan"), None, None),
            ("q", day(1), "a", None, "x", 1), ("q", day(1), "a", None, "x", 2), ("p", day(1), None, 1.0, "lost", 5)]
    want = [("p", "a", 1, "great", day(1), day(2), False), ("p", "a", 2, "not great", day(3), day(4), True),
            ("p", "b", 1, None, day(1), day(2), True), ("q", "a", 1, "x", day(1), day(1), False), ("q", "a", 2, "x", day(1), day(1), True)]
    for rows in (seen, seen + seen[:5]):
        got = review_versions(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted((r["place_id"], r["author_ref"], r["version"], r["text"], r["first_seen"], r["last_seen"], r["current"]) for r in got) == want
    assert review_versions(spark.createDataFrame([], SCHEMA)).count() == 0
