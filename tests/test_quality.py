"""The star-schema checks find faults; dimensions and facts are made up with one fault each."""

import pytest

from branchpulse.operators.quality import QualityGateError, check_foreign_keys, check_not_null, check_unique, enforce, quality_report
from branchpulse.schemas import DIMENSIONS

NAMES = [name for name, *_ in DIMENSIONS]
KEYS = [key for *_, key in DIMENSIONS]


@pytest.fixture
def star(spark):
    def build(more=(), fact=()):
        dims = [(name, label, i) for name in NAMES for i, label in enumerate("ab", 1)] + list(more)
        rows = [(1, 2, 1, 2), (None, None, None, None), *fact]
        return (spark.createDataFrame(rows, ", ".join(f"{key} int" for key in KEYS)),
                spark.createDataFrame(dims, "dimension string, label string, key_id int"))
    return build


def failures(report):
    return {(r["table_name"], r["column_name"]): r["failures"] for r in report.collect() if r["failures"]}


def test_sound_schema_passes(star):
    report = quality_report(*star()).collect()
    assert len(report) == 16 and all(r["passed"] for r in report)
    enforce(report)


def test_repeated_keys_are_counted_once_each(star):
    _, dims = star([(NAMES[1], "c", 2), (NAMES[1], "d", 2), (NAMES[1], "e", None), (NAMES[1], "f", None)])
    assert failures(check_unique(dims)) == {(f"dim_{NAMES[1]}", KEYS[1]): 1}
    assert failures(check_not_null(dims)) == {(f"dim_{NAMES[1]}", KEYS[1]): 2}


def test_orphan_keys_are_counted_by_row(star):
    fact, dims = star(fact=[(1, 9, 1, 1), (1, 9, 1, 1), (3, 1, 1, 1)])
    assert failures(check_foreign_keys(fact, dims)) == {("fact_reviews", KEYS[0]): 1, ("fact_reviews", KEYS[1]): 2}


def test_a_failed_check_stops_publishing(star):
    with pytest.raises(QualityGateError, match=f"relationship fact_reviews.{KEYS[3]}=1"):
        enforce(quality_report(*star(fact=[(1, 1, 1, 7)])).collect())
