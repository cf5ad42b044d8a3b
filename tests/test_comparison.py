import pytest

from branchpulse.operators.comparison import surviving_rows
from branchpulse.plans import star_jobs
from branchpulse.sources.csv_io import READ_OPTIONS, read_csv, write_csv
from tests.duckdb_compare import assert_matches_sql

ROWS = [("plain", 1.0), ('a "quoted" one', 2.0), ("two\nlines", 3.0), (" edges ", 4.0), ("", float("nan")), ("plain", 1.0), ("a\r\nb", None)]


def counts(result):
    return {r["check"]: tuple(r)[1:] for r in result.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_survives_its_file(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(star_jobs.export_round_trip(spark, root), root, star_jobs.EXPORT_ROUND_TRIP_SQL)


def test_damage_is_found(spark, tmp_path):
    table = spark.createDataFrame(ROWS, "text string, rating double")
    write_csv(table, str(tmp_path / "csv"))
    whole = counts(surviving_rows(table, read_csv(spark, str(tmp_path / "csv"), table.schema)))
    assert whole == {"all": (7, 7, 7), "quote": (1, 1, 1), "newline": (2, 2, 2), "edge_space": (1, 1, 1)}
    # The same file read by a reader that trims spaces and takes every line for a record.
    careless = {**READ_OPTIONS, "mode": "PERMISSIVE", "multiLine": "false", "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    damaged = counts(surviving_rows(table, spark.read.options(**careless).schema(table.schema).csv(str(tmp_path / "csv"))))
    assert damaged["newline"][2] < 2 and damaged["edge_space"] == (1, 0, 0) and damaged["all"][2] < 7
    # A row matches one other at most.
    assert counts(surviving_rows(table, table.distinct()))["all"] == (7, 6, 6)
