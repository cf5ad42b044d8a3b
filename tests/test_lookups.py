"""Raw place lookups; the records are made up for the tests, some of them broken on purpose."""

import datetime as dt
import json

from branchpulse.operators.lookups import parse_lookup_records
from branchpulse.plans.collection import land_lookup_records
from branchpulse.schemas import LANDING_SCHEMA
from branchpulse.sources.store import TableStore

TEXT = ' said "hi",\nthen 👍 left\\ '
GOOD = {"place_id": "p1", "result": {"name": "Bank", "formatted_address": "1 Main St", "reviews": [
    {"author_ref": "a", "rating": 4, "text": TEXT, "time": 86_400}, {"author_ref": "b", "text": "late"}, {"time": 1}]}}
LINES = [json.dumps(GOOD, ensure_ascii=False), json.dumps(GOOD)[:-1], "", "nonsense", '{"place_id": "p2", "result": {"name": "x", "reviews": "none"}}',
         '{"place_id": "p3", "result": {}}', '{"place_id": "p4", "result": {"reviews": []}}', '{"place_id": "p5", "result": {"reviews": [{"time": 2}]}}']


def test_broken_lines_are_set_aside_whole(spark):
    rows = parse_lookup_records(spark.createDataFrame([(line,) for line in LINES], "value string")).collect()
    broken = [r for r in rows if r["problem"] == "malformed"]
    assert sorted(r["record"] for r in broken) == sorted(LINES[1:5])
    assert all(value is None for r in broken for value in tuple(r)[:7])
    day = lambda seconds: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
    assert sorted(tuple(r) for r in rows if r["problem"] is None) == sorted([
        ("p1", "Bank", "Bank Branch", "1 Main St", TEXT, 4.0, day(86_400), None, None), ("p1", "Bank", "Bank Branch", "1 Main St", "", 0.0, day(1), None, None),
        ("p5", "", " Branch", "", "", 0.0, day(2), None, None)])
    assert [r["review_text"] for r in rows if r["problem"] == "no_time"] == ["late"]


def test_landed_and_quarantined_rows_are_stored(spark, tmp_path):
    (tmp_path / "lookups.json").write_text("\n".join(LINES), encoding="utf-8")
    rows = land_lookup_records(spark, str(tmp_path / "lookups.json"), str(tmp_path / "store"))
    store = TableStore(spark, str(tmp_path / "store"))
    landed = store.read("landing", csv_schema=LANDING_SCHEMA).collect()
    assert TEXT in {r["review_text"] for r in landed} and len(landed) == 3
    assert store.read("quarantine").count() == 5 and rows.count() == 8
