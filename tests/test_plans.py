"""Physical plans stay inside the JVM: no Python evaluation nodes."""

import pytest

from branchpulse.operators.cleaning import clean_reviews
from branchpulse.operators.dedup import dedup_reviews
from branchpulse.operators.quality import quality_report
from branchpulse.operators.shifts import rating_shifts
from branchpulse.operators.spellings import standardise_names

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_operators_stay_in_the_jvm_and_in_parallel(spark, sf0001):
    """The operators' own plans, before any result is written and read back."""
    reviews, landing, stop = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("raw_reviews", "landing_reviews", "stop_words"))
    unique = dedup_reviews(reviews)
    plans = {"dedup": unique, "clean": clean_reviews(unique, stop), "names": standardise_names(landing), "shifts": rating_shifts(reviews)}
    for name, df in plans.items():
        plan = executed_plan(df)
        assert "FileScan parquet" in plan and ("HashAggregate" in plan or "SortAggregate" in plan), name
        assert "SinglePartition" not in plan and not any(node in plan for node in PYTHON_NODES), name
        if name != "shifts":
            assert "Window" not in plan, name


def test_star_checks_stay_in_the_jvm(spark):
    dims = spark.range(4).selectExpr("'bank' AS dimension", "string(id) AS label", "int(id) AS key_id")
    fact = spark.range(9).selectExpr(*(f"int(id) AS {key}" for key in ("bank_id", "branch_id", "location_id", "sentiment_id")))
    plan = executed_plan(quality_report(fact, dims))
    assert "Join" in plan and not any(node in plan for node in PYTHON_NODES)
