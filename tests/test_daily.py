from pyspark.sql import functions as F

from branchpulse.plans import daily
from branchpulse.sources.tables import read_table, table_path


def _run(spark, root, store, landing=None, day=None):
    return daily.run_daily(spark, store, read_table(spark, root, "landing_reviews") if landing is None else landing,
                           table_path(root, "raw_reviews"), read_table(spark, root, "stop_words"),
                           read_table(spark, root, "lexicon"), read_table(spark, root, "language_samples"), day)


def test_each_landing_day_is_loaded_once(spark, sf0001, tmp_path):
    landing = read_table(spark, sf0001, "landing_reviews")
    on = F.to_date("landed_at")
    first, second = sorted(r[0] for r in landing.select(on).distinct().collect())[:2]
    store = str(tmp_path / "daily")
    stored = read_table(spark, sf0001, "raw_reviews").count()
    counts = {d: landing.where(on == F.lit(d)).count() for d in (first, second)}
    result = _run(spark, sf0001, store, landing.where(on == F.lit(first)))
    assert result.store.read("raw_reviews").count() == stored + counts[first]
    _run(spark, sf0001, store, landing.where(on <= F.lit(second)))
    assert result.store.read("raw_reviews").count() == stored + sum(counts.values())
    _run(spark, sf0001, store, landing, day=first)
    assert result.store.read("raw_reviews").count() == stored + sum(counts.values())


def test_daily_run_is_idempotent_and_gated(spark, sf0001, tmp_path):
    store = str(tmp_path / "daily")
    first = _run(spark, sf0001, store)
    rows1 = sorted(map(repr, first.export.collect()))
    n_raw = first.store.read("raw_reviews").count()
    second = _run(spark, sf0001, store)
    assert second.store.read("raw_reviews").count() == n_raw
    assert sorted(map(repr, second.export.collect())) == rows1
    assert len(first.report) == 16
    assert first.published == all(r["passed"] for r in first.report)
    assert second.store.exists("export") == first.published
    enriched = first.store.read("enriched")
    assert enriched.filter(F.col("language").isNull() | F.col("sentiment").isNull()).count() == 0
    assert enriched.select("topic").distinct().count() <= 3
    landed = spark.read.parquet(f"{sf0001}/landing_reviews.parquet").count()
    stored = spark.read.parquet(f"{sf0001}/raw_reviews.parquet").count()
    assert n_raw == landed + stored
