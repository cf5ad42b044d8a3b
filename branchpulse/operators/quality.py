"""Star-schema checks: not-null, unique and foreign-key counts, and the report
that gates publishing the export.

All dimensions sit in one long (dimension, label, key_id) table, so the not-null
and unique checks of the four dimensions are one aggregate each, and the four
foreign-key checks share one pass over the fact (each key column joined to its
dimension's keys). Only the 16 failure counts reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchpulse.schemas import DIMENSIONS

_NAMES = {name: (label, key) for name, _, label, key in DIMENSIONS}


def _named(per_dim: DataFrame, column_of) -> DataFrame:
    """Turn (dimension, failures) rows into (table_name, column_name, failures)
    for every dimension, 0 where a dimension has no row."""
    names = F.create_map(*[x for name in _NAMES for x in (F.lit(name), F.lit(column_of(name)))])
    all_dims = per_dim.sparkSession.createDataFrame([(n,) for n in _NAMES], "dimension string")
    out = all_dims.join(per_dim, "dimension", "left")
    return out.select(F.concat(F.lit("dim_"), F.col("dimension")).alias("table_name"),
                      F.element_at(names, F.col("dimension")).alias("column_name"),
                      F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


def check_not_null(long_dims: DataFrame) -> DataFrame:
    """(table_name, column_name, failures): NULLs in each dimension's key and label."""
    counts = long_dims.groupBy("dimension").agg(F.count_if(F.col("label").isNull()).alias("_label"),
                                                F.count_if(F.col("key_id").isNull()).alias("_key"))
    keys = _named(counts.select("dimension", F.col("_key").alias("failures")), lambda n: _NAMES[n][1])
    labels = _named(counts.select("dimension", F.col("_label").alias("failures")), lambda n: _NAMES[n][0])
    return keys.unionByName(labels)


def check_unique(long_dims: DataFrame) -> DataFrame:
    """(table_name, column_name, failures): distinct non-NULL keys used more than once."""
    repeated = (long_dims.filter(F.col("key_id").isNotNull()).groupBy("dimension", "key_id").count()
                .filter("count > 1").groupBy("dimension").agg(F.count(F.lit(1)).alias("failures")))
    return _named(repeated, lambda n: _NAMES[n][1])


def check_foreign_keys(fact: DataFrame, long_dims: DataFrame, fact_name: str = "fact_reviews") -> DataFrame:
    """(table_name, column_name, failures): fact rows whose non-NULL key has no
    dimension row, for the four key columns in one pass over the fact."""
    checked = fact.select(*[key for _, (_, key) in _NAMES.items()])
    for name, (_, key) in _NAMES.items():
        keys = (long_dims.filter(F.col("dimension") == name).select(F.col("key_id").alias(key))
                .filter(F.col(key).isNotNull()).distinct().withColumn(f"_has_{key}", F.lit(True)))
        checked = checked.join(keys, key, "left")
    counts = checked.agg(*[F.count_if(F.col(key).isNotNull() & F.col(f"_has_{key}").isNull()).alias(key)
                           for _, (_, key) in _NAMES.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(fact_name).alias("table_name"), F.lit(key).alias("column_name"),
                 F.col(key).cast("long").alias("failures"))
        for _, (_, key) in _NAMES.items()])))


def quality_report(fact: DataFrame, long_dims: DataFrame) -> DataFrame:
    """All sixteen checks: (table_name, column_name, check, failures, passed)."""
    tagged = [
        check_not_null(long_dims).withColumn("check", F.lit("not_null")),
        check_unique(long_dims).withColumn("check", F.lit("unique")),
        check_foreign_keys(fact, long_dims).withColumn("check", F.lit("relationship")),
    ]
    report = reduce(DataFrame.unionByName, tagged)
    return report.select("table_name", "column_name", "check", "failures",
                         (F.col("failures") == 0).alias("passed"))


class QualityGateError(RuntimeError):
    """Raised when a star-schema check fails; the export must not be published."""


def enforce(report_rows: list) -> None:
    failed = [f"{r['check']} {r['table_name']}.{r['column_name']}={r['failures']}"
              for r in report_rows if not r["passed"]]
    if failed:
        raise QualityGateError("star-schema checks failed: " + ", ".join(failed))
