"""Compare two tables as multisets of rows, such as a table and its copy in a file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of all columns in order. '' counts as NULL and NaN too; other values are told apart exactly."""
    def written(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        if kind in ("double", "float"):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # -0.0 equals 0.0
        text = value.cast("string")
        return F.when(text != "", F.concat(F.length(text).cast("string"), F.lit(":"), text))

    return F.unhex(F.sha2(F.concat(*(F.coalesce(written(*column), F.lit("-")) for column in df.dtypes)), 256))


def _any_text(df: DataFrame, test) -> Column:
    texts = [F.coalesce(test(F.col(f"`{name}`")), F.lit(False)) for name, kind in df.dtypes if kind == "string"]
    return reduce(Column.__or__, texts, F.lit(False))


# What can go wrong with text in a file: the rows that each check takes.
TEXT_CHECKS = {
    "all": lambda df: F.lit(True),
    "quote": lambda df: _any_text(df, lambda c: c.contains('"')),
    "newline": lambda df: _any_text(df, lambda c: c.rlike(r"[\n\r]")),
    "edge_space": lambda df: _any_text(df, lambda c: c.startswith(" ") | c.endswith(" ")),
}


def surviving_rows(exported: DataFrame, read_back: DataFrame) -> DataFrame:
    """(check, exported, read_back, survived) for each of TEXT_CHECKS.

    ``survived`` counts exported rows with a row of their own among those read back. Only
    fingerprints and flags are shuffled. All three counts agree if nothing was damaged.
    """
    checks = list(TEXT_CHECKS)

    def side(df: DataFrame, out: str) -> DataFrame:
        return df.select(row_fingerprint(df).alias("row"), F.lit(out).alias("side"), *(TEXT_CHECKS[c](df).alias(c) for c in checks))

    count = lambda name: F.count_if(F.col("side") == name)
    rows = (side(exported, "exported").unionByName(side(read_back, "read_back")).groupBy("row")
            .agg(count("exported").alias("_exported"), count("read_back").alias("_read_back"),
                 *(F.max(F.col(c) & (F.col("side") == name)).alias(f"{name}_{c}") for c in checks for name in ("exported", "read_back"))))
    total = lambda flag, n: F.coalesce(F.sum(F.when(F.col(flag), n)), F.lit(0)).cast("long")
    sums = rows.agg(*(F.struct(F.lit(c).alias("check"), total(f"exported_{c}", F.col("_exported")).alias("exported"),
                               total(f"read_back_{c}", F.col("_read_back")).alias("read_back"),
                               total(f"exported_{c}", F.least("_exported", "_read_back")).alias("survived")).alias(c) for c in checks))
    return sums.select(F.inline(F.array(*checks)))
