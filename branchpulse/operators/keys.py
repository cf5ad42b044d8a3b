"""Dense keys and serial ids computed without a single-task window.

A window without PARTITION BY sends every row to one task. Instead the rows are
range-partitioned on the sort key, sorted inside each partition and tagged with
their position; a tiny table of partition sizes then turns positions into global
row numbers. The tagged rows are checkpointed once so the sampled range
boundaries cannot change between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchpulse.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_in_order(df: DataFrame, order: list[Column], out_col: str, start: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order`` across the whole frame.

    Rows that tie on ``order`` get distinct consecutive numbers in an unspecified
    order. Work is spread over ``partitions`` range partitions; by default the
    session's shuffle partition count, which adaptive execution may merge into
    fewer adjacent ranges (merging keeps the order, so the numbering holds).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (ranged
                .sortWithinPartitions(*order)
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    tagged = (tagged
              .withColumn("_part", F.shiftright("_pos", _POSITION_BITS))
              .withColumn("_idx", F.col("_pos").bitwiseAND((1 << _POSITION_BITS) - 1)))
    # One row per partition: its size and the number of rows before it.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return (numbered
            .withColumn(out_col, (F.col("_start") + F.col("_idx") + F.lit(start)).cast("long"))
            .drop("_pos", "_part", "_idx", "_start"))


def dense_keys(labels: DataFrame, label_col: str, key_col: str,
               group_col: str | None = None, collation: str | None = None) -> DataFrame:
    """Key each distinct label by its dense rank: binary order, NULL last, from 1.

    With a ``collation`` labels are ordered by it; those that it holds equal follow in
    binary order, each with a key of its own.

    ``labels`` must already be distinct (per ``group_col`` when given). With a
    ``group_col`` the numbering restarts at 1 inside every group, so several
    dimensions can be keyed in one pass.
    """
    order = [F.col(group_col).asc_nulls_last()] if group_col else []
    order += [F.collate(F.col(label_col), collation).asc_nulls_last()] if collation else []
    order += [F.col(label_col).asc_nulls_last()]
    numbered = number_in_order(labels, order, "_global")
    if not group_col:
        return numbered.withColumnRenamed("_global", key_col)
    # Groups are contiguous in the global order: subtract each group's first number.
    firsts = numbered.groupBy(group_col).agg(F.min("_global").alias("_first"))
    return (numbered.join(firsts, group_col)
            .withColumn(key_col, F.col("_global") - F.col("_first") + F.lit(1))
            .drop("_global", "_first"))


def rank_in_group(df: DataFrame, group_col: str, value_col: str, out_col: str) -> DataFrame:
    """Rank rows by ``value_col``, highest first, from 1 in every group; ties share the lowest rank.

    Neither column may be NULL. One group may hold any number of rows: they are
    numbered in order across tasks, and a value's rank is its first number counted
    from the first number of the group.
    """
    numbered = number_in_order(df, [F.col(group_col), F.col(value_col).desc()], "_global")
    values = numbered.groupBy(group_col, value_col).agg(F.min("_global").alias("_first"))
    groups = numbered.groupBy(group_col).agg(F.min("_global").alias("_start"))
    return (numbered.join(values, [group_col, value_col]).join(groups, group_col)
            .withColumn(out_col, F.col("_first") - F.col("_start") + F.lit(1))
            .drop("_global", "_first", "_start"))


def assign_serial_ids(df: DataFrame, start_after: int, order: list[str]) -> DataFrame:
    """Give every row an id start_after+1 .. start_after+n following ``order``.

    All columns take part in the sort after ``order`` so that the ids do not depend
    on the input partitioning; fully identical rows are interchangeable.
    """
    cols = order + [c for c in df.columns if c not in order]
    sort_cols = [F.col(c).asc_nulls_first() for c in cols]
    numbered = number_in_order(df, sort_cols, "id", start=start_after + 1)
    return numbered.select("id", *df.columns)


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of a column as a Python int (one scalar aggregate)."""
    row = df.agg(F.max(column).alias("m")).first()
    return default if row is None or row["m"] is None else int(row["m"])
