r"""Headed CSV files for landing batches, table snapshots and the dashboard export.

Review text holds commas, quotes, newlines and edge spaces. Writing doubles the
quotes and keeps edge spaces; reading uses multi-line records, so every text
survives a round trip. NULL is written as an empty field and '' as a quoted empty
string; reading gives NULL for both. Times may lack their fraction of a second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "false",
    "nullValue": "",
    "emptyValue": "",
}


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV part files into a new folder."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read headed CSV with an explicit schema; a header that does not name the
    schema's columns fails the read instead of binding columns by position."""
    paths = [path] if isinstance(path, str) else path
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(paths)
