"""Landing folders: headed CSV batches of flat review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchpulse.schemas import LANDING_SCHEMA
from branchpulse.sources.csv_io import read_csv


def read_landing_folder(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read landed CSV files with the fixed seven-column schema.

    A missing folder raises; header-only and empty files give no rows; a file
    whose header does not name the seven columns in order is rejected (the
    reader checks every header against the schema).
    """
    return read_csv(spark, path, LANDING_SCHEMA)


def write_landing_batches(landing: DataFrame, folder: str) -> None:
    """Land rows as Parquet batch files into ``folder`` (a new folder or one a
    stream reads), in order of landing time; a large day takes several files."""
    (landing.repartitionByRange("landed_at").sortWithinPartitions("landed_at")
     .write.mode("append").parquet(folder))
