"""Run a batch handler over a landing folder as a restartable stream.

The folder is read with ``readStream`` and a fixed schema; Spark's checkpoint
records which files each micro-batch consumed, so a restart resumes after the
last completed batch. Each handler publishes its outputs and the batch id in a
single store snapshot; a batch replayed after a failure finds its id already
committed and changes nothing. A micro-batch may hold several landing days: the
handlers treat each landing day as its own logical batch, in date order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from branchpulse.schemas import LANDING_BATCH_SCHEMA
from branchpulse.sources.store import TableStore

Handler = Callable[[DataFrame, int], None]


def already_done(store: TableStore, batch_id: int, key: str = "last_batch") -> bool:
    return store.meta().get(key, -1) >= batch_id


def run_stream(spark: SparkSession, source: str, checkpoint: str, handler: Handler,
               max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source`` (trigger availableNow) and stop."""
    reader = spark.readStream.schema(LANDING_BATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(source).writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
