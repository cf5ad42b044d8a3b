"""Versioned table folders: write complete new data, then switch to it at once.

Parquet folders cannot be updated in place, and overwriting a table while it is
being read loses data. Each write therefore goes to a fresh folder. Nothing is
visible until a commit creates the next snapshot marker, a small JSON file that
lists, for every table of the store, the folders that make it up. One marker
switches several tables together, so a failed job publishes nothing. A marker is
written under another name and then renamed, which fails if the marker exists, so
readers never see half of one and two writers can't both make it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from branchpulse.sources.csv_io import read_csv, write_csv

_COMMITS = "_commits"


class TableStore:
    """A folder of named tables whose versions are published by snapshot markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _markers(self) -> list:
        d = self._Path(f"{self.root}/{_COMMITS}")
        if not self._fs.exists(d):
            return []
        return sorted((s.getPath() for s in self._fs.listStatus(d)), key=lambda p: p.getName())

    def snapshot(self) -> tuple[int, dict[str, list[str]]]:
        """(number, {table: folders}) of the latest commit; (0, {}) when empty."""
        number, state = self._state()
        return number, state["tables"]

    def meta(self) -> dict:
        """Small values committed with the latest snapshot (progress markers)."""
        return self._state()[1]["meta"]

    def _state(self) -> tuple[int, dict]:
        markers = self._markers()
        if not markers:
            return 0, {"tables": {}, "meta": {}}
        latest = markers[-1]
        stream = self._fs.open(latest)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return int(latest.getName()), json.loads(text)

    def exists(self, name: str) -> bool:
        return name in self.snapshot()[1]

    def folders(self, name: str) -> list[str]:
        return list(self.snapshot()[1].get(name, []))

    def read(self, name: str, csv_schema=None) -> DataFrame:
        """Current version of a table; pass ``csv_schema`` for tables kept as CSV."""
        folders = self.folders(name)
        if not folders:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        if csv_schema is not None:
            return read_csv(self.spark, folders, csv_schema)
        return self.spark.read.parquet(*folders)

    def stage(self, name: str, df: DataFrame, fmt: str = "parquet") -> str:
        """Write ``df`` to a new folder that no snapshot lists yet (Parquet or headed CSV)."""
        folder = f"{self.root}/{name}/part-{uuid.uuid4().hex}"
        if fmt == "csv":
            write_csv(df, folder)
        else:
            df.write.mode("errorifexists").parquet(folder)
        return folder

    def commit(self, replace: dict[str, str] | None = None, append: dict[str, str] | None = None,
               meta: dict | None = None) -> int:
        """Publish staged folders in one new snapshot: ``replace`` swaps a table's
        folders, ``append`` adds a folder to it, ``meta`` updates the progress
        values. Returns the snapshot number."""
        number, state = self._state()
        tables = state["tables"]
        for name, folder in (replace or {}).items():
            tables[name] = [folder]
        for name, folder in (append or {}).items():
            tables[name] = tables.get(name, []) + [folder]
        merged_meta = {**state["meta"], **(meta or {})}
        self._create_marker(number + 1, json.dumps({"tables": tables, "meta": merged_meta}))
        return number + 1

    def _create_marker(self, number: int, text: str) -> None:
        draft = self._Path(f"{self.root}/_drafts/{uuid.uuid4().hex}")
        folder = self._Path(f"{self.root}/{_COMMITS}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        self._fs.mkdirs(folder)
        context = self.spark.sparkContext
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), context._jsc.hadoopConfiguration())
        no_overwriting = context._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        files.rename(draft, self._Path(folder, f"{number:012d}"), no_overwriting)

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> str:
        """Replace one table; returns its new folder."""
        folder = self.stage(name, df, fmt)
        self.commit(replace={name: folder})
        return folder

    def write_all(self, replace: dict[str, DataFrame], append: dict[str, DataFrame] | None = None,
                  meta: dict | None = None) -> int:
        """Stage every table first (in the given order), then publish them together."""
        staged_replace = {name: self.stage(name, df) for name, df in replace.items()}
        staged_append = {name: self.stage(name, df) for name, df in (append or {}).items()}
        return self.commit(staged_replace, staged_append, meta)
