"""Token ids of documents in raw binary shards, with constant-time access by document key.

File format: a shard holds the ids of its documents, in key order, as little-endian
unsigned integers (16 bits for vocabularies up to 65,536 ids, else 32), each document
followed by the end id. After the last one come, in 64-bit integers, the documents' keys,
a flag for keys that are not NULL, their numbers of ids, the number of documents, and
once more the end id. Shards follow each other in key order.

The index is a table of small perfect hash functions. A document's key is its id and
its copy number, as ids may repeat; copies of an id are numbered from 0 in stored order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchpulse.llm import perfect_hash
from branchpulse.llm.word_ids import byte_slices, encode_texts, load_tokenizer, read_tokenizer, worker_encoder
from branchpulse.session import scratch_path
from branchpulse.sources.tables import read_table

END_ID = 2
SHARD_TEXT_BYTES = 16 << 20
BUCKET_KEYS = 50_000
_STORED = ["fingerprint", "shard", "start", "shard_start", "n_tokens", "ids_crc32"]
_PLACE = "doc_id long, copy long, shard int, shard_offset long, start long, n_tokens long, ids_crc32 long"
_ENTRY = "doc_id long, copy long, shard int, start long, n_tokens long, ids_crc32 long"


def id_width(definition: str) -> int:
    return 2 if load_tokenizer(definition).get_vocab_size() <= 1 << 16 else 4


def write_shards(docs: DataFrame, path: str, definition: str, end_id: int = END_ID,
                 shard_text_bytes: int = SHARD_TEXT_BYTES) -> None:
    """Encode ``docs`` (doc_id, text) and write them to a new folder in key order, NULL keys first.

    Spark's text writer puts ``lineSep`` after each record. Here that is the end id, so
    its bytes must be ASCII. A NULL text counts as empty: its document has the end id only.
    """
    width = id_width(definition)
    end = end_id.to_bytes(width, "little")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The text's hash splits the copies of one id among shards.
    order = ["doc_id", F.xxhash64("text")]
    ranged = (docs.select("doc_id", "text").repartitionByRange(1 + size // shard_text_bytes, *order)
              .sortWithinPartitions(*order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        known = [np.zeros(0, np.int64)]
        for batch in batches:
            texts = batch.column(1).fill_null("")
            keys.append(batch.column(0).fill_null(0).to_numpy())
            known.append(batch.column(0).is_valid().to_numpy(zero_copy_only=False).astype(np.int64))
            for start, stop in byte_slices(texts):
                ids, n = encode_texts(texts.slice(start, stop - start), encoder)
                counts.append(n + 1)
                yield _records(ids.astype(f"<u{width}").tobytes(), n * width)
        footer = np.concatenate([*keys, *known, *counts, [sum(map(len, keys))]]).astype("<i8").tobytes()
        yield _records(footer, np.array([len(footer)]))

    ranged.mapInArrow(run, "value string").write.option("lineSep", end.decode("ascii")).text(path)


def _records(data: bytes, lengths: np.ndarray) -> pa.RecordBatch:
    """Raw records, passed as strings because that is the type that the text writer takes."""
    limits = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.StringArray.from_buffers(len(lengths), pa.py_buffer(limits.tobytes()), pa.py_buffer(data))], names=["value"])


def read_shard(content: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a shard, and its documents' keys, key flags and numbers of ids."""
    body = memoryview(content)[:-width]
    n = int.from_bytes(body[-8:], "little")
    footer = np.frombuffer(body[-8 - 24 * n:-8], "<i8")
    keys, known, counts = footer[:n], footer[n:2 * n], footer[2 * n:]
    return np.frombuffer(body[:width * int(counts.sum())], f"<u{width}"), keys, known, counts


def read_entries(spark: SparkSession, path: str, width: int) -> DataFrame:
    """One row for each stored document: its place in its shard, length, and the checksum of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, keys, known, counts = read_shard(content.as_buffer().to_pybytes(), width)
                wide = memoryview(ids.astype("<u4")).cast("B")
                ends = np.cumsum(counts)
                first = np.concatenate([[True], (np.diff(keys) != 0) | (np.diff(known) != 0)])[:len(keys)]
                row = np.arange(len(keys))
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "doc_id": pa.array(keys, mask=known == 0).to_pandas(types_mapper=pd.ArrowDtype),
                    "copy": row - np.maximum.accumulate(np.where(first, row, 0)),
                    "shard": np.full(len(keys), shard, np.int32), "start": ends - counts, "n_tokens": counts,
                    "ids_crc32": np.array([zlib.crc32(wide[4 * (e - n):4 * e]) for e, n in zip(ends, counts)], np.int64)}),
                    preserve_index=False)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return (files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")
            .mapInArrow(run, _ENTRY))


def write_index(spark: SparkSession, path: str, index_path: str, width: int, bucket_keys: int = BUCKET_KEYS) -> None:
    """Index all documents of the shards at ``path`` in a new table at ``index_path``.

    Keys are spread over buckets by hash, each with a perfect hash function of its own.
    """
    entries_path = f"{index_path}-entries"
    read_entries(spark, path, width).write.parquet(entries_path)
    entries = spark.read.parquet(entries_path)
    # Copies of an id may go on in the next shard, and ids count from the first shard on.
    runs = entries.groupBy("doc_id", "shard").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("doc_id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (runs.withColumn("copies_before", F.sum("n").over(before)).where("copies_before > 0")
               .select(F.col("doc_id").alias("id"), F.col("shard").alias("at"), "copies_before"))
    sizes = entries.groupBy(F.col("shard").alias("of")).agg(F.sum("n_tokens").alias("n"))
    shards = sizes.select("of", F.coalesce(F.sum("n").over(
        Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shard_start"))
    placed = (entries.join(earlier, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("shard") == F.col("at")), "left")
              .join(shards, F.col("shard") == F.col("of"))
              .withColumn("copy", F.col("copy") + F.coalesce("copies_before", F.lit(0)))
              .select("doc_id", "copy", "shard", "start", "shard_start", "n_tokens", "ids_crc32"))
    buckets = 1 + entries.count() // bucket_keys

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        sizes, bits = perfect_hash.build(keys)
        rows = rows.iloc[np.argsort(perfect_hash.number(keys, sizes, bits))]
        columns = {c: [rows[c].to_numpy()] for c in ("shard", "start", "shard_start", "n_tokens", "ids_crc32")}
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1].to_numpy(), "sizes": [sizes], "bits": [bits],
                             "fingerprint": [perfect_hash.fingerprint(rows["key"].to_numpy())], **columns})

    (with_key(placed, buckets).groupBy("bucket")
     .applyInPandas(build, "bucket int, sizes array<long>, bits binary, fingerprint array<long>, shard array<int>, "
                           "start array<long>, shard_start array<long>, n_tokens array<long>, ids_crc32 array<long>")
     .withColumn("buckets", F.lit(buckets)).write.parquet(index_path))


def with_key(df: DataFrame, buckets: int) -> DataFrame:
    """Add the 64-bit key of a document's id and copy number, and its bucket."""
    key = F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), F.col("copy").cast("long"))
    return df.withColumn("key", key).withColumn("bucket", F.pmod(F.hash("key"), F.lit(buckets)).cast("int"))


def locate(spark: SparkSession, index_path: str, keys: DataFrame, bucket: int | None = None) -> DataFrame:
    """Look up documents (doc_id, copy): shard, place in the shard and in all ids, length, checksum.

    Keys that aren't stored are left out, but for one in two billion that looks like a stored one.
    Where all keys are in one ``bucket``, only that one is read from the index.
    """
    index = spark.read.parquet(index_path)
    if bucket is not None:
        index = index.where(F.col("bucket") == bucket)
    buckets = index.select("buckets").first()
    if buckets is None:
        return spark.createDataFrame([], _PLACE)

    def look_up(wanted: pa.Table, stored: pa.Table) -> pa.Table:
        if not stored.num_rows:
            wanted = wanted.slice(0, 0)
        entry = {c: stored[c].combine_chunks().flatten().to_numpy() for c in _STORED} if stored.num_rows else dict.fromkeys(
            _STORED, np.zeros(0, np.int64))
        asked = wanted["key"].to_numpy()
        sizes, bits = (stored["sizes"][0].as_py(), stored["bits"][0].as_py()) if stored.num_rows else ([], b"")
        slot = perfect_hash.number(asked, sizes, bits)
        known = slot >= 0
        known[known] = entry["fingerprint"][slot[known]] == perfect_hash.fingerprint(asked[known])
        slot, found = slot[known], wanted.filter(pa.array(known))
        return pa.table({"doc_id": found["doc_id"], "copy": found["copy"], "shard": entry["shard"][slot].astype(np.int32),
                         "shard_offset": entry["start"][slot], "start": entry["shard_start"][slot] + entry["start"][slot],
                         "n_tokens": entry["n_tokens"][slot], "ids_crc32": entry["ids_crc32"][slot]})

    wanted = with_key(keys.select("doc_id", F.col("copy").cast("long")), buckets[0])
    return (wanted.groupBy("bucket").cogroup(index.groupBy("bucket"))
            .applyInArrow(look_up, _PLACE))


def read_ids(spark: SparkSession, path: str, places: DataFrame, width: int, shard_files: str = "part-*") -> DataFrame:
    """(doc_id, copy, ids) of located documents, end id included, from the shards whose file names match."""

    def cut(rows: pa.Table, shard: pa.Table) -> pa.Table:
        ids = read_shard(shard["content"][0].as_py(), width)[0]
        runs = [ids[a:a + n].astype(np.int64) for a, n in zip(rows["shard_offset"].to_numpy(), rows["n_tokens"].to_numpy())]
        return pa.table({"doc_id": rows["doc_id"], "copy": rows["copy"], "ids": pa.array(runs, pa.list_(pa.int64()))})

    files = (spark.read.format("binaryFile").option("pathGlobFilter", shard_files).load(path)
             .select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")
             .join(places.select("shard").distinct(), "shard", "left_semi"))
    return places.groupBy("shard").cogroup(files.groupBy("shard")).applyInArrow(cut, "doc_id long, copy long, ids array<long>")


def read_document(spark: SparkSession, path: str, index_path: str, doc_id: int | None, width: int, copy: int = 0) -> DataFrame:
    """(doc_id, copy, ids) of one document, or no row. Reads one bucket of the index and one shard, however many there are."""
    key = spark.createDataFrame([(doc_id, copy)], "doc_id long, copy long")
    buckets = spark.read.parquet(index_path).select("buckets").first()
    bucket = with_key(key, buckets[0]).first()["bucket"] if buckets else None
    place = locate(spark, index_path, key, bucket).collect()
    shard = f"part-{place[0]['shard']:05d}-*" if place else "part-none"
    return read_ids(spark, path, spark.createDataFrame(place, _PLACE), width, shard)


def store_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids, index them, and look every document up: its place, length and checksum."""
    definition = read_tokenizer(tokenizer)
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    path, index_path = scratch_path(spark, "token-shards"), scratch_path(spark, "token-index")
    write_shards(docs, path, definition)
    write_index(spark, path, index_path, id_width(definition))
    copies = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    keys = copies.select("doc_id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))
    return locate(spark, index_path, keys).select("doc_id", "start", "n_tokens", "ids_crc32")
