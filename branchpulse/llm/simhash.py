"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of
one of their halves. So each half is looked up as it is and with one bit changed, and
what is found is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.components import connected_components
from branchpulse.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints that share a half are compared in blocks of this many.
BLOCK = 2_000
# A task compares about this many looked-up fingerprints, and a small corpus is spread over this many tasks.
TASK_ROWS, MIN_TASKS = 100_000, 1_024
_CHUNK = 1 << 16


def fingerprint(text: bytes) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    total, counts = len(words) - SHINGLE_WORDS + 1, np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start:start + _CHUNK + SHINGLE_WORDS - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(SHINGLE_WORDS))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its ``fingerprint`` (long); a text without words, or NULL, has 0."""
    others = [c for c in docs.columns if c not in (text_col, "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"")
                               for text in batch.column(0).cast(pa.binary())], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prints), *batch.columns[1:]], names=["fingerprint", *others])

    kept = docs.select(text_col, *others)
    schema = ", ".join(["fingerprint long", *(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])])
    return kept.mapInArrow(run, schema)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (at most 3) of each other.

    Fingerprints found under the same half are joined by a spanning forest of their near
    pairs, so a large group of near copies gives as many links as members, not all pairs.
    """
    if max_bits > 3:
        raise ValueError("halves are looked up with one changed bit, which finds up to three bits")
    halves = F.explode(F.array(F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("value")),
                               F.struct(F.lit(1).alias("half"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("value"))))
    held = prints.select("fingerprint", halves.alias("h")).select("h.half", "h.value", "fingerprint")
    # Of two values that differ in one bit, the one with a 0 there looks up the other.
    free = F.filter(F.array(*(F.lit(1 << i) for i in range(32))), lambda bit: F.col("value").bitwiseAND(bit) == 0)
    visits = (held.select("half", F.explode(F.transform(free, lambda bit: F.col("value").bitwiseOR(bit))).alias("value"), "fingerprint")
              .join(held.select("half", "value").distinct(), ["half", "value"], "left_semi"))
    members = held.unionByName(visits)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sizes = members.groupBy("half", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("blocks", blocks).checkpoint()
    tasks = max(MIN_TASKS, (sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // TASK_ROWS)
    # Each pair of blocks of a group is compared in one place.
    placed = (members.join(sizes, ["half", "value"])
              .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("fingerprint", F.xxhash64("half", "value", F.least("own", "other"), F.greatest("own", "other")).alias("place")))

    def link(table: pa.Table) -> pa.Table:
        place, values = table["place"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(place, kind="stable")
        values, cuts = values[order], np.flatnonzero(np.diff(place[order])) + 1
        links = [pair for group in np.split(values, cuts) if len(group) > 1 for pair in spanning_forest(group, max_bits)]
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    # Many small groups share a task; a group's place stays whole.
    return (placed.withColumn("task", F.pmod("place", F.lit(tasks))).groupBy("task").applyInArrow(link, "a long, b long").distinct())


def spanning_forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Near pairs that connect every value with all it can reach over near pairs."""
    links, unseen = [], np.unique(values)
    while len(unseen):
        frontier, unseen = [unseen[0]], unseen[1:]
        while frontier and len(unseen):
            value = frontier.pop()
            near = np.bitwise_count(unseen ^ value) <= max_bits
            links += [(value, other) for other in unseen[near]]
            frontier += list(unseen[near])
            unseen = unseen[~near]
    return links


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id that a document reaches over near fingerprints.

    ``root`` is the group's smallest fingerprint. Columns of these names are replaced and the text is dropped. NULL ids count as the largest: a group has a NULL component only
    if all its ids are NULL. Documents that share an id are judged one by one.
    """
    others = [c for c in docs.columns if c not in ("fingerprint", "component_id", "root")]
    marked = add_fingerprints(docs.select(*others), text_col).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")).checkpoint()
    roots = connected_components(near_fingerprints(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(components, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, root, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
