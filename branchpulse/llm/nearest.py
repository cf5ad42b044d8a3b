"""Approximate nearest neighbours with multiprobe p-stable hashing.

Each table hashes a vector by rounding random projections of it. A query visits its own
bucket and then neighbouring ones, those first where a near vector most likely fell, and
is compared exactly with all vectors found there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchpulse.sources.tables import read_table

TABLES, HASHES, WIDTH, PROBES = 8, 8, 2.0, 150
# The first hashes of a bucket name the group of buckets that one task compares.
GROUP_HASHES = 3
BLOCK_ROWS = 20_000
_MATCH = "query_rep long, rep_id long, ids array<long>, score double"


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector): rows that can be compared.

    Left out: NULL ids and vectors, all-zero and empty vectors, and those with a NULL or
    non-finite component. An id that repeats counts once, with its smallest vector.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(finite & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def projections(size: int, table: int, hashes: int, scale: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, size, table])
    return rng.normal(size=(size, hashes)) / (WIDTH * scale), rng.uniform(size=hashes)


def probe_sequence(offsets: np.ndarray, probes: int) -> list[list[tuple[int, int]]]:
    """Steps (hash, -1 or +1) to the buckets to visit, the likeliest first.

    ``offsets`` say how far above its bucket's lower edge each projection lies, from 0 to
    1. The squared distance to the edges crossed estimates how likely a bucket is.
    """
    steps = sorted([(x * x, i, -1) for i, x in enumerate(offsets)] + [((1 - x) ** 2, i, 1) for i, x in enumerate(offsets)])
    found: list[list[tuple[int, int]]] = [[]]
    heap = [(steps[0][0], (0,))]
    while heap and len(found) < probes:
        cost, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if len({steps[i][1] for i in chosen}) == len(chosen):
            found.append([steps[i][1:] for i in chosen])
        if last + 1 < len(steps):
            heapq.heappush(heap, (cost - steps[last][0] + steps[last + 1][0], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (cost + steps[last + 1][0], (*chosen, last + 1)))
    return found


def _keys(cells: np.ndarray, size: int, table: int) -> tuple[list[str], np.ndarray]:
    """Names of the bucket groups, and a number for each bucket within its group."""
    groups = [f"{size}:{table}:" + ",".join(map(str, row)) for row in cells[:, :GROUP_HASHES].tolist()]
    rest = np.zeros(len(cells), np.int64)
    for column in cells[:, GROUP_HASHES:].T:
        rest = rest * 4099 + column  # a clash only adds candidates
    return groups, rest


def hash_vectors(reps: DataFrame, scale: float, tables: int, hashes: int, probes: int, seed: int) -> DataFrame:
    """One row per vector, table and bucket group, with the numbers of its buckets there; ``probes`` = 1 gives its own bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, groups, cells = [], [], []
            vectors = [np.array(v) for v in batch["vector"].to_pylist()]
            for size in {len(v) for v in vectors}:
                own = [i for i, v in enumerate(vectors) if len(v) == size]
                for table in range(tables):
                    matrix, shift = projections(size, table, hashes, scale, seed)
                    places = np.array([vectors[i] for i in own]) @ matrix + shift
                    base = np.floor(places).astype(np.int64)
                    if probes == 1:
                        names, numbers = _keys(base, size, table)
                        rows += own
                        groups += names
                        cells += [[n] for n in numbers.tolist()]
                        continue
                    for i, low, offset in zip(own, base, places - base):
                        visited = np.repeat(low[None], probes, 0)
                        sequence = probe_sequence(offset, probes)
                        for row, steps in zip(visited, sequence):
                            for place, step in steps:
                                row[place] += step
                        by_group: dict[str, list[int]] = {}
                        for name, number in zip(*_keys(visited[:len(sequence)], size, table)):
                            by_group.setdefault(name, []).append(int(number))
                        rows += [i] * len(by_group)
                        groups += by_group
                        cells += by_group.values()
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.string()), pa.array(cells, pa.list_(pa.int64())),
                                              *(c.take(pa.array(rows, pa.int64())) for c in batch.columns)],
                                             names=["bucket_group", "cells", *batch.schema.names])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reps.schema)
    return reps.mapInArrow(run, f"bucket_group string, cells array<long>, {columns}")


def compare(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest stored vectors for each query and bucket group, among those in the query's cells.

    Groups with many vectors are split into blocks; queries go to each block of their group.
    """
    blocks = stored.groupBy("bucket_group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    stored = stored.join(blocks, "bucket_group").withColumn("block", F.pmod(F.hash("rep_id"), "blocks")).drop("blocks")
    queries = (queries.join(blocks, "bucket_group")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))

    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if asked.num_rows and held.num_rows:
            matrix = np.array(held["vector"].combine_chunks().flatten()).reshape(held.num_rows, -1)
            cell, reps, ids = np.array(held["cells"].combine_chunks().flatten()), held["rep_id"].to_numpy(), held["ids"]
            for rep, cells, vector in zip(asked["rep_id"].to_pylist(), asked["cells"].to_pylist(), asked["vector"].to_pylist()):
                rows = np.flatnonzero(np.isin(cell, cells))
                score = np.sqrt(((matrix[rows] - np.array(vector)) ** 2).sum(1))
                best = np.lexsort((reps[rows], score))[:k]
                out += [(rep, int(reps[rows[i]]), ids[int(rows[i])].as_py(), float(score[i])) for i in best]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.float64()))],
                        names=["query_rep", "rep_id", "ids", "score"])

    queries = queries.toDF(*queries.columns)  # both sides may come from one table
    return (queries.groupBy("bucket_group", "block").cogroup(stored.groupBy("bucket_group", "block"))
            .applyInArrow(nearest, _MATCH))


def nearest_neighbours(vectors: DataFrame, query_ids: DataFrame, k: int = 10, tables: int = TABLES, hashes: int = HASHES,
                       probes: int = PROBES, seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest other vectors by Euclidean distance.

    ``vectors`` come from ``usable_vectors``; ``query_ids`` (vec_id) names those to search
    for. Equal vectors are hashed and compared once. Ties go to the smaller id. Queries for
    which the hash tables hold fewer than ``k`` others are compared with all vectors.
    Vectors of different length never match.
    """
    vectors = vectors.checkpoint()
    copies = Window.partitionBy("vector").orderBy("vec_id")
    reps = (vectors.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
            .withColumn("rep_id", F.col("ids")[0]).checkpoint())
    asked = vectors.join(query_ids.select("vec_id").distinct(), "vec_id", "left_semi")
    searched = asked.join(reps.select("vector", "rep_id"), "vector").select(F.col("vec_id").alias("query_id"), F.col("rep_id").alias("query_rep")).checkpoint()
    queries = reps.join(searched.select(F.col("query_rep").alias("rep_id")).distinct(), "rep_id", "left_semi").select("rep_id", "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    scale = reps.agg(F.avg(norm)).first()[0] or 1.0
    found = compare(hash_vectors(queries, scale, tables, hashes, probes, seed),
                    hash_vectors(reps, scale, tables, hashes, 1, seed), k + 1)
    first = _rank(searched, found, k).checkpoint()
    few = (searched.join(first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k), "query_id", "left_anti"))
    # All vectors of the query's length are one bucket group here.
    whole = lambda df: df.select(F.size("vector").cast("string").alias("bucket_group"), F.array(F.lit(0).cast("long")).alias("cells"), "*")
    rest = queries.join(few.select(F.col("query_rep").alias("rep_id")).distinct(), "rep_id", "left_semi")
    return first.join(few.select("query_id"), "query_id", "left_anti").unionByName(
        _rank(few, compare(whole(rest), whole(reps), k + 1), k))


def _rank(searched: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Write out equal vectors and keep each query's ``k`` nearest."""
    best = Window.partitionBy("query_rep").orderBy("score", "rep_id")
    distinct = found.groupBy("query_rep", "rep_id").agg(F.min("score").alias("score"), F.min("ids").alias("ids"))
    kept = distinct.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    pairs = (searched.join(kept, "query_rep").select("query_id", F.explode("ids").alias("vec_id"), "score")
             .where(F.col("query_id") != F.col("vec_id")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = usable_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0").select("vec_id"))
