"""Near-duplicate embeddings by lattice hashing.

Vectors are scaled to length one, projected to eight random directions and moved to the
nearest point of the E8 lattice, in several tables. A vector also visits the neighbouring
cells that it lies closest to. Vectors that meet in a cell are compared exactly.

Meeting vectors are linked by as few links as connect them, never by all pairs. Each
group's links are then counted in blocks, so copies by the thousand stay affordable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchpulse.llm.components import connected_components
from branchpulse.llm.frequency_join import join_by_use
from branchpulse.llm.lattice import SIZE, shared_cell_rate, tables_needed, visited_points
from branchpulse.session import scratch_path
from branchpulse.sources.tables import read_table

COSINE = 0.95
# Share of the pairs at exactly the smallest cosine that meet in some cell; closer ones meet more often.
RECALL = 0.99
PROBES = 4
# Unlike vectors that a cell should hold on average, and the limits of the cells' width.
STRANGERS = 0.5
WIDEST, NARROWEST = 1.2, 0.7
# Vectors of a crowded cell or group are compared in blocks of this many.
BLOCK = 4_000
_ROWS = 500


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL, empty or all zero, and without NULL or non-finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cell_width(vectors: int) -> float:
    """Cells narrow as vectors grow in number, so that each keeps about as many strangers.

    Two unlike vectors share a cell with probability (w * w / 4 pi) ** 4 for projections divided by w.
    """
    return float(np.clip(np.sqrt(4 * np.pi * (STRANGERS / max(vectors, 1)) ** 0.25), NARROWEST, WIDEST))


def unit_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix with rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares of very large or small numbers finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def hash_cells(reps: DataFrame, width: float, tables: int, probes: int, seed: int) -> DataFrame:
    """(rep, own, near): for each vector its own cell in every table, and the neighbouring cells that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                rows, cells = unit_rows(part["vector"]), []
                for table in range(tables):
                    rng = np.random.default_rng([seed, size, table])
                    points = rows @ rng.normal(0, 1 / width, (size, SIZE)) + rng.uniform(0, 2, SIZE)
                    # A cell's number mixes its doubled coordinates; a clash only adds candidates.
                    mixers = rng.integers(1, 2**63, SIZE + 1, np.uint64) | np.uint64(1)
                    doubled = (2 * visited_points(points, probes)).astype(np.int64).view(np.uint64)
                    cells.append(((doubled * mixers[:-1]).sum(2, dtype=np.uint64) + mixers[-1]).view(np.int64))
                found = np.stack(cells, 1)
                lists = lambda values: pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values[0].size).cast(pa.list_(pa.int64()))
                near = lists(found[:, :, 1:]) if probes > 1 else pa.array([[]] * len(part), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["rep"], lists(found[:, :, 0]), near], names=["rep", "own", "near"])

    return reps.select("rep", "vector").mapInArrow(run, "rep long, own array<long>, near array<long>")


def in_blocks(members: DataFrame, sizes: DataFrame, group: str, block: int = BLOCK) -> DataFrame:
    """(rep, place, second): places where every two members of a group meet.

    ``sizes`` (group, n) holds the groups to compare. One of up to ``block`` members is one
    place. A larger one is cut into blocks, with a place for every two blocks; ``second``
    marks the second one's members there.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    return (join_by_use(members, sizes.withColumn("blocks", blocks), group, "n")
            .withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("rep", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("place"),
                    (F.col("own") > F.col("other")).alias("second")))


def compare_places(placed: DataFrame, reps: DataFrame, compare: Callable[[np.ndarray, np.ndarray, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``compare(starts, unit vectors, rows)`` on whole places, as many at a time as a batch holds."""

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
        for size in np.unique(lengths).tolist():
            part = table.take(pa.array(np.flatnonzero(lengths == size)))
            places = part["place"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1, [len(places)]])
            yield from compare(starts, unit_rows(part["vector"].combine_chunks()), part).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun: list[pa.RecordBatch] = []  # rows of a place that may go on in the next batch
        for batch in batches:
            places = batch["place"].to_numpy()
            if not len(places):
                continue
            if begun and begun[0]["place"][0].as_py() != places[0]:
                yield from compared(pa.Table.from_batches(begun))
                begun = []
            cut = int(np.searchsorted(places, places[-1]))
            if cut:
                yield from compared(pa.Table.from_batches([*begun, batch.slice(0, cut)]))
                begun = []
            begun.append(batch.slice(cut))
        if begun:
            yield from compared(pa.Table.from_batches(begun))

    rows = placed.join(reps.select("rep", "copies", "vector"), "rep")
    return rows.repartition("place").sortWithinPartitions("place").mapInArrow(run, schema)


def connect(starts: np.ndarray, rows: np.ndarray, cosine: float) -> np.ndarray:
    """For each row the first row of its place that it reaches over near ones.

    Rows are compared with those 1, 2, 3, ... places further on, all at once. Rows that are
    connected already aren't compared, so a place full of copies takes few comparisons.
    """
    root, ends = np.arange(len(rows)), np.repeat(starts[1:], np.diff(starts))
    left, step = np.flatnonzero(np.arange(len(rows)) + 1 < ends), 1
    while len(left):
        a = left[root[left] != root[left + step]]
        a = a[np.einsum("ij,ij->i", rows[a], rows[a + step]) >= cosine]
        a, b = root[a], root[a + step]
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
            a, b = a[a != b], b[a != b]
        step += 1
        left = left[left + step < ends[left]]
    return root


def near_links(placed: DataFrame, reps: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) that connect the vectors of each place as its near pairs do."""

    def compare(starts: np.ndarray, rows: np.ndarray, table: pa.Table) -> pa.Table:
        root, names = connect(starts, rows, cosine), table["rep"].to_numpy()
        linked = root != np.arange(len(root))
        return pa.table({"a": names[root[linked]], "b": names[linked]})

    return compare_places(placed, reps, compare, "a long, b long").distinct()


def count_links(placed: DataFrame, reps: DataFrame, cosine: float) -> DataFrame:
    """(rep, n_links): the vectors near each one in its group, copies included, itself not."""

    def compare(starts: np.ndarray, rows: np.ndarray, table: pa.Table) -> pa.Table:
        copies, second = table["copies"].to_numpy(), table["second"].to_numpy(zero_copy_only=False)
        counts = np.zeros(len(rows), np.int64)
        for start, stop in zip(starts, starts[1:]):
            place = np.arange(start, stop)
            left, right = place[~second[start:stop]], place[second[start:stop]]
            across = len(right) > 0  # of two blocks, only pairs between them count here
            right = right if across else left
            for low in range(0, len(left), _ROWS):
                chosen = left[low:low + _ROWS]
                near = rows[chosen] @ rows[right].T >= cosine
                if across:
                    counts[right] += copies[chosen] @ near
                else:
                    near[np.arange(len(chosen)), np.arange(low, low + len(chosen))] = False
                counts[chosen] += near @ copies[right]
        return pa.table({"rep": table["rep"], "n_links": counts})

    return compare_places(placed, reps, compare, "rep long, n_links long").groupBy("rep").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, probes: int = PROBES, seed: int = 5,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows whose cosine with this one is at least ``cosine``,
    ``component_id`` is the smallest id that the row reaches over such links, and ``kept``
    marks the row that has this id itself. At least ``recall`` of all linked pairs meet.
    Rows with a NULL, empty or all-zero vector, or with NULL or non-finite components, link
    with nothing, and neither do vectors of different length. Equal vectors are compared once
    and all count. NULL ids are the largest. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    path = scratch_path(spark, "embedding-reps")
    (rows.where(usable(F.col("vector"))).groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
     .select(F.monotonically_increasing_id().alias("rep"), "copies", "first", "vector").write.parquet(path))
    reps = spark.read.parquet(path)

    width = cell_width(reps.count())
    moved = np.sqrt(2 - 2 * cosine) / width  # of each projection, between vectors at the smallest cosine
    tables = tables_needed(shared_cell_rate(moved, probes), recall)
    cells = hash_cells(reps, width, tables, probes, seed).checkpoint()
    met = F.explode(F.concat(F.transform("own", lambda c: F.struct(c.alias("cell"), F.lit(True).alias("own"))),
                             F.transform("near", lambda c: F.struct(c.alias("cell"), F.lit(False).alias("own")))))
    members = cells.select("rep", met.alias("met")).select("rep", "met.*")
    sizes = members.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("owned")).where("n > 1 AND owned")
    links = near_links(in_blocks(members.select("rep", "cell"), sizes.select("cell", "n").checkpoint(), "cell"), reps, cosine)

    nodes = connected_components(links).withColumnRenamed("node", "rep").checkpoint()
    firsts = nodes.join(reps.select("rep", "first"), "rep").groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("component_id")).checkpoint()
    counted = count_links(in_blocks(nodes, firsts.select("root", "n"), "root"), reps, cosine)
    grouped = join_by_use(nodes, firsts, "root", "n").select("rep", "component_id").join(counted, "rep")
    path = scratch_path(spark, "embedding-groups")
    (reps.join(grouped, "rep", "left")
     .select("vector", "copies", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
     .write.parquet(path))
    judged = join_by_use(rows.where(usable(F.col("vector"))), spark.read.parquet(path), "vector", "copies", share=1e-3)
    alone = rows.where(~usable(F.col("vector"))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (judged.select("id", "n_links", "component_id").unionByName(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding, whatever its label."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
