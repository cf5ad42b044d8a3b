"""Lattice hashing against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from branchpulse.llm import embedding_dedup, lattice

SCHEMA = "vec_id long, embedding array<float>, rep int, kept string"


def by_brute_force(rows, cosine):
    ok = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    units = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if good else None for (_, v), good in zip(rows, ok)]
    near = np.array([[i != j and ok[i] and ok[j] and len(a) == len(b) and a @ b >= cosine for j, b in enumerate(units)] for i, a in enumerate(units)])
    reach = near | np.eye(len(rows), dtype=bool)
    for _ in range(9):
        reach = reach @ reach
    big = 1 << 60
    ids = [big if i is None else i for i, _ in rows]
    firsts = [min(np.array(ids)[line]) for line in reach]
    return sorted((i, int(line.sum()), int(first), i == first) for i, line, first in zip(ids, near, firsts))


def found(result):
    big = 1 << 60
    full = lambda x: big if x is None else x
    return sorted((full(r["vec_id"]), r["n_links"], full(r["component_id"]), r["kept"]) for r in result.collect())


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(60):
        centre = rng.normal(size=24)
        vectors += [(centre + rng.normal(size=24) * rng.uniform(0, 0.3)).tolist() for _ in range(rng.integers(1, 7))]
    vectors += [vectors[0]] * 5 + [(np.array(vectors[1]) * 1e20).tolist(), (np.array(vectors[1]) * -1).tolist()]
    vectors += [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    return [(None if i == 7 else i, v) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block", [4_000, 3])
def test_links_and_groups_match_brute_force(spark, rows, block, monkeypatch):
    """Small blocks cut crowded cells and groups, without a change in the result."""
    monkeypatch.setattr(embedding_dedup.in_blocks, "__defaults__", (block,))
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    got = found(embedding_dedup.near_duplicate_vectors(frame, recall=0.999999))
    assert got == by_brute_force(rows, embedding_dedup.COSINE)


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 1, "x")] * 3 + [(2, [0.0, 1.0], 1, "x")], SCHEMA)
    assert found(embedding_dedup.near_duplicate_vectors(frame)) == [(1, 2, 1, True)] * 3 + [(2, 0, 2, True)]
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_pairs_at_the_smallest_cosine_meet_often_enough(spark):
    rng = np.random.default_rng(8)
    first = rng.normal(size=(2000, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    away = rng.normal(size=first.shape)
    away -= (away * first).sum(1)[:, None] * first
    second = 0.9501 * first + np.sqrt(1 - 0.9501**2) * away / np.linalg.norm(away, axis=1)[:, None]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(np.concatenate([first, second]).tolist())], "vec_id long, embedding array<double>")
    linked = embedding_dedup.near_duplicate_vectors(frame).where("n_links > 0").count()
    assert linked >= 0.98 * 4000


def test_nearest_points_are_lattice_points_and_nearest():
    rng = np.random.default_rng(2)
    points = rng.normal(0, 3, (500, lattice.SIZE))
    found_points = lattice.nearest_points(points)
    doubled = np.rint(2 * found_points).astype(int)
    assert np.array_equal(doubled, 2 * found_points) and (doubled.sum(1) % 4 == 0).all() and (np.ptp(doubled % 2, axis=1) == 0).all()
    steps = lattice.steps()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(1), 2)
    others = ((points[:, None] - found_points[:, None] - steps) ** 2).sum(2).min(1)
    assert (((points - found_points) ** 2).sum(1) <= others + 1e-9).all()
