"""The E8 lattice: nearest points, neighbouring points and how often near vectors share one.

E8 holds the points of eight whole numbers, or of eight halves of odd numbers, whose sum is
even. It packs eight-dimensional space as tightly as possible, so its cells are rounder
than cubes and near vectors fall into the same cell more often.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations, product

import numpy as np

SIZE = 8


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest whole numbers with an even sum: where it is odd, the worst rounding goes the other way."""
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(1) % 2)
    error = points[odd] - rounded[odd]
    worst = np.abs(error).argmax(1)
    rounded[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return rounded


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


@lru_cache(maxsize=1)
def steps() -> np.ndarray:
    """The 240 shortest steps from a lattice point to others."""
    pairs = [np.bincount(places, signs, SIZE) for places in combinations(range(SIZE), 2) for signs in product((1, -1), repeat=2)]
    halves = [np.array(signs) for signs in product((0.5, -0.5), repeat=SIZE) if sum(signs) % 2 == 0]
    return np.array(pairs + halves)


def visited_points(points: np.ndarray, probes: int) -> np.ndarray:
    """For each row its nearest lattice point and the ``probes`` - 1 neighbours that it lies closest to."""
    own = nearest_points(points)
    towards = (points - own) @ steps().T
    best = np.argsort(-towards, axis=1, kind="stable")[:, :probes - 1]
    return np.concatenate([own[:, None], own[:, None] + steps()[best]], axis=1)


def shared_cell_rate(distance: float, probes: int, trials: int = 20_000) -> float:
    """How often one of two points finds the other, if each projection moves by a normal ``distance``."""
    rng = np.random.default_rng(SIZE)
    first = rng.uniform(0, 2, (trials, SIZE))
    second = first + rng.normal(0, distance, (trials, SIZE))
    found = np.zeros(trials, bool)
    for a, b in ((first, second), (second, first)):
        found |= (visited_points(a, probes) == nearest_points(b)[:, None]).all(2).any(1)
    return float(found.mean())


def tables_needed(rate: float, recall: float) -> int:
    """How many independent tables find a pair at least once with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(rate, 0.999))))
