"""Minimal perfect hash functions: n known keys get the numbers 0 to n-1, in about three bits a key."""

from __future__ import annotations

import numpy as np

_SPACE = 1.5  # places per key at each level


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of a multiplicative hash)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> tuple[list[int], bytes]:
    """Level sizes and their bits. A key that has a place to itself sets its bit; the others try the next level."""
    sizes, bits = [], []
    left = np.unique(keys)
    while len(left):
        size = max(64, int(_SPACE * len(left)))
        place = mix(left, len(sizes)) % np.uint64(size)
        alone = np.bincount(place.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[place.astype(np.int64)]]
    return sizes, np.packbits(np.concatenate(bits) if bits else np.zeros(0, bool)).tobytes()


def number(keys: np.ndarray, sizes: list[int], bits: bytes) -> np.ndarray:
    """Each key's number. A key that was not among those built from gets -1 or any number: compare a stored fingerprint."""
    flags = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
    ranks = np.cumsum(flags) - 1
    out, rows, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        place = base + (mix(keys[rows], level) % np.uint64(size)).astype(np.int64)
        hit = flags[place]
        out[rows[hit]] = ranks[place[hit]]
        rows, base = rows[~hit], base + size
    return out


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 1 << 20) >> np.uint64(33)).astype(np.int64)
