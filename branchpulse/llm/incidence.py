"""0/1 matrices in compressed rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from branchpulse.llm.word_ids import take_runs


@dataclass
class Incidence:
    """Row i has a 1 in the columns ``columns[limits[i]:limits[i + 1]]``; there are ``width`` columns."""

    limits: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def one_per_row(cls, columns: np.ndarray, width: int) -> Incidence:
        return cls(np.arange(len(columns) + 1), columns, width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.limits) - 1), np.diff(self.limits))
        limits = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Incidence(limits, rows[np.argsort(self.columns, kind="stable")], len(self.limits) - 1)


def row_products(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of all entries above 0 in ``left`` times ``right``, in order.

    Each row of the product is the sum of those rows of ``right`` that the left row names
    (Gustavson's method), so the work is in proportion to the entries, not to the size.
    """
    lengths = np.diff(right.limits)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.limits) - 1), np.diff(left.limits)), lengths)
    columns = take_runs(right.columns, right.limits[left.columns], lengths)
    places, values = np.unique(rows * right.width + columns, return_counts=True)
    return places // max(right.width, 1), places % max(right.width, 1), values
