"""Join rows to facts about their keys when a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_use(rows: DataFrame, facts: DataFrame, key: str, uses: str, share: float = 1e-4) -> DataFrame:
    """Inner join of ``rows`` to ``facts``, which has one row per key.

    ``uses`` is the column of ``facts`` that says how many rows have the key. Keys with at
    least ``share`` of all uses can't be more than 1 / ``share``, so their facts are
    broadcast and their rows stay where they are. Only rows with rarer keys are shuffled.
    ``facts`` is read several times: pass a stored table.
    """
    total = facts.agg(F.sum(uses)).first()[0] or 0
    common = F.col(uses) >= max(1.0, share * total)
    known = F.broadcast(facts.where(common))
    rare = rows.join(known.select(key), key, "left_anti")
    return rows.join(known, key).unionByName(rare.join(facts.where(~common), key))
