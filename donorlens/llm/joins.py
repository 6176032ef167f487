"""Joining whole texts with small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of a table that is sent to every executor, 16 to 64 bytes each.
BROADCAST_ROWS = 2_000_000


def join_texts(texts: DataFrame, other: DataFrame, key: str, how: str, rows: int) -> DataFrame:
    """Join ``texts`` with ``other``, which was made from ``rows`` counted rows.

    Up to BROADCAST_ROWS the texts stay where they are; a larger table meets
    them by an ordinary shuffle join.
    """
    return texts.join(F.broadcast(other) if rows <= BROADCAST_ROWS else other, key, how)
