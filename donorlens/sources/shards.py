"""Shard writing that completes after a stop without duplicating rows.

All missing shards are written in one pass, partitioned by the shard column
with dynamic partition overwrite: the job replaces exactly the shard folders
it writes, at commit.  After the commit a ``_COMPLETE`` marker goes into each
written shard folder.  A rerun skips marked shards and rewrites the others in
place, so a stop at any point leaves either the old or the finished shard,
never both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.sources.storage import path_exists, touch

MARKER = "_COMPLETE"


def complete_shards(spark: SparkSession, folder: str, col: str, values: Iterable) -> list:
    return [v for v in values if path_exists(spark, f"{folder}/{col}={v}/{MARKER}")]


def write_missing_shards(df: DataFrame, folder: str, col: str, values: Iterable) -> list:
    """Write every shard of ``df`` by ``col`` that is not yet complete; return those written."""
    values = list(values)
    done = set(complete_shards(df.sparkSession, folder, col, values))
    todo = [v for v in values if v not in done]
    if not todo:
        return []
    (
        df.where(F.col(col).isin(*todo))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(col)
        .parquet(folder)
    )
    for value in todo:
        touch(df.sparkSession, f"{folder}/{col}={value}/{MARKER}")
    return todo
