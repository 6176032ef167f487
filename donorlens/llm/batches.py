"""Working through Arrow batches in parts, so that a task's memory stays small."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

PART_ROWS = 2_000
BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Let the session send its tasks at most BATCH_BYTES at once, or what it has set itself.

    Spark alone counts rows only, and ten thousand long texts take gigabytes
    on both sides.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(name, spark.conf.get(name, BATCH_BYTES))


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
