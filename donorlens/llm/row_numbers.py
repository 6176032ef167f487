"""Telling rows apart whose keys repeat."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.ordering import global_rank

ROW = "_row"


def keys_repeat(df: DataFrame, key: str = "doc_id") -> bool:
    """Whether any key is null or there more than once."""
    n = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return not n.where(F.col(key).isNull() | (F.col("n") > 1)).isEmpty()


def number_rows(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``_row``, a distinct number that rises with ``key``.

    Distinct keys are their own numbers.  Otherwise rows are stored in the order
    of keys (null last) and texts, and counted.
    """
    if keys_repeat(df, key):
        return global_rank(df, [F.col(key).asc_nulls_last(), F.xxhash64(text)], ROW)[0]
    return df.withColumn(ROW, F.col(key).cast("long"))


def for_each_row(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator that needs distinct keys take any: rows with equal keys stay apart.

    The result has one row for each of the input.  ``component_id``, if there,
    is turned into the key of the row that it names.
    """

    @wraps(work)
    def run(df: DataFrame, *args, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
        if key == ROW or not keys_repeat(df, key):
            return work(df, *args, key=key, text=text, **options)
        numbered = number_rows(df, key, text)
        found = work(numbered, *args, key=ROW, text=text, **options)
        columns = [key if c == ROW else c for c in found.columns]
        keys = numbered.select(F.col(ROW).alias("_of"), F.col(key).alias("_key"))
        for column, name in ((ROW, key), ("component_id", "component_id")):
            if column in found.columns:
                found = found.join(keys, F.col(column) == F.col("_of")).drop(column, "_of").withColumnRenamed("_key", name)
        return found.select(columns)

    return run
