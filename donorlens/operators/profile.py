"""Missing and distinct values of every column of several tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longer values are told apart by their SHA-256, so that texts need not be moved.
LONGEST_VALUE = 64


def _values(df: DataFrame, first: int) -> DataFrame:
    """``column_no``, counted from ``first``, and the value as text, for every column of every row."""

    def entry(number: int, column: str, kind: str):
        value = F.col(f"`{column}`")
        # Microseconds tell times apart in half the length of their usual text.
        text = (F.unix_micros(value) if kind == "timestamp" else value).cast("string")
        short = F.when(F.length(text) > LONGEST_VALUE, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)
        return F.struct(F.lit(number).alias("column_no"), short.alias("value"))

    entries = [entry(number, *column) for number, column in enumerate(df.dtypes, first)]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, their share and the exact number of distinct values.

    ``position`` ranks a table's columns, emptiest first.  Every table is read
    once: all its columns' values are counted together, and each task counts its
    own before they are moved, so that common values cost nothing.  Tasks hold each
    different value once, so columns go by number there, not by name.  A table
    without rows keeps its columns, with counts 0 and no share.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, values = [], []
    for name, df in tables.items():
        values.append(_values(df, len(columns)))
        columns += [(len(columns) + i, name, column) for i, column in enumerate(df.columns)]
    counted = reduce(DataFrame.unionAll, values).groupBy("column_no", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_no").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"), F.count("value").alias("distinct_values")
    )
    every = spark.createDataFrame(columns, "column_no int, table_name string, column_name string")
    rows = every.join(found, "column_no", "left").fillna(0).withColumn(
        "null_fraction", F.try_divide(F.col("nulls").cast("double"), F.col("rows"))
    )
    # One row for each column of the tables.
    emptiest = Window.partitionBy("table_name").orderBy(F.desc_nulls_last("null_fraction"), "column_name")
    return rows.select(
        "table_name", "column_name", F.row_number().over(emptiest).alias("position"), "rows", "nulls", "null_fraction", "distinct_values"
    )
