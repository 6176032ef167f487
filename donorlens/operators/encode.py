"""Categorical encoding and feature assembly as plain column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_categories(values: DataFrame, col: str) -> list[str]:
    """Distinct non-NULL values of a (small, dimension-sized) column in binary string order."""
    rows = values.where(F.col(col).isNotNull()).select(col).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def dummy_name(col: str, value: str) -> str:
    return f"{col.upper()}_{value}"


def one_hot(df: DataFrame, col: str, categories: list[str], drop_first: bool = True) -> DataFrame:
    """One 0/1 column ``<COL>_<value>`` per category (the first dropped); NULL gives all zeros."""
    kept = categories[1:] if drop_first else categories
    return df.select(
        "*", *[F.col(col).eqNullSafe(F.lit(v)).cast("int").alias(dummy_name(col, v)) for v in kept]
    )


def assemble_array(cols: list[str], out: str = "features") -> F.Column:
    """The listed columns as one ``array<double>`` in order."""
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(out)
