"""Descriptive statistics as distributed aggregations.

Exact quantiles use a global rank instead of a percentile buffer, so their
memory does not grow with the number of distinct values; histograms and
kernel densities aggregate per distinct value and never cross-join a grid.
Only scalars (bounds, counts, deviations) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens.operators.ordering import running_sums

DESCRIBE_STATS = ("mean", "std", "min", "25%", "50%", "75%", "max")


def unpivot_numeric(df: DataFrame, cols: list[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form ``(name, value)`` of numeric columns, as doubles, NULL values kept."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, name_col, value_col
    )


def exact_quantiles(
    long_df: DataFrame,
    probs: list[float],
    group_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """Linearly interpolated quantiles per group: position ``(n - 1) * p`` of the sorted values.

    Returns ``(group, p, quantile)``; groups without values are absent.
    """
    # Equal values are counted first, so a common one is a single row from here on.
    values = (
        long_df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col))
        .groupBy(F.col(group_col).alias("_group"), F.col(value_col).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    summed = running_sums(values, [F.col("_group"), F.col("_value")], ["_n"], "_through").checkpoint()
    summed = summed.withColumnRenamed("_through_n", "_through")
    groups = summed.groupBy(F.col("_group").alias(group_col)).agg(
        F.min(F.col("_through") - F.col("_n")).alias("_start"), F.sum("_n").alias("_total")
    )
    wanted = groups.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs]))).withColumn(
        "_place", (F.col("_total") - 1) * F.col("p")
    )
    # ``wanted`` has one row per group and probability: bounded by the request, not the data.
    place = F.col("_start") + F.floor("_place")
    near = (F.col("_through") > place) & (F.col("_through") - F.col("_n") <= F.col("_start") + F.ceil("_place"))
    return (
        summed.join(F.broadcast(wanted), (F.col("_group") == F.col(group_col)) & near)
        .groupBy(group_col, "p")
        .agg(F.min("_value").alias("_low"), F.max("_value").alias("_high"), F.first(F.col("_place") - F.floor("_place")).alias("_part"))
        .select(group_col, "p", (F.col("_low") + F.col("_part") * (F.col("_high") - F.col("_low"))).alias("quantile"))
    )


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, statistic, value)`` for mean, std (n - 1), min, quartiles and max.

    Every (column, statistic) pair appears; the value is NULL when the column
    has no values (std also below two values).
    """
    spark = df.sparkSession
    long_df = unpivot_numeric(df, cols).where(F.col("value").isNotNull())
    moments = long_df.groupBy("column_name").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    moments_long = moments.unpivot(["column_name"], ["mean", "std", "min", "max"], "statistic", "value")
    quants = exact_quantiles(long_df, [0.25, 0.5, 0.75]).select(
        "column_name",
        F.concat((F.col("p") * 100).cast("int").cast("string"), F.lit("%")).alias("statistic"),
        F.col("quantile").alias("value"),
    )
    grid = spark.createDataFrame(
        [(c, s, i, j) for i, c in enumerate(cols) for j, s in enumerate(DESCRIBE_STATS)],
        "column_name string, statistic string, _ci int, _si int",
    )
    found = moments_long.unionByName(quants)
    return (
        grid.join(found, ["column_name", "statistic"], "left")
        .select("column_name", "statistic", F.col("value").cast("double").alias("value"))
    )


def null_rates(df: DataFrame) -> DataFrame:
    """Missing fraction of every column, one row per column; no rows for an empty table."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.avg(F.col(c).isNull().cast("double")).alias(f"_nr_{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nr_{i}").alias("null_fraction")) for i, c in enumerate(cols)])
        ).alias("r"),
    )
    return stacked.where(F.col("_rows") > 0).select("r.column_name", "r.null_fraction")


def table_shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def value_shares(df: DataFrame, cols: list[str], flag_col: str = "flag", value_col: str = "value") -> DataFrame:
    """Count and share of each value of each column; shares are over the table's rows.

    One unpivot and one aggregation for all columns; the share divides by
    the per-column total of the (small) aggregated table.
    """
    long_df = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, flag_col, value_col)
    counts = long_df.groupBy(flag_col, value_col).agg(F.count(F.lit(1)).alias("count"))
    from pyspark.sql import Window

    per_flag = Window.partitionBy(flag_col)
    return counts.withColumn("share", F.col("count") / F.sum("count").over(per_flag))


def _scalar_row(df: DataFrame, value_col: str):
    return (
        df.where(F.col(value_col).isNotNull())
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(value_col).alias("lo"),
            F.max(value_col).alias("hi"),
            F.stddev_samp(value_col).alias("s"),
        )
        .first()
    )


HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)


def histogram(df: DataFrame, value_col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max; the last bin also takes the maximum.

    A constant column is widened by 0.5 on each side.  Empty bins appear
    with count 0; no values gives no rows.
    """
    spark = df.sparkSession
    stats_row = _scalar_row(df, value_col)
    if stats_row is None or stats_row["n"] == 0:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = float(stats_row["lo"]), float(stats_row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    v = F.col(value_col).cast("double")
    # Multiplied before dividing, so that whole numbers on an edge fall into the upper bin.
    index = F.least(F.floor((v - F.lit(lo)) * bins / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))
    counts = df.where(v.isNotNull()).groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(hi - lo) / bins).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(hi - lo) / bins).alias("upper"),
        F.coalesce("_c", F.lit(0)).cast("long").alias("count"),
    )


DENSITY_SCHEMA = T.StructType(
    [T.StructField("point", T.IntegerType()), T.StructField("x", T.DoubleType()), T.StructField("density", T.DoubleType())]
)


def density_curve(df: DataFrame, value_col: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on the histogram's count scale.

    Bandwidth ``h = s * n^(-1/5)``; grid of ``points`` values from min to max;
    ``density(x) = w * sum phi((x - a) / h) / h`` with ``w = (max - min) / bins``.
    Each distinct value contributes one array of ``points`` terms, summed
    position-wise by an ordinary aggregation.
    """
    spark = df.sparkSession
    stats_row = _scalar_row(df, value_col)
    if stats_row is None or stats_row["n"] < 2 or not stats_row["s"]:
        return spark.createDataFrame([], DENSITY_SCHEMA)
    n, lo, hi, s = stats_row["n"], float(stats_row["lo"]), float(stats_row["hi"]), float(stats_row["s"])
    h = s * n ** (-0.2)
    w = (hi - lo) / bins
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (math.sqrt(2.0 * math.pi) * h)
    distinct = df.where(F.col(value_col).isNotNull()).groupBy(F.col(value_col).cast("double").alias("a")).agg(
        F.count(F.lit(1)).alias("c")
    )
    terms = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.col("c")
        * F.lit(norm)
        * F.exp(F.lit(-0.5) * F.pow((F.lit(lo) + j * F.lit(step) - F.col("a")) / F.lit(h), 2)),
    )
    exploded = distinct.select(F.posexplode(terms).alias("pos", "term"))
    summed = exploded.groupBy("pos").agg(F.sum("term").alias("total"))
    return summed.select(
        (F.col("pos") + 1).cast("int").alias("point"),
        (F.lit(lo) + F.col("pos") * F.lit(step)).alias("x"),
        (F.col("total") * F.lit(w)).alias("density"),
    )
