"""How far the values of two groups of rows lie apart, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.operators.ordering import running_sums


def compare_groups(df: DataFrame, columns: list[str], first: Column, second: Column, names: tuple[str, str]) -> DataFrame:
    """Per column, both groups' means, their standardized difference and Kolmogorov-Smirnov distance.

    ``first`` and ``second`` are conditions; ``names`` prefix the means.  NULL
    values are left out.  ``standardized_difference`` is the second mean less the
    first over the root of the mean sample variance (NULL with fewer than two
    values in a group, or without any spread); ``ks`` is the greatest difference between the
    groups' shares of values up to any one value (NULL when a group is empty).

    Equal values are counted first; the counts' running sums over all columns
    and values are made in ranges, less what the columns before have.
    """
    spark = df.sparkSession
    group = F.when(first, 0).when(second, 1)
    long = df.select(group.alias("g"), *(F.col(c).cast("double").alias(c) for c in columns)).unpivot(["g"], columns, "feature", "value")
    long = long.where("g is not null and value is not null")
    of = lambda g, column: F.when(F.col("g") == g, F.col(column))
    moments = long.groupBy("feature").agg(
        *(f(of(g, "value")).alias(f"{name}{g}") for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp)) for g in (0, 1))
    ).checkpoint()

    counts = long.groupBy("feature", "value").agg(*(F.count(of(g, "value")).alias(f"c{g}") for g in (0, 1)))
    so_far = running_sums(counts, ["feature", "value"], ["c0", "c1"])
    # One row for each column.
    before = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    starts = moments.select("feature", "n0", "n1", *(F.coalesce(F.sum(f"n{g}").over(before), F.lit(0)).alias(f"s{g}") for g in (0, 1)))
    share = lambda g: F.try_divide((F.col(f"cum_c{g}") - F.col(f"s{g}")).cast("double"), F.col(f"n{g}"))
    distance = so_far.join(F.broadcast(starts), "feature").groupBy("feature").agg(F.max(F.abs(share(0) - share(1))).alias("ks"))

    every = spark.createDataFrame([(c,) for c in columns], "feature string")
    return every.join(moments, "feature", "left").join(distance, "feature", "left").select(
        "feature", F.col("mean0").alias(f"{names[0]}_mean"), F.col("mean1").alias(f"{names[1]}_mean"),
        F.try_divide(F.col("mean1") - F.col("mean0"), F.sqrt((F.col("var0") + F.col("var1")) / 2)).alias("standardized_difference"),
        "ks",
    )
