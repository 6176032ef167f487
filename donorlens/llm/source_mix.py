"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the total in proportion to its weight, but never
more than a fixed number of passes over its own documents; what a capped
source leaves is shared out again among the others.  Documents are then taken
whole: as many full repetitions as the source's target holds, and one more for
a seeded choice of documents that makes up the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.llm.pinning import pin
from donorlens.sources.storage import checkpoint_root

#: The seeded order is cut into two to this power slices, whose sizes are
#: summed before single documents are looked at.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sizes: list[int], weights: list[float], epochs: float) -> list[float]:
    """Targets that sum to the total size, in proportion to ``weights``, with
    none above ``epochs`` times its size (if all are capped, less than the total)."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * per_weight > epochs * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * per_weight
            break
        for i in full:
            targets[i] = float(epochs * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def plan_targets(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """Each source's ``target``, from one row per source with ``source`` and ``source_size``.

    Sources by code point, null last, weigh ``cycle``, repeating.  Only these
    rows reach the driver.
    """
    rows = sorted(sizes.collect(), key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    weights = [float(cycle[i % len(cycle)]) for i in range(len(rows))]
    targets = water_fill([r["source_size"] for r in rows], weights, epochs)
    return sizes.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], t) for r, t in zip(rows, targets, strict=True)],
        "source string, source_size long, target double",
    )


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        cycle: tuple[int, ...] = (1, 2, 3), epochs: int = 3, seed: int = 42) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``repeats``.

    ``repeats`` says how often the mix takes the whole document, from 0 to
    ``epochs``.  Each source comes within half a document of its target.  The
    choice depends on ``seed`` and ``key`` alone, so reruns agree and rows with
    equal keys share their fate.  Input columns named like the new ones are
    replaced.  An empty table gives an empty result.
    """
    checkpoint_root(df.sparkSession)
    work = df.drop("size", "source_size", "target", "repeats")
    sized = work.withColumns({"size": word_count(F.col(text)), "_order": F.xxhash64(F.lit(seed), F.col(key))})
    slim = sized.select(
        F.col(source).alias("source"), "size", "_order",
        F.shiftright("_order", 64 - SLICE_BITS).alias("slice"),
    ).transform(pin)
    slices = slim.groupBy("source", "slice").agg(F.sum("size").alias("n"))
    plan = plan_targets(slices.groupBy("source").agg(F.sum("n").alias("source_size")), cycle, epochs)
    plan = plan.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # Tables with one row per source are broadcast: the driver has held them already.
    # The extra repetitions go to the first documents in seeded order.  Sums by
    # slice find where they end; only that slice's documents are then summed.
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    last_slice = (
        slices.withColumn("through", F.sum("n").over(so_far))
        .join(_keyed(plan, "source", "rest"), F.col("source").eqNullSafe(F.col("plan_source")))
        .where(F.col("through") > F.col("plan_rest"))
        .groupBy("source")
        .agg(F.min_by(F.struct("slice", (F.col("plan_rest") - F.col("through") + F.col("n")).alias("wanted")),
                      "slice").alias("last"))
        .select(F.col("source").alias("last_source"), "last.*")
        .withColumnRenamed("slice", "last_slice")
    )
    in_order = Window.partitionBy("source").orderBy("_order")
    ends = (
        slim.join(F.broadcast(last_slice), F.col("source").eqNullSafe(F.col("last_source")) & (F.col("slice") == F.col("last_slice")))
        .withColumn("middle", F.sum("size").over(in_order) - F.col("size") / 2)
        .groupBy("source")
        .agg(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("_order"))).alias("end"),
             F.first("last_slice").alias("last_slice"))
        .select(F.col("source").alias("end_source"),
                F.coalesce("end", F.shiftleft("last_slice", 64 - SLICE_BITS) - 1).alias("end"))
    )
    decided = plan.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", F.col("whole").alias("_whole"), F.col("end").alias("_end")
    )
    return (
        sized.join(F.broadcast(decided), F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("repeats", (F.col("_whole") + F.coalesce(F.col("_order") <= F.col("_end"), F.lit(False)).cast("int")).cast("int"))
        .select(*work.columns, "size", "source_size", "target", "repeats")
    )


def _keyed(plan: DataFrame, *names: str) -> DataFrame:
    return plan.select(*(F.col(name).alias(f"plan_{name}") for name in names))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as its ``repeats`` says."""
    return mixed.where("repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "repeats"))).drop("_copy")
