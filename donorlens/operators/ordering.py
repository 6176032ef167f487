"""Global order without a single-partition window.

``row_number()``/``ntile()`` over an unpartitioned window moves every row into
one task.  Here the rows are range-partitioned on the full sort key, sorted
within partitions and pinned by a reliable checkpoint (range bounds are
sampled, so the partitioning must not be recomputed differently).  Each row's
position is then its partition's offset (from per-partition counts, at most
one number per partition on the driver) plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.sources.storage import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(
    df: DataFrame,
    order: list[Column | str],
    rank_col: str = "row_rank",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a 0-based position in the total order ``order``; return ``(df, row_count)``.

    The order should be total (end it with a unique key) for a reproducible
    result; rows that tie on every key get consecutive positions in an
    unspecified order.
    """
    checkpoint_root(df.sparkSession)
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count, adaptive execution may merge adjacent (small) range
    # partitions; merged neighbours are still ranges, so the global order holds.
    ranged = (df.repartitionByRange(*ordered) if partitions is None else df.repartitionByRange(partitions, *ordered))
    ranged = ranged.sortWithinPartitions(*ordered)
    pinned = ranged.checkpoint(eager=True)
    tagged = pinned.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)
    )
    counts = {row["_pid"]: row["count"] for row in tagged.groupBy("_pid").count().collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    if not offsets:
        return tagged.withColumn(rank_col, F.lit(0).cast("long")).drop("_pid", "_local"), 0
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    ranked = tagged.withColumn(rank_col, offset + F.col("_local")).drop("_pid", "_local")
    return ranked, total


def ntile_from_rank(rank: Column, total: int, buckets: int) -> Column:
    """``ntile(buckets)`` from a 0-based rank: consecutive buckets 1..n, larger first."""
    q, m = divmod(total, buckets)
    big = m * (q + 1)
    first_part = F.lit(1) + F.floor(rank / F.lit(q + 1)).cast("int")
    if q == 0:
        return first_part
    second_part = F.lit(1 + m) + F.floor((rank - F.lit(big)) / F.lit(q)).cast("int")
    return F.when(rank < F.lit(big), first_part).otherwise(second_part).cast("int")


def ntile(
    df: DataFrame,
    order: list[Column | str],
    buckets: int,
    out_col: str = "ntile",
    partitions: int | None = None,
) -> DataFrame:
    """Cut the whole table, in ``order``, into ``buckets`` consecutive buckets numbered from 1."""
    ranked, total = global_rank(df, order, "_rank", partitions)
    if total == 0:
        return ranked.withColumn(out_col, F.lit(None).cast("int")).drop("_rank")
    return ranked.withColumn(out_col, ntile_from_rank(F.col("_rank"), total, buckets)).drop("_rank")


def split_first_rest(
    df: DataFrame,
    order: list[Column | str],
    out_col: str = "half",
    partitions: int | None = None,
) -> DataFrame:
    """Mark the first ``n // 2`` rows in ``order`` as 1 and the rest as 2 (an odd row goes second)."""
    ranked, total = global_rank(df, order, "_rank", partitions)
    cut = total // 2
    return ranked.withColumn(out_col, F.when(F.col("_rank") < F.lit(cut), 1).otherwise(2).cast("int")).drop("_rank")


def running_sums(
    df: DataFrame,
    order: list[Column | str],
    sum_cols: list[str],
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Running totals of ``sum_cols`` along ``order`` (rows frame, current row included).

    Rows are ranked globally, cut into blocks of about equal size, summed per
    block; block offsets come from the (small) table of block totals, and the
    running sum inside a block is a window over that bounded block.
    """
    ranked, total = global_rank(df, order, "_rank", partitions)
    blocks = _partitions(df, partitions)
    block_rows = max(1, -(-total // blocks))
    ranked = ranked.withColumn("_block", F.floor(F.col("_rank") / F.lit(block_rows)).cast("long"))
    totals = ranked.groupBy("_block").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_block", *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    inside = Window.partitionBy("_block").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    out = ranked.join(F.broadcast(offsets), "_block")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.sum(c).over(inside))
    return out.drop("_block", *[f"_off_{c}" for c in sum_cols])
