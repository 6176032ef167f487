"""Structured Streaming jobs over arriving receipts.

Receipts arrive as files in a landing folder, in posted order.  Each job
keeps its progress and operator state in a checkpoint folder and writes
through ``foreachBatch`` into an epoch-partitioned table: a replayed epoch
after a restart overwrites its own partition, so output is exactly once.

Repeated deliveries are removed with ``dropDuplicatesWithinWatermark`` on
``txn_id``; copies share their posted time, so a copy that arrives after
the watermark has passed is dropped as late rather than counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.functions.columns import utc_date
from donorlens.plans.extract import BEQUEST_LEDGER_PREFIX, GIFT_TYPES
from donorlens.sources.storage import list_children

DEDUP_DELAY = "1 day"
LATE_CUTOFF_DAYS = 30


def receipt_stream(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A file stream of receipts (parquet files dropped into ``landing``)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _gifts(stream: DataFrame) -> DataFrame:
    return stream.where((F.col("net_amount") > 0) & F.col("transaction_type_code").isin(*GIFT_TYPES))


def _distinct_txns(stream: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    return stream.withWatermark("posted_ts", delay).dropDuplicatesWithinWatermark(["txn_id"])


def _epoch_writer(folder: str):
    """foreachBatch sink: each epoch replaces its own partition (idempotent on replay)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")

    return write


def _run(writer, checkpoint: str, available_now: bool):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    return query.start()


# ---------------------------------------------------------------- running household totals


def household_totals_stream(stream: DataFrame) -> DataFrame:
    """Running gifts, total and latest posting per household (update mode)."""
    gifts = _distinct_txns(_gifts(stream).where(F.col("family_id").isNotNull()))
    return gifts.groupBy("family_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum("net_amount").cast("decimal(38,2)").alias("total_amount"),
        F.max("posted_ts").alias("last_posted_ts"),
    )


def start_household_totals(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Upsert running totals: every epoch writes the households it changed."""
    writer = household_totals_stream(stream).writeStream.outputMode("update").foreachBatch(_epoch_writer(sink))
    return _run(writer, checkpoint, available_now)


def read_household_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The upserted table: each household's row from its latest epoch."""
    log = spark.read.parquet(sink)
    latest = log.groupBy("family_id").agg(
        F.max_by(F.struct("gifts", "total_amount", "last_posted_ts"), "epoch").alias("r")
    )
    return latest.select("family_id", F.col("r.gifts").cast("long").alias("gifts"), "r.total_amount", "r.last_posted_ts")


def compact_household_totals(spark: SparkSession, sink: str, table_root: str) -> DataFrame:
    """Fold the epoch log into the next version of a current-totals table and return it.

    The log stays append-only for the running stream; compaction can run at
    any time and a rerun simply writes the same rows as a newer version.
    """
    from donorlens.sources.storage import VersionedTable

    return VersionedTable(spark, table_root).commit(read_household_totals(spark, sink))


# ---------------------------------------------------------------- first-bequest alerts

def _first_bequests(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Each household's earliest (posted, txn) bequest."""
    bequest_sources = sources.where(F.col("general_ledger_account").startswith(BEQUEST_LEDGER_PREFIX)).select("source_id")
    bequests = _gifts(rows).where(F.col("family_id").isNotNull()).join(bequest_sources, "source_id", "left_semi")
    first = bequests.groupBy("family_id").agg(F.min(F.struct("posted_ts", "txn_id", "account_id", "net_amount")).alias("r"))
    return first.select("family_id", "r.txn_id", "r.account_id", "r.net_amount", "r.posted_ts")


def _alert_writer(sources: DataFrame, sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        alerts = _first_bequests(batch, sources)
        spark = batch.sparkSession
        # A repeated batch must not take its own alerts for earlier ones.
        earlier = [name for name in list_children(spark, sink) if name.startswith("epoch=") and int(name[6:]) < epoch_id]
        if earlier:
            known = spark.read.schema(alerts.schema).parquet(*(f"{sink}/{name}" for name in earlier))
            alerts = alerts.join(known.select("family_id"), "family_id", "left_anti")
        alerts.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    return write


def start_bequest_alerts(stream: DataFrame, sources: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Write one alert per household, for the earliest bequest of the batch that brings its first.

    Each batch is cut to one row per household before it meets the alerts that
    are already written.
    """
    writer = stream.writeStream.outputMode("append").foreachBatch(_alert_writer(sources, sink))
    return _run(writer, checkpoint, available_now)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("epoch")


# ---------------------------------------------------------------- daily totals with a late cutoff


def _daily_writer(counted: str, dropped: str, cutoff_days: int):
    late = F.datediff(utc_date("posted_ts"), F.col("gift_date")) > cutoff_days

    def write(batch: DataFrame, epoch_id: int) -> None:
        gifts = batch.select("txn_id", "gift_date", "net_amount", late.alias("late"))
        for folder, rows in ((counted, gifts.where("not late")), (dropped, gifts.where("late"))):
            rows.drop("late").write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")

    return write


def start_daily_totals(
    stream: DataFrame,
    counted: str,
    dropped: str,
    checkpoint: str,
    cutoff_days: int = LATE_CUTOFF_DAYS,
    available_now: bool = True,
):
    """Log gifts posted within ``cutoff_days`` of their gift date and, as a side output, the others.

    Receipts may arrive in any order: that rule is the only cutoff, and no
    state is kept.  Repeated deliveries are removed when the logs are read.
    """
    gifts = _gifts(stream).where(F.col("gift_date").isNotNull())
    writer = gifts.writeStream.outputMode("append").foreachBatch(_daily_writer(counted, dropped, cutoff_days))
    return _run(writer, checkpoint, available_now)


def read_daily_totals(spark: SparkSession, counted: str) -> DataFrame:
    gifts = spark.read.parquet(counted).dropDuplicates(["txn_id"])
    return gifts.groupBy("gift_date").agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("net_amount").cast("decimal(38,2)").alias("total_amount")
    )


def read_late_count(spark: SparkSession, dropped: str) -> int:
    return spark.read.parquet(dropped).select("txn_id").distinct().count()


# ---------------------------------------------------------------- the same computations at rest


def household_totals_at_rest(receipts: DataFrame) -> DataFrame:
    gifts = _gifts(receipts).where(F.col("family_id").isNotNull()).dropDuplicates(["txn_id"])
    return gifts.groupBy("family_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.sum("net_amount").cast("decimal(38,2)").alias("total_amount"),
        F.max("posted_ts").alias("last_posted_ts"),
    )


def bequest_alerts_at_rest(receipts: DataFrame, sources: DataFrame) -> DataFrame:
    return _first_bequests(receipts, sources)


def daily_totals_at_rest(receipts: DataFrame, cutoff_days: int = LATE_CUTOFF_DAYS) -> DataFrame:
    gifts = _gifts(receipts).where(F.col("gift_date").isNotNull()).dropDuplicates(["txn_id"])
    kept = gifts.where(F.datediff(utc_date("posted_ts"), F.col("gift_date")) <= cutoff_days)
    return kept.groupBy("gift_date").agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("net_amount").cast("decimal(38,2)").alias("total_amount")
    )
