"""Read the CRM tables: one parquet table per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRM_TABLES = (
    "profiles",
    "postal_addresses",
    "region_lookup",
    "gift_summaries",
    "wealth_ratings",
    "receipts",
    "receipt_batches",
    "campaign_sources",
    "account_flags",
    "published_names",
    "prospect_uploads",
)


def scan_table(spark: SparkSession, name_or_path: str, base: str | None = None) -> DataFrame:
    """Read a table by catalog name, by parquet path, or as ``<base>/<name>.parquet``."""
    if base is not None:
        return spark.read.parquet(f"{base.rstrip('/')}/{name_or_path}.parquet")
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


class CrmTables:
    """Lazy accessor for the CRM tables in one folder.

    ``CrmTables(spark, base).receipts`` reads ``<base>/receipts.parquet``.
    Reading is lazy: Spark prunes columns and pushes filters into the scan of
    whatever the caller selects.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, name, self.base)

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, name, self.base)
