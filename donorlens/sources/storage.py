"""Where jobs write: run folders under the shared checkpoint folder, and
stored tables that are replaced, appended to or versioned for merges.

Every job output that must survive a lost executor is written through
Spark's commit protocol.  Run folders live under the folder the cluster
names in ``spark.checkpoint.dir``; only a local-mode session without one
gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="donorlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/donorlens-runs/{job}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, base: str, name: str) -> str:
    """The lasting home of stored table ``name`` over the database in ``base``.

    It lies under ``spark.donorlens.output.dir``, or else under the folder
    that ``spark.checkpoint.dir`` names, and is the same in every session.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.donorlens.output.dir", None) or conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    database = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/donorlens-tables/{database}/{name}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Drop and recreate the parquet table at ``path`` from ``df``; return it read back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Create the parquet table at ``path`` if absent, then append ``df``.

    A rerun appends again, as with any append-only results table.
    """
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, hpath = _filesystem(spark, path)
    fs.create(hpath, True).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, hpath = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class VersionedTable:
    """A parquet table kept as numbered, immutable versions ``v=<n>``.

    A merge reads the latest committed version and writes the next one, so a
    stopped merge leaves the previous version intact and a rerun simply
    writes the next number again.  A version counts as committed once
    Spark's ``_SUCCESS`` marker is present.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def versions(self) -> list[int]:
        found = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v=") and name[2:].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    found.append(int(name[2:]))
        return sorted(found)

    def latest_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/v={versions[-1]}" if versions else None

    def read(self) -> DataFrame | None:
        path = self.latest_path()
        return self.spark.read.parquet(path) if path else None

    def commit(self, df: DataFrame) -> DataFrame:
        versions = self.versions()
        nxt = (versions[-1] + 1) if versions else 0
        path = f"{self.root}/v={nxt}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
