"""Storing intermediate results without the shuffle files behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and free the disk of the shuffles that made it.

    The checkpoint lies in the shared folder, so a lost executor costs nothing
    that those files would save.  Spark would otherwise keep them until the
    driver happens to collect garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        # Spark reads the setting when it makes a plan, hence the new one.
        return df.select("*").checkpoint()
    finally:
        conf.set(_FREE_SHUFFLES, before)
