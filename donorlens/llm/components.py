"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.pinning import pin

#: Links that one task reads, and the fewest tasks that read them.
LINKS_PER_TASK, FEWEST_TASKS = 500_000, 8


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """``id`` and ``part``, the smallest id that it is linked with, for all linked ids.

    Every pass links each node's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, until every node has one
    link, to a node that has none itself.  Passes grow with the logarithm of a
    component's size.  The number of rows never exceeds twice that of the links.
    """
    edges = (
        links.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo")).where("hi != lo").distinct().transform(pin)
    )
    while True:
        ends = edges.select(F.posexplode(F.array("hi", "lo")).alias("is_lo", "id")).groupBy("id").agg(
            F.sum(1 - F.col("is_lo")).alias("n_links"), F.max("is_lo").alias("is_lo")
        )
        state = ends.agg(F.sum("n_links").alias("n"), F.max(F.expr("n_links + is_lo > 1 and n_links > 0")).alias("open")).first()
        if not state["open"]:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("part"))
        edges = edges.coalesce(max(FEWEST_TASKS, state["n"] // LINKS_PER_TASK))
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least")).withColumn("least", F.least("least", "hi"))
        larger = both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        edges = (
            larger.join(smallest, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
            .where("hi != lo").distinct().transform(pin)
        )
