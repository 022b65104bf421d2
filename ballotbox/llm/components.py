"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest one, then the
    node itself and its smaller neighbours to that; paths shrink by half, so rounds grow with the
    logarithm of the longest path. Minima are combined before each shuffle.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node <> low").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("low", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.filter("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("least").alias("low")).filter("node <> low").distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("least").alias("low"))
        edges = saved(small.filter("node <> low").distinct(), "components")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    found = edges.groupBy("node").agg(F.min("low").alias("component"))
    return saved(found.union(edges.select("low", "low").distinct()), "components")
