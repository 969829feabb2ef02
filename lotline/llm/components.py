"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (src, dst) with the smallest node it can reach: (node, component).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step is
    one aggregation with a map-side minimum and one join, so a node with very many
    edges is no single task's work. The number of steps grows with the logarithm of
    the longest chain.
    """
    links = saved(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                  .filter("u <> v").distinct(), "edges")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v"))
                                               .alias("u"), F.col("low").alias("v"))
        links = saved(small.filter("u <> v").distinct(), "edges")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
