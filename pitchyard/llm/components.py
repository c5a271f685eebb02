"""Connected components of a graph that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard import storage


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (columns a, b) with the smallest node it can reach, as (node, root).

    Every round points each node to its smallest neighbour, hands its other neighbours on to that
    one, and then skips one step along the pointers, which shortens paths by half. Links are kept as
    pairs from a larger to a smaller node. A round only uses aggregates and joins, so a node with very
    many links is split like any other skewed key. Self-links, repeated and null links do no harm.
    """
    spark = links.sparkSession
    above, below = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    nodes = links.where("a IS NOT NULL AND b IS NOT NULL").select(above, below)
    edges = storage.store(nodes.where("node > root").distinct(), storage.new_work_dir(spark, "links"))
    while True:
        lowest = storage.store(edges.groupBy("node").agg(F.min("root").alias("lowest")), storage.new_work_dir(spark, "lowest"))
        further = lowest.select(F.col("node").alias("lowest"), F.col("lowest").alias("next"))
        pointers = lowest.join(further, "lowest", "left").select("node", F.coalesce("next", "lowest").alias("root"), F.col("next").isNotNull().alias("moved"))
        passed_on = edges.join(lowest, "node").where("root > lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"), F.lit(True).alias("moved"))
        rows = pointers.union(passed_on).groupBy("node", "root").agg(F.max("moved").alias("moved"))
        edges = storage.store(rows, storage.new_work_dir(spark, "links"))
        if edges.where("moved").isEmpty():
            break
        edges = edges.drop("moved")
    found = edges.select("node", "root")
    return found.union(found.select("root", "root").distinct())
