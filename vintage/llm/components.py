"""Connected components of a graph of links, by alternating star contractions.

Each step points every node at the smallest node it knows, so chains halve and
the rounds grow with the logarithm of the longest chain.  Links stay distributed;
every round is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.sources.tables import materialize, new_work_dir


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point nodes at the smallest neighbour of a shared neighbour: the larger
    neighbours of every node (``both_ways``), or its smaller ones and itself."""
    around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = around.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node without a larger neighbour keeps its link to the smallest.
    else:
        own = least.select("a", F.col("m").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link; ``root`` is the smallest node it
    can reach.  ``links`` has two columns of longs; loops and repeats do no harm."""
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    a, b = links.columns
    state = F.least(a, b), F.greatest(a, b)
    current = links.select(state[1].alias("a"), state[0].alias("b")).where("a > b").distinct()
    current = materialize(current, f"{folder}/0", spark)
    seen, step = None, 0
    while True:
        # The links are a forest of stars once a round no longer changes them.
        sums = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(sums) == seen:
            break
        seen, step = tuple(sums), step + 1
        current = materialize(_star(_star(current, True), False), f"{folder}/{step}", spark)
    ends = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return ends.union(current.select("b", "b").distinct())
