"""Connected components of a graph that lives in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b); root is the least node it reaches.

    Each round hangs every node's larger neighbours, then its smaller
    ones, on the least of them.  That halves long chains and keeps the number of
    links, so a few rounds end with stars.  Least neighbours are aggregated
    before the shuffle, which keeps a much-linked node out of any single task.
    """
    stars = materialize(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        large = (both.filter("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("x"))
            .select("x.*").filter("node != root").distinct())
        new = materialize(small)
        if new.exceptAll(stars).isEmpty() and stars.exceptAll(new).isEmpty():
            roots = new.select(F.col("root").alias("node"), "root").distinct()
            return new.unionByName(roots)
        stars = new
