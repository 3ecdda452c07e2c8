"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour (or the node)."""
    both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    least = both.groupBy("child").agg(F.least("child", F.min("parent")).alias("root"))
    return (both.where("parent > child").join(least, "child")
            .select(F.col("parent").alias("child"), F.col("root").alias("parent")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("child").agg(F.min("parent").alias("root"))
    moved = edges.join(least, "child").where("parent != root").select(F.col("parent").alias("child"),
                                                                      F.col("root").alias("parent"))
    return moved.unionByName(least.withColumnRenamed("root", "parent")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not the smallest of its component.

    The links and each round are written to the shared folder. A round reads its edges several times, and
    a link table that names other links each time it is computed would lose connections. The number of rounds
    grows with the logarithm of the longest chain; nothing but two numbers a round reaches the driver."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("child"),
                                                F.least("a", "b").alias("parent")).distinct(), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))
        before = now
