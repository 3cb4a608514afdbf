"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm import tables


def components(links: DataFrame) -> DataFrame:
    """(node, root): every node of the links (a, b), with the smallest node that it is connected to.

    Each round moves links towards smaller nodes, first those of a node's larger
    neighbours, then those of its smaller ones, until all nodes point straight at
    their root. The number of rounds grows with the logarithm of the longest path.
    Nodes' smallest neighbours are found by aggregation, so a node with very many
    links is no burden to one task.
    """
    links = tables.written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = smaller.select("a", F.col("least").alias("b")).unionByName(
            smaller.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        links = tables.written(links.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
