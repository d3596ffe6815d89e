"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatfold.llm.storage import stored


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it reaches.

    Each round links every node's neighbours to the smallest of them, first the larger ones, then
    the smaller ones, until only stars are left. Links get no more, a node with very many neighbours
    is aggregated before it is shuffled, and the rounds grow with the logarithm of the longest path.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), name)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        downward = outward.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        smallest = downward.groupBy("a").agg(F.min("b").alias("least"))
        inward = downward.join(smallest, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = stored(inward.where("a <> b").distinct(), name)
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == before:
            break
        before = now
    # Only stars around the smallest nodes are left.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
