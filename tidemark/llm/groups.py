"""Groups of linked ids: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The group of each linked id: columns id and group (the least id in it).

    links has columns a and b. Each round ties every id's neighbours to the least
    of them, first the larger ones, then the smaller ones, which takes about as
    many rounds as the logarithm of the longest chain.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()

    def digest(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        after = small.select("e.*").filter("a <> b").distinct().checkpoint()
        now = digest(after)
        if now == before:
            return after.select(F.col("a").alias("id"), F.col("b").alias("group")).unionByName(
                after.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
        edges, before = after, now
