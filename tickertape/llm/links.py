"""Groups out of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.tables import settled, stored


def components(links: DataFrame) -> DataFrame:
    """Per linked node the least node that it is connected to (node, root).

    Large-star and small-star steps alternate until nothing changes (Kiveris et
    al., 2014); the number of steps grows with the logarithm of the longest chain.
    """
    return settled(lambda: _connected(links), "components")


def _connected(links: DataFrame) -> DataFrame:
    edges, before = stored(links.select("a", "b").distinct(), "links"), None
    while True:
        for large in (True, False):
            high, low = F.greatest("a", "b"), F.least("a", "b")
            one = edges.select(high.alias("u"), low.alias("v"))
            near = one.unionByName(edges.select(low.alias("u"), high.alias("v"))) if large else one
            least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
            met = near.join(least, "u")
            met = met.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")) if large else met.select(
                F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
            edges = met.where(F.col("a") != F.col("b")).distinct()
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
