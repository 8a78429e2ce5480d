"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.tables import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """``u, low``: the smallest neighbour of every ``u``, written so that a hot ``u`` can be split when joined."""
    return stored(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``u, v``, both long) that has a neighbour.

    The root is the component's smallest node and lists itself too.  Alternates large-star and
    small-star steps: each hangs neighbours on the smallest node around, until every component
    is a star.  The number of rounds grows with the logarithm of a component's size.
    """
    pair = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    pair, before = stored(pair, "edges"), None
    while True:
        state = pair.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = pair.unionByName(pair.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(both.join(_lowest(both), "u").where("v > u")
                       .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct(), "edges")
        small = large.join(_lowest(large), "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
            .alias("edge")).select("edge.*").where("u != v").distinct()
        pair = stored(small, "edges")
    roots = pair.select(F.col("v").alias("node")).distinct().withColumn("root", F.col("node"))
    return pair.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
