"""Connected components of a graph that only Spark tasks see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage


def _towards_least(pairs: DataFrame) -> DataFrame:
    """Connect every neighbour of a node, and the node, to the least of them."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = pairs.join(least, "u")
    return (joined.select("m", F.explode(F.array("u", "v")).alias("v")).where("m < v")
            .select(F.col("m").alias("a"), F.col("v").alias("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``set_id`` and ``component`` (least id) of every node of links (``a``, ``b``).

    Each round turns neighbourhoods into stars around their least node, which
    shortens paths by a constant factor, until nothing changes. Nodes without a
    link, self links included, are not in the result.
    """
    stars = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("u", "v")
        stars = stage(_towards_least(both), "stars")
        # A forest of stars: no node is both a centre and a leaf, and no leaf has two centres.
        state = stars.agg(F.count("*").alias("n"), F.countDistinct("b").alias("leaves")).first()
        centres = stars.select(F.col("a").alias("b")).join(stars.select("b"), "b", "left_semi")
        if state["n"] == state["leaves"] and centres.isEmpty():
            return stars.select(F.col("b").alias("set_id"), F.col("a").alias("component")).unionByName(
                stars.select(F.col("a").alias("set_id"), F.col("a").alias("component")).distinct())
