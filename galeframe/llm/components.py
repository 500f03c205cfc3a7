"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.storage import stored


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("node <> label").select(
        F.greatest("node", "label").alias("node"), F.least("node", "label").alias("label")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first())


def components(links: DataFrame) -> DataFrame:
    """Component of every node that occurs in ``links`` (node, label; both BIGINT).

    Returns node, component, the latter being its smallest node.  Large-star and
    small-star steps alternate: each node hands its neighbours the smallest node
    it knows, until every component is a star.  The number of links never grows,
    and a node with very many neighbours is only ever joined to one row of minima,
    which lets Spark split it over tasks.
    """
    links = stored(_downward(links), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = stored(both.groupBy("node").agg(F.min("label").alias("low")), "minima")
        least = least.select("node", F.least("node", "low").alias("low"))
        links = stored(_downward(both.join(least, "node").where("label > node")
                                 .select(F.col("label").alias("node"), F.col("low").alias("label"))), "large-star")
        least = stored(links.groupBy("node").agg(F.min("label").alias("low")), "minima")
        moved = links.join(least, "node").select(F.col("label").alias("node"), F.col("low").alias("label"))
        links = stored(_downward(moved.unionByName(least.select("node", F.col("low").alias("label")))), "small-star")
    roots = links.select(F.col("label").alias("node"), F.col("label").alias("component")).distinct()
    return links.withColumnRenamed("label", "component").unionByName(roots)
