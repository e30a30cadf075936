"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame, all_sides: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    With ``all_sides`` the larger neighbours move, else the smaller ones and the node.
    """
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    sides = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other"))) if all_sides else down
    lowest = sides.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = sides.join(lowest, "node")
    if all_sides:
        pairs = moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        pairs = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return pairs.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """One row (id, component) per linked node; the component is its smallest reachable id.

    ``links`` has the columns a and b. Nodes are linked to ever smaller neighbours, from both
    sides in turn, until nothing changes; chains shorten by a factor in each step. A node with
    very many links is aggregated before the shuffle and its links are never gathered.
    """
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        links = _lowest(_lowest(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
