"""Connected components of a link table, with all work in shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.shared import checkpoint


def _star(links: DataFrame) -> DataFrame:
    """Tie every node to the smallest one around it; both directions are given."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return links.join(checkpoint(lowest), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    Takes links ``a``, ``b`` in any direction and number. Returns ``node`` and
    ``component`` for every node that has a link to another. Each round ties
    larger neighbours, then smaller ones, to the smallest node around, which
    halves the paths; only tables of links are shuffled, and rounds end once
    they are stars. No links give no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpoint(links.distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = checkpoint(large.distinct())
        small = _star(large)
        links = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = checkpoint(links.where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
