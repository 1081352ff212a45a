"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import materialize


def _toward_smallest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Replace each link's node by the smallest node known around it."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Component of every node that appears in `links` (a, b: of one type that can be ordered), named by the component's smallest node.

    Returns (node, component) without the smallest nodes themselves. Each pass points nodes at the smallest node
    around them, first over larger and then over smaller neighbours, and stores the shrunken link table; links
    of a node are never gathered in one place. Links to itself and repeated links are allowed; nulls are dropped.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, seen = materialize(down), None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        over = _toward_smallest(both, both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        under = _toward_smallest(over, over)
        down = materialize(
            under.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
            .select("l.*")
            .where("a <> b")
            .distinct()
        )
