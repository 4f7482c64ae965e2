"""Connected components of a large set of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.sources.storage import ensure_checkpoint_dir


def _lowest(links: DataFrame) -> DataFrame:
    """Lowest neighbour of each node, itself included."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each node of the links (``a``, ``b``).

    Each round links every node's neighbours to its lowest neighbour, first the higher ones and then
    the lower ones, until all links point to the lowest node of their component. The number of links
    never grows and rounds grow with the logarithm of the longest path. Links with a null end and
    loops are ignored, repeated links count once, and no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        low = _lowest(large)
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = small.unionByName(low.select("a", F.col("low").alias("b"))).where("a > b").distinct().checkpoint()
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
