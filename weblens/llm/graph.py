"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for the linked nodes of ``links(a, b)``; ``root`` is the smallest node of the component.

    Each round points every node to the smallest one known near it and then
    links those smallest nodes with each other, so paths shrink at least by
    half and stars of any size cost one row for each member. Nothing is
    gathered outside the cluster but whether a round changed anything.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _summary(links)
    while True:
        # Larger neighbours of a node take its smallest neighbour, then smaller ones do.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        links = stored(inward.filter("a != b").distinct())
        after = _summary(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _summary(links: DataFrame) -> tuple:
    """Number of links and two checksums of them: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
