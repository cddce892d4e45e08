"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b"), F.col("a")))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has either one link, to a smaller node, or links to
    larger nodes only."""
    seen = _both_ways(links).groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    return seen.filter("low < a and n > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, group.

    ``links`` has the columns a and b. Every pass ties each node's larger
    neighbours, then its smaller ones, to the smallest neighbour, until every
    component is a star (Kiveris et al., 2014). Nodes without links, null
    ends and the smallest nodes themselves do not appear.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct())
    while not _are_stars(stars):
        both = _both_ways(stars)
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        wide = (both.join(least, "a").filter("b > a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(near.unionAll(least.select("a", "low")).distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("group"))
