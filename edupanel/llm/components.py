"""Connected components of a link table by alternating star contraction.

Each round points every node's larger neighbours at its smallest neighbour
(large star) and then its smaller neighbours at the smallest (small star).
Links are only ever replaced, never multiplied, and the number of rounds
grows with the logarithm of the longest chain.  Per node only a minimum is
aggregated, so a node with very many links never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.staging import stage


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end, loops and nulls dropped."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("_differ"))
    return ends.where("_differ").select("a", "b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("m").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node
    with a link to a smaller one (roots and unlinked nodes are left out).

    ``links`` has integer columns ``a`` and ``b``; direction, repeats, loops
    and rows with a null end do not matter.
    """
    links = stage(_downward(links), "components")
    before, now = None, _state(links)
    while now[0] and now != before:
        links = stage(_downward(_small_star(_downward(_large_star(links)))), "components")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
