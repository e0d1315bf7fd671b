"""Connected components of a graph given as a table of links, by alternating star steps.

Every round hangs each node's neighbours onto the smallest one; the rounds needed grow with
the logarithm of the longest chain. A node with very many links is reduced to its minimum
before the shuffle, and its links are joined back, where adaptive execution splits them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.stored import stored


def _hang(links: DataFrame) -> DataFrame:
    """One round over distinct links (u, v) with u > v: larger neighbours, then smaller ones."""
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    low = low.select("u", F.least("u", "low").alias("low"))
    larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    larger = larger.where("u != v").distinct()
    low = larger.groupBy("u").agg(F.min("v").alias("low"))
    smaller = larger.join(low, "u").select("u", "v", "low")
    out = smaller.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return out.unionAll(low.select("u", F.col("low").alias("v"))).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every linked node.

    The two columns named hold the ends of each link. Links with a NULL end or from a node to
    itself say nothing and are skipped, repeated links count once, and no links give no rows.
    """
    now = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    now = now.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
    now = stored(now.distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, now = state, stored(_hang(now), "links")
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
