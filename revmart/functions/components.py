"""Connected components of a table of links.

Alternates two steps on the link table: every node first hands its larger
neighbours, then its smaller ones, to the smallest node it knows.  The number
of rounds grows with the logarithm of the longest chain, links never multiply,
and nothing but one checksum per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with the smallest of u and all its v as m."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node reachable from every node that has a link.

    Rows with a null end and links of a node to itself join nothing; a node with no other link is left out.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    pairs, seen = pairs.distinct().checkpoint(), None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v")
        pairs = small.distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = now
