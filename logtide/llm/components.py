"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.lineage import materialize


def _checked(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Links cut from their lineage, with a fingerprint of their set."""
    links = materialize(links.distinct())
    return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any path, for each node of a link.

    ``links`` has columns ``a`` and ``b``; nulls and links to itself are left
    out.  Every round first points the larger neighbours of each node, then
    the smaller ones, at its smallest neighbour.  When a round changes
    nothing, every component is a star around its smallest node.  Minima are
    combined before the shuffle, and no group is collected, so a node may
    have any number of links.
    """
    pairs = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, state = _checked(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = materialize(larger.distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs, now = _checked(smaller.unionByName(smallest.withColumnRenamed("m", "b")))
        if now == state:
            break
        state = now
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
