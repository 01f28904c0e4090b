"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node that links reach from it.

    ``links`` has two columns of one integer type; the nodes are those it names.
    Each round hangs every node's larger neighbours, and then its smaller ones, on
    the smallest node it knows of, until only stars are left.  Rounds grow with the
    logarithm of the nodes, and a round moves no more rows than there are links.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while before != (now := _fingerprint(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        larger = both.join(least, "high").filter("low >= high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(smaller.union(least).distinct(), "links")
    nodes = edges.filter("high != low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
