"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.session import cut_lineage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)`` that is not the smallest of its component.

    ``component`` is the smallest node reachable.  Each pass hangs every node's larger
    neighbours, then its smaller ones, on its smallest neighbour, until only stars are
    left; the number of passes grows with the logarithm of the longest chain.  Minima are
    aggregated before the shuffle, so a node with very many links needs no task of its own.
    """
    ordered = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    pairs = cut_lineage(spark, ordered.where("hi <> lo").distinct(), "components")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = state
        pairs = cut_lineage(spark, _hang_smaller(_hang_larger(pairs)), "components")


def _hang_larger(pairs: DataFrame) -> DataFrame:
    either = pairs.union(pairs.select("lo", "hi")).toDF("node", "other")
    least = either.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("lo"), F.least("node", "least").alias("least"))
    return pairs.join(least, "lo").select("hi", F.col("least").alias("lo")).distinct()


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = pairs.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least).distinct()
