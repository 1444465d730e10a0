"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of an edge.

    ``edges`` has the integer columns ``a`` and ``b``. Every round links each
    node's larger neighbours, then its smaller ones, to the smallest of them,
    which halves path lengths and ends with stars. The rounds end when nothing
    changes; each is checkpointed, so a lost executor costs at most one round.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("least"))

    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where("u != v").distinct().checkpoint()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.col("u").cast("decimal(38,0)")),
                               F.sum(F.col("v").cast("decimal(38,0)"))).first())

    stars = linked(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    seen = None
    while seen != (seen := state(stars)):
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = smallest(both).select("u", F.least("u", "least").alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"),
                                                             F.col("least").alias("v"))
        larger = linked(larger)
        least = smallest(larger)
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        stars = linked(smaller.unionAll(least.select("u", F.col("least").alias("v"))))
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.unionAll(roots)
