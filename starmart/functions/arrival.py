"""Applying requests in arrival order when each may claim two unique keys.

Processing requests one by one, a request is accepted unless an earlier accepted
request already holds one of its two keys. The same set is found in rounds of
set operations: a remaining request that comes first (lowest ``seq``) on both of
its keys must be accepted; every remaining request sharing a key with one just
accepted comes later on that key and is refused. Each round accepts at least the
earliest remaining request, so the loop ends; the number of rounds is the length
of the longest chain of conflicts, usually one or two.

Each round's remaining set is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_come(candidates: DataFrame, key1: str, key2: str, order: str = "seq") -> DataFrame:
    """The candidates accepted in order of ``order`` under uniqueness of ``key1`` and ``key2``.

    Candidate keys must be non-NULL and ``order`` unique.
    """
    remaining = candidates
    accepted: DataFrame | None = None
    while True:
        first1 = remaining.groupBy(key1).agg(F.min(order).alias("_first1"))
        first2 = remaining.groupBy(key2).agg(F.min(order).alias("_first2"))
        winners = (remaining.join(first1, key1).join(first2, key2)
                   .filter((F.col(order) == F.col("_first1")) & (F.col(order) == F.col("_first2")))
                   .drop("_first1", "_first2")).checkpoint()
        accepted = winners if accepted is None else accepted.unionByName(winners)
        remaining = (remaining.join(winners.select(key1), key1, "left_anti")
                     .join(winners.select(key2), key2, "left_anti")).checkpoint()
        if remaining.isEmpty():
            return accepted.select(*candidates.columns)
