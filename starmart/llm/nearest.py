"""Exact top-k inner-product search with one ball tree per shard of the vectors.

Each query first searches the shard that holds it. Its k-th best score there is a
floor for the other shards, which skip every ball whose best possible score stays
below it, and raise it as they find better ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

LEAF = 128
QUERY_BLOCK = 256
SHARD_ROWS = (4096, 131_072)
QUERY_ROWS = 16_384
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Vectors split at the median of their widest direction, down to leaves."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.vectors = vectors
        #: Per node: centre, radius, first and last row, first child (None for a leaf).
        self.nodes: list[tuple] = []
        self._split(0, len(vectors))
        self.vectors = vectors[self.order]

    def _split(self, start: int, end: int) -> int:
        own = self.vectors[self.order[start:end]]
        centre = own.mean(axis=0)
        offset = own - centre
        radius = float(np.sqrt((offset * offset).sum(axis=1).max()))
        number = len(self.nodes)
        self.nodes.append((centre, radius, start, end, None))
        if end - start > LEAF and radius > 0:
            far = offset[np.argmax((offset * offset).sum(axis=1))]
            middle = (end - start) // 2
            cut = np.argpartition(offset @ far, middle)
            self.order[start:end] = self.order[start:end][cut]
            children = (self._split(start, start + middle), self._split(start + middle, end))
            self.nodes[number] = (centre, radius, start, end, children)
        return number


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, cut to the range of 64-bit integers."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)))
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0 ** 53:
        return a @ b.T
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object)
    return np.clip(whole(a) @ whole(b).T, -2 ** 63, 2 ** 63 - 1)


def search(tree: BallTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           floor: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, vector, score) of the k best vectors per query that reach its ``floor``."""
    ids = ids[tree.order]
    for at in range(0, len(queries), QUERY_BLOCK):
        block, own = queries[at:at + QUERY_BLOCK], query_ids[at:at + QUERY_BLOCK]
        norms = np.sqrt((block * block).sum(axis=1))
        least = floor[at:at + QUERY_BLOCK].astype(float)
        best: list[list[tuple[int, int]]] = [[] for _ in own]

        def bounds(node: int) -> np.ndarray:
            centre, radius = tree.nodes[node][:2]
            reach = block @ centre + norms * radius
            return reach + 1e-9 * (np.abs(reach) + norms * (radius + np.abs(centre).max()) + 1)

        top = bounds(0)
        heap = [(-float(top.max()), 0, top)]
        while heap:
            _, node, upper = heapq.heappop(heap)
            active = np.flatnonzero(upper >= least)
            if not len(active):
                continue
            _, _, start, end, children = tree.nodes[node]
            if children:
                for child in children:
                    upper = bounds(child)
                    heapq.heappush(heap, (-float(upper[active].max()), child, upper))
                continue
            scores = inner_products(block[active], tree.vectors[start:end])
            good = (scores >= least[active, None]) & (ids[start:end] != own[active, None])
            for row in np.flatnonzero(good.any(axis=1)):
                query, columns = active[row], np.flatnonzero(good[row])
                merged = best[query] + [(-int(s), int(i)) for s, i in zip(
                    scores[row, columns], ids[start:end][columns])]
                best[query] = heapq.nsmallest(k, merged)
                if len(best[query]) == k:
                    least[query] = max(least[query], -best[query][-1][0])
        for query, found in zip(own, best):
            for score, vector in found:
                yield int(query), vector, -score


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    flat = table.column("vector").combine_chunks()
    flat = flat.flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1)


def _once(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per id; of different vectors under one id the smallest by components."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
        ids, matrix = ids[order], matrix[order]
        first = np.append(True, ids[1:] != ids[:-1])
        ids, matrix = ids[first], matrix[first]
    return ids, matrix


def _found(rows: Iterator[tuple[int, int, int]]) -> pa.Table:
    columns = list(zip(*rows)) or [(), (), ()]
    names = ["query_id", "vec_id", "score"]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest integer inner product per query, itself left out.

    Components x count as floor(scale * x). ``queries`` are rows of ``vectors``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and fewer than k others give fewer rows. Vectors that are
    NULL or empty or hold a NULL or non-finite component take no part; vectors are
    compared with those of equal length only. Scores outside the 64-bit range are
    cut to it. Rows repeated under one id count once. Other columns are ignored; an empty table gives no rows.
    """
    def prepared(frame: DataFrame) -> DataFrame:
        x = F.col(vector_col).cast("array<double>")
        usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
        return (frame.where(usable & (F.size(x) > 0) & F.col(id_col).isNotNull())
                .select(F.col(id_col).cast("long").alias("vec_id"), x.alias("vector")))

    everything = prepared(vectors)
    spark = vectors.sparkSession
    count = everything.count()
    small, large = SHARD_ROWS
    shards = max(-(-count // large), min(2 * spark.sparkContext.defaultParallelism,
                                         -(-count // small)), 1)
    groups = 1 + count // (20 * QUERY_ROWS)
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    dim = F.size("vector")
    everything = everything.select("vec_id", "vector", dim.alias("dim"), shard.alias("shard"))
    asked = prepared(queries).select("vec_id", "vector", dim.alias("dim"), shard.alias("home"),
                                     group.alias("group"))

    def whole_numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, matrix = _matrix(table)
        return _once(ids, np.floor(scale * matrix))

    def at_home(_: tuple, own: pa.Table, asking: pa.Table) -> pa.Table:
        if not own.num_rows or not asking.num_rows:
            return _found(iter(()))
        (ids, matrix), (query_ids, wanted) = whole_numbers(own), whole_numbers(asking)
        floor = np.full(len(query_ids), -np.inf)
        return _found(search(BallTree(matrix), ids, wanted, query_ids, floor, k))

    def elsewhere(_: tuple, own: pa.Table, asking: pa.Table) -> pa.Table:
        if not own.num_rows or not asking.num_rows:
            return _found(iter(()))
        (ids, matrix), (query_ids, wanted) = whole_numbers(own), whole_numbers(asking)
        given, first = np.unique(asking.column("vec_id").to_numpy(), return_index=True)
        floor = asking.column("floor").to_numpy()[first][np.searchsorted(given, query_ids)]
        return _found(search(BallTree(matrix), ids, wanted, query_ids, floor, k))

    near = stored(everything.groupBy("shard", "dim").cogroup(
        asked.withColumnRenamed("home", "shard").groupBy("shard", "dim"))
        .applyInArrow(at_home, FOUND), "nearest-home")
    floors = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    known = asked.join(floors, asked["vec_id"] == floors["query_id"], "left").withColumn(
        "floor", F.when(F.col("n") == k, F.col("least").cast("double")).otherwise(float("-inf")))
    sent = (known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .where("shard != home").select("shard", "group", "dim", "vec_id", "vector", "floor"))
    held = everything.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    far = held.groupBy("shard", "group", "dim").cogroup(sent.groupBy("shard", "group", "dim")) \
        .applyInArrow(elsewhere, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (near.unionAll(far).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
