"""Nearest neighbours by a block matrix join.

Vectors are rounded to int8 with a scale of their own.  For a tile of queries
and a block of candidates one matrix product gives all approximate inner
products, and the known rounding errors bound how far each can be off.  Pairs
whose upper bound reaches the k-th best so far are computed again in double
precision and merged into a heap per query, so the result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportsframe.llm.common import read_table, stage

TILE_QUERIES = 8_192
BLOCK_QUERIES = 2_048
TILE_VECTORS = 8_192
BLOCK_VECTORS = 1_024


class Rounded:
    """Vectors as int8 values times a scale, with the norms that bound the rounding error."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.scale = np.abs(vectors).max(axis=1) / 127
        with np.errstate(divide="ignore", invalid="ignore"):
            units = np.nan_to_num(vectors / self.scale[:, None], posinf=0, neginf=0)
        self.values = np.rint(units).astype(np.int8)
        close = self.values * self.scale[:, None]
        self.error = np.linalg.norm(vectors - close, axis=1)
        self.norm, self.close_norm = np.linalg.norm(vectors, axis=1), np.linalg.norm(close, axis=1)


def product_bounds(a: Rounded, b: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all inner products between two sets."""
    # Sums of int8 products stay exact in float32 below 2^24, that is up to 1,040 dimensions.
    kind = np.float32 if a.values.shape[1] <= 1_040 else np.float64
    near = (a.values.astype(kind) @ b.values.astype(kind).T).astype(float) * np.outer(a.scale, b.scale)
    slack = np.outer(a.error, b.norm) + np.outer(a.close_norm, b.error) + 1e-9 * np.outer(a.norm, b.norm)
    return near - slack, near + slack


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """The k nearest vectors of each query: query id, vector id, inner product; ties to smaller ids."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    rounded = Rounded(queries)
    for at in range(0, len(ids), BLOCK_VECTORS):
        own, block = ids[at:at + BLOCK_VECTORS], vectors[at:at + BLOCK_VECTORS]
        low, high = product_bounds(rounded, Rounded(block))
        same = query_ids[:, None] == own
        low[same], high[same] = -np.inf, -np.inf
        kth = np.partition(low, -k, axis=1)[:, -k] if len(own) > k else np.full(len(low), -np.inf)
        for q, heap in enumerate(heaps):
            bar = max(kth[q], heap[0][0] if len(heap) == k else -np.inf)
            left = np.flatnonzero((high[q] >= bar) & (high[q] > -np.inf))
            exact = (block[left] * queries[q]).sum(axis=1)
            for i in np.lexsort((own[left], -exact))[:k]:
                item = (float(exact[i]), -int(own[left[i]]))
                if len(heap) < k:
                    heapq.heappush(heap, item)
                elif item > heap[0]:
                    heapq.heapreplace(heap, item)
    return [(int(query_ids[q]), -i, s) for q, heap in enumerate(heaps) for s, i in heap]


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A vector with the query's own id is no candidate.  Null or zero vectors and
    ones with a null or non-finite component take no part.  Only vectors of
    equal length are compared.  An id that repeats counts once, with its
    smallest vector.  Other columns are ignored.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
        return rows.groupBy("id").agg(F.min("v").alias("v")).withColumn("size", F.size("v"))

    def tiles(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
        n = max(1, -(-df.count() // rows))
        return df.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), n

    left, n_left = tiles(stage(usable(queries), "query-vectors"), TILE_QUERIES)
    right, n_right = tiles(stage(usable(vectors), "vectors"), TILE_VECTORS)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Each query tile meets each candidate tile once, as a task of its own.
    left = left.select("id", "v", "size", F.col("tile").alias("q"), every(n_right).alias("c"))
    right = right.select("id", "v", "size", every(n_left).alias("q"), F.col("tile").alias("c"))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if not b.empty:
            ids, block = b["id"].to_numpy(), np.stack(b["v"])
            for at in range(0, len(a), BLOCK_QUERIES):
                part = a.iloc[at:at + BLOCK_QUERIES]
                found += tile_neighbours(part["id"].to_numpy(), np.stack(part["v"]), ids, block, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["size", "q", "c"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
