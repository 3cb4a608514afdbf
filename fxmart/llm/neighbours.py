"""Approximate nearest neighbours by a permutation index.

A vector is represented by the pivots nearest to it, in order. Each pivot has an
inverted file of the vectors that list it, with its rank there. A query walks the
files of its own nearest pivots and adds up how well the ranks agree, which gives
the footrule distance between the two orders. The vectors with the least
distance are then ranked by their true inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import tables

# Pivots, and how many of them represent a vector.
PIVOTS, LISTED = 512, 48

# The share of a block's vectors, nearest by footrule distance, whose inner product with a query is computed.
# Random vectors of 64 numbers form no clusters and need this much to find over 95 % of the true neighbours.
RERANKED = 0.25

# Vectors whose order agrees with the query's at least so far (1: the same order) are always compared in full,
# whatever their number: a large group of near copies has almost one order, which can't rank its members.
ALIKE = 0.5

# Vectors and queries that meet in one task. A vector is sent once for each block of queries.
VECTOR_BLOCK, QUERY_BLOCK = 10_000, 20_000


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): vectors that have a direction, with all their numbers known and finite."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull())
    return kept.where(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """The ``listed`` nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]


class InvertedFiles:
    """For each pivot, the vectors that list it and its rank with them."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, listed: int):
        self.vectors, self.pivots, self.listed = vectors, pivots, min(listed, len(pivots))
        self.longest = np.linalg.norm(vectors, axis=1).max()
        order = pivot_ranks(vectors, pivots, self.listed)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.vector, self.rank = by_pivot // self.listed, (by_pivot % self.listed).astype(np.int32)
        self.bounds = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def near(self, order: np.ndarray, least: int) -> np.ndarray:
        """The vectors with the least footrule distance to a pivot order: ``least`` or more, with all ties and all that are alike.

        A pivot that is not listed has the rank after the last. Then each pivot that both
        list brings the orders closer by twice what its worse rank leaves to that.
        """
        closer = np.zeros(len(self.vectors), np.int32)
        for rank, pivot in enumerate(order):
            file = slice(self.bounds[pivot], self.bounds[pivot + 1])
            closer[self.vector[file]] += self.listed - np.maximum(self.rank[file], rank)  # a vector is in a file once
        last = len(closer) - min(least, len(closer))
        same = self.listed * (self.listed + 1) // 2
        return np.flatnonzero(closer >= min(np.partition(closer, last)[last], ALIKE * same))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, reranked: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ``k`` best of its near vectors and their inner products, best first, ties to the first vector.

        own: the place of each query among the vectors, which is left out; -1 if it is not there.
        """
        least = max(k + 1, math.ceil(reranked * len(self.vectors)))
        for query, self_at, order in zip(queries, own, pivot_ranks(queries, self.pivots, self.listed)):
            near = self.near(order, least)
            near = near[near != self_at]
            scores = self.vectors[near] @ query
            if len(near) > k:
                # Matrix products can round equal rows differently: whatever comes close to the last place is added up anew.
                last = np.partition(scores, -k)[-k]
                near = near[~(scores < last - 1e-9 * self.longest * np.linalg.norm(query))]
            scores = (self.vectors[near] * query).sum(axis=1)
            best = np.lexsort((near, -scores))[:k]
            yield near[best], scores[best]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS, listed: int = LISTED, reranked: float = RERANKED
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query by inner product, without itself.

    vectors and queries: vec_id and embedding (an array of numbers, of one length
    throughout); other columns are not used. Null vectors, zero vectors and those
    with null or non-finite numbers take no part, nor do rows without a vec_id.
    Ties go to the smaller vec_id; a vec_id that is repeated counts once. The
    pivots are a fixed number of vectors, those whose hashed ids are least.
    """
    vectors = tables.written(usable(vectors).dropDuplicates(["vec_id"]), "vectors")
    queries = tables.written(usable(queries).dropDuplicates(["vec_id"]), "queries")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    chosen = vectors.sparkSession.sparkContext.broadcast(np.array([r[0] for r in chosen]))
    parts, query_parts = (1 + t.count() // size for t, size in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK)))

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("vec_id")
            ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
            own = np.where(ids[at] == query_ids, at, -1)
            files = InvertedFiles(np.stack(vectors["vector"]), chosen.value, listed)
            results = files.search(np.stack(queries["vector"]), own, k, reranked)
            found = [pd.DataFrame({"query_id": q, "vec_id": ids[near], "score": scores}) for q, (near, scores) in zip(query_ids, results)]
        return pd.concat(found)

    def blocks(table: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)).cast("array<long>"))
        )

    left = blocks(queries, "query_part", query_parts, "part", parts).groupBy("part", "query_part")
    right = blocks(vectors, "part", parts, "query_part", query_parts).groupBy("part", "query_part")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    # A query has k rows from each block at most.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "found"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")


def neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors to every twentieth one."""
    vectors = tables.read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
