"""Approximate search for the largest inner products by pivot permutations.

A vector is represented by the order of its nearest pivots.  Every shard posts
its vectors in one inverted file per pivot, with the pivot's place in their
order.  A query reads the files of its own nearest pivots and sums how well the
places agree, which ranks the shard's vectors by (truncated) footrule distance;
the closest share of them is ranked again by the exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewatch.llm.balltree import matrix, usable
from zonewatch.llm.common import materialize, read_table

#: Pivots, a bounded sample of the vectors.
PIVOTS = 256
#: Nearest pivots that represent a vector.
PREFIX = 64
#: What is ranked again: this share of a shard, and this many vectors for each neighbour wanted.
RERANKED, PER_NEIGHBOUR = 0.2, 10
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192

FOUND_SCHEMA = "query_id long, vec_id long, score double"


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The nearest ``prefix`` pivots of each vector, nearest first."""
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :prefix]


class PermutationIndex:
    """Inverted files of one shard: for each pivot, who has it among its nearest, and where."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.prefix = min(prefix, len(pivots))
        order = pivot_order(vectors, pivots, self.prefix)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        rows, places = np.divmod(by_pivot, self.prefix)
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))
        self.files = list(zip(np.split(rows, ends[:-1]), np.split(places.astype(np.int32), ends[:-1]), strict=True))

    def closest(self, own: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` rows with the smallest footrule distance to the pivot order ``own``.

        With a pivot that one side lacks counted at place ``prefix``, the
        distance falls by twice ``prefix - max(places)`` for each shared pivot.
        """
        agreement = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(own):
            rows, places = self.files[pivot]
            agreement[rows] += self.prefix - np.maximum(places, place)
        return np.argpartition(-agreement, n - 1)[:n] if n < len(agreement) else np.arange(len(agreement))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id and the ids and scores of the ``k`` best found."""
        n = math.ceil(RERANKED * len(self.ids)) + PER_NEIGHBOUR * k
        for query_id, query, own in zip(query_ids, queries, pivot_order(queries, self.pivots, self.prefix), strict=True):
            near = self.closest(own, n)
            near = near[self.ids[near] != query_id]
            scores = (self.vectors[near] * query).sum(axis=1)
            best = np.lexsort((self.ids[near], -scores))[:k]
            yield query_id, self.ids[near][best], scores[best]


def nearest_by_permutation(
    queries: DataFrame, candidates: DataFrame, k: int, pivots: int = PIVOTS, prefix: int = PREFIX,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """About the ``k`` candidates with the largest inner product for every query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of numbers); a query
    is no candidate for itself.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (exact), ties by the smaller ``vec_id``.  Null and
    zero vectors and such with null or non-finite components take no part;
    shorter vectors count as filled up with zeros; rows that share a ``vec_id``
    count once, with the smallest of their vectors in array order; other columns
    are left out.  All vectors are indexed;
    only the pivots are a sample (the ``pivots`` vectors with the smallest hash
    of their id).
    """
    def ready(df: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        some = F.exists(vector, lambda x: x != 0)
        rows = df.where(F.col("vec_id").isNotNull() & usable(vector) & some)
        return materialize(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("vector")), "permutation")

    candidates, queries = ready(candidates), ready(queries)
    drawn = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()
    if not len(drawn):
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = matrix(drawn["vector"])
    centres /= np.sqrt((centres * centres).sum(axis=1, keepdims=True))
    shared = candidates.sparkSession.sparkContext.broadcast(centres)

    shards = max(1, math.ceil(candidates.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    place = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            own, others = matrix(asked["vector"]), matrix(held["vector"])
            width = max(own.shape[1], others.shape[1], shared.value.shape[1])
            own, others, centres = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (own, others, shared.value))
            index = PermutationIndex(held["vec_id"].to_numpy(), others, centres, prefix)
            found = list(index.search(asked["vec_id"].to_numpy(), own, k))
        joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return pa.table({
            "query_id": joined([np.full(len(ids), query) for query, ids, _ in found], np.int64),
            "vec_id": joined([ids for _, ids, _ in found], np.int64),
            "score": joined([scores for _, _, scores in found], np.float64),
        })

    found = (
        queries.withColumn("block", place(blocks, 1)).withColumn("shard", every(shards)).groupBy("shard", "block")
        .cogroup(candidates.withColumn("shard", place(shards, 0)).withColumn("block", every(blocks)).groupBy("shard", "block"))
        .applyInArrow(search, FOUND_SCHEMA)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def similar_vectors(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """About the twenty nearest vectors of every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_by_permutation(vectors.where(F.col("vec_id") % every == 0), vectors, k)
