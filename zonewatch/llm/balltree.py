"""Exact search for the largest inner products.

Candidates are dealt out to shards and every shard builds a ball tree.  A block
of queries goes down the tree together: for a ball with centre ``c`` and radius
``r`` no vector inside can score more than ``q.c + |q| r``, so each query takes
the child with the larger bound first and leaves out every ball whose bound is
below its k-th best score so far.  That score is shared: a first pass over one
shard gives every query a k-th score, which all shards start from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewatch.llm.common import materialize, read_table

LEAF = 256
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192

FOUND_SCHEMA = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    width = max(width, int(lengths.max(initial=0)))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class BallTree:
    """A ball tree over ``vectors`` (rows), which ``ids`` name."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centre = vectors.mean(axis=0)
        spread = vectors - self.centre
        self.radius = math.sqrt((spread * spread).sum(axis=1).max())
        self.children: list[BallTree] = []
        if len(ids) > LEAF and self.radius > 0:
            # Split at the median along the line from the farthest vector to the one farthest from it.
            one = vectors[np.argmax((spread * spread).sum(axis=1))]
            other = vectors[np.argmax(((vectors - one) ** 2).sum(axis=1))]
            order = np.argsort(vectors @ (one - other), kind="stable")
            half = len(order) // 2
            self.children = [BallTree(ids[part], vectors[part]) for part in (order[:half], order[half:])]


class Search:
    """The best ``k`` candidates of a block of queries; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.sqrt((queries * queries).sum(axis=1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.least = least.copy()

    def bound(self, tree: BallTree, rows: np.ndarray) -> np.ndarray:
        # The last term covers what rounding can take from the bound.
        reach = self.norms[rows] * tree.radius
        middle = self.queries[rows] @ tree.centre
        return middle + reach + 1e-9 * (np.abs(middle) + reach + 1)

    def visit(self, tree: BallTree, rows: np.ndarray) -> None:
        rows = rows[self.bound(tree, rows) >= self.least[rows]]
        if not len(rows):
            return
        if not tree.children:
            self.scan(tree, rows)
            return
        left, right = tree.children
        left_first = self.bound(left, rows) >= self.bound(right, rows)
        self.visit(left, rows[left_first])
        self.visit(right, rows[~left_first])
        self.visit(right, rows[left_first])
        self.visit(left, rows[~left_first])

    def scan(self, leaf: BallTree, rows: np.ndarray) -> None:
        new = self.queries[rows] @ leaf.vectors.T
        new[leaf.ids[None, :] == self.ids[rows, None]] = -np.inf
        scores = np.concatenate([self.scores[rows], new], axis=1)
        ids = np.concatenate([self.found[rows], np.broadcast_to(leaf.ids, new.shape)], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[rows] = scores = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(ids, best, 1)
        self.least[rows] = np.maximum(self.least[rows], scores[:, -1])


def _one_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows that share an id, the one with the smallest vector."""
    order = np.lexsort((*vectors.T[::-1], ids))
    ids = ids[order]
    first = np.r_[True, ids[1:] != ids[:-1]][:len(ids)]
    return ids[first], vectors[order][first]


def _search_group(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            width = max(matrix(queries["vector"]).shape[1], matrix(candidates["vector"]).shape[1])
            least = queries["least"].to_numpy().astype(float)
            q_ids, packed = _one_per_id(
                queries["vec_id"].to_numpy(), np.c_[matrix(queries["vector"], width), least]
            )
            tree = BallTree(*_one_per_id(candidates["vec_id"].to_numpy(), matrix(candidates["vector"], width)))
            search = Search(q_ids, np.ascontiguousarray(packed[:, :-1]), packed[:, -1], k)
            search.visit(tree, np.arange(len(q_ids)))
            kept = (search.scores > -np.inf) & (search.scores >= search.least[:, None])
            row, _ = np.nonzero(kept)
            found = {"query_id": q_ids[row], "vec_id": search.found[kept], "score": search.scores[kept]}
        return pa.table({
            name: pa.array(np.asarray(found[name]).astype(np.int64), pa.int64()) for name in ("query_id", "vec_id", "score")
        })

    return search


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers);
    a query is no candidate for itself.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties by the smaller ``vec_id``; a query with fewer
    candidates gets them all, and one without candidates no row.  Vectors that
    are null or hold null or non-finite components take no part; shorter vectors
    count as filled up with zeros; of rows sharing a ``vec_id`` the smallest
    vector counts; other columns are left out.  Scores are exact below 2**53.

    The work is queries times candidates at worst; it is cut into (block of
    queries, shard of candidates) pairs of bounded size.
    """
    wanted = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector")]
    ready = materialize(candidates.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(*wanted), "balltree")
    asked = materialize(queries.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(*wanted), "balltree")
    shards = max(1, math.ceil(ready.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    place = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    dealt = ready.withColumn("shard", place(shards, 0)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    blocked = asked.withColumn("block", place(blocks, 1))

    def search(rows: DataFrame, against: DataFrame) -> DataFrame:
        return rows.groupBy("shard", "block").cogroup(against.groupBy("shard", "block")).applyInArrow(
            _search_group(k), FOUND_SCHEMA
        )

    first = search(
        blocked.withColumn("least", F.lit(-(1 << 62))).withColumn("shard", F.lit(0)), dealt.where("shard = 0")
    )
    if shards > 1:
        first = materialize(first, "balltree")
        reached = first.groupBy("query_id").agg(F.min("score").alias("_kth"), F.count("*").alias("_n")).where(F.col("_n") >= k)
        informed = blocked.join(reached, F.col("vec_id") == F.col("query_id"), "left").select(
            "vec_id", "vector", "block", F.coalesce("_kth", F.lit(-(1 << 62))).alias("least"),
            F.explode(F.sequence(F.lit(1), F.lit(shards - 1))).alias("shard"),
        )
        first = first.unionByName(search(informed, dealt.where("shard > 0")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five best matches of every 50th vector, on components scaled by 256 and rounded down."""
    table = read_table(spark, data_dir, "embeddings")
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("double"))
    vectors = table.where(usable(F.col("embedding"))).select("vec_id", scaled.alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % every == 0), vectors, k)
