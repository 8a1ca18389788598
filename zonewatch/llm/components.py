"""Connected components of a graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.common import materialize


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest among them and the node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = edges.join(least, "a")
    if larger_only:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every node of ``edges``.

    ``edges`` has the columns ``a`` and ``b``, in any direction; edges from a
    node to itself are left out.  Two steps take turns until nothing changes:
    every node ties its larger neighbours to its smallest one, then its smaller
    neighbours.  Chains shrink by half or more each time, and no step holds a
    node's neighbours together.
    """
    current = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "components"
    )
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_smallest(both, larger_only=True)
        current = materialize(_toward_smallest(large, larger_only=False), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("id")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
