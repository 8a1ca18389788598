"""Deal documents out to shards on a consistent-hash ring with bounded loads.

The ring is cut into equal cells.  Every shard owns the cells before its
virtual nodes, and a document belongs to the cell that its text hashes to, so
equal texts lie together.  A shard takes its own cells until it is full; what
no longer fits continues clockwise to the next shard with room.  Loads are
decided per cell from one count per cell, and only a cell at the edge of a full
shard is split.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.llm.common import ROWS_PER_SLICE, materialize, read_table, unit_hash, with_running_sum

CELLS = 1 << 14

PLAN_SCHEMA = T.StructType([
    T.StructField("_cell", T.LongType()), T.StructField("_from", T.LongType()), T.StructField("_to", T.LongType()),
    T.StructField("shard", T.IntegerType()), T.StructField("_base", T.LongType()),
])


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """The virtual nodes as (cell, shard), in clockwise order."""
    def cell(shard: int, replica: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % CELLS

    return sorted((cell(s, r), s) for s in range(shards) for r in range(virtual_nodes))


def fill_ring(counts: dict[int, int], shards: int, virtual_nodes: int = 64) -> list[tuple[int, int, int, int, int]]:
    """Share the rows of each cell out to shards whose row counts differ by one at most.

    ``counts`` has the rows per non-empty cell.  Returns (cell, from, to, shard,
    base): the rows of the cell from rank ``from`` up to ``to`` go to ``shard``,
    where they take the places from ``base`` on.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    nodes = ring(shards, virtual_nodes)
    cells = [c for c, _ in nodes]
    plan, waiting = [], []

    def take(cell: int, start: int, stop: int, shard: int) -> int:
        n = min(stop - start, room[shard] - filled[shard])
        if n:
            plan.append((cell, start, start + n, shard, filled[shard]))
            filled[shard] += n
        return start + n

    # Large cells first, so that a large group of equal texts is not what gets split.
    for cell in sorted(counts, key=lambda c: (-counts[c], c)):
        at = bisect.bisect_left(cells, cell) % len(nodes)
        start = take(cell, 0, counts[cell], nodes[at][1])
        if start < counts[cell]:
            waiting.append((cell, start, at))
    for cell, start, at in waiting:
        while start < counts[cell]:
            at = (at + 1) % len(nodes)
            start = take(cell, start, counts[cell], nodes[at][1])
    return plan


def deal_to_shards(df: DataFrame, key: Column, shards: int, virtual_nodes: int = 64) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    ``df`` needs a ``doc_id`` and must be cheap to read twice (materialized);
    rows with an equal ``key`` stay in one shard unless it is full.  Shards'
    row counts differ by one at most.  Columns ``shard`` and ``slot`` that
    ``df`` has already are replaced.
    """
    placed = df.drop("shard", "slot").withColumn(
        "_cell", F.floor(unit_hash(key) * CELLS).cast("long")
    ).withColumn("_place", unit_hash("doc_id", seed=1))
    # At most CELLS rows, whatever the size of the table.
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    spark = df.sparkSession
    sizes = spark.createDataFrame(list(counts.items()) or [(0, 0)], "_cell long, _rows long")
    plan = spark.createDataFrame(fill_ring(counts, shards, virtual_nodes), PLAN_SCHEMA)
    ranked = with_running_sum(
        placed.join(F.broadcast(sizes), "_cell"), ["_cell"], "_place", ["doc_id"], F.lit(1),
        F.ceil(F.col("_rows") / ROWS_PER_SLICE), "_rank",
    )
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (
        ranked.alias("r").join(F.broadcast(plan.withColumnRenamed("_cell", "_in")), (F.col("_cell") == F.col("_in")) & inside)
        .withColumn("slot", F.col("_base") + F.col("_rank") - F.col("_from"))
        .drop("_cell", "_in", "_place", "_rows", "_rank", "_from", "_to", "_base")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """A shard and a slot for every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8, the length of a length-prefixed
    record.  A null text has no bytes and lies with the empty texts.  Equal
    rows get slots of their own; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
    )
    return deal_to_shards(materialize(slim, "sharding"), F.col("_text"), shards).drop("_text")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's place in 24 shards of equal row counts."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
