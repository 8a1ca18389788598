"""Positions of rows in large groups, numbered by many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.session import run_dir


def with_position(rows: DataFrame, group: str, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` by ``order`` (nulls first).

    Rows are dealt by ranges of ``group`` and ``order`` and numbered inside
    each range, and every range starts where the ones before it end, so a group
    that holds most rows spreads over many tasks.  The ranges are written to
    the shared folder once.  ``group`` must not be null; rows equal in
    ``order`` should be interchangeable.
    """
    spark = rows.sparkSession
    # The id of a row names its task and, in the lower bits, its place there.
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33))
    path = run_dir(spark, "ordered_rows")
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    ranges = dealt.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select(group, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # One row per group and range it touches: small enough to send around, so that the rows stay where they are.
    return dealt.join(F.broadcast(shifts), [group, "_part"]).withColumn(name, F.col("_at") + F.col("_shift")).select(*rows.columns, name)
