"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewatch.session import run_dir

#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts that travel to Python at once.
TEXTS_AT_ONCE = 1_000

#: Rows that one slice of a large group holds when running sums are taken.
ROWS_PER_SLICE = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python in small batches from now on.

    Spark sends 10,000 at a time, and both sides hold a batch in several copies:
    with whole texts these take more memory than the work itself.
    """
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > TEXTS_AT_ONCE:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Cuts the lineage: what follows can read the rows again, or lose executors,
    without computing them anew.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A number in (0, 1) that only the values of ``columns`` decide."""
    top_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double")
    return (top_bits + F.lit(0.5)) / F.lit(float(1 << 53))


def with_running_sum(
    df: DataFrame, group: list[str], place: str, ties: list[str], value: Column, slices: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are ordered by ``place`` (a number in [0, 1), spread about
    evenly), then by ``ties``.  A group is cut into ``slices`` equal ranges of
    ``place``; sums are taken over slices first and inside each slice next, so
    a group that holds most of the table still spreads over many tasks.
    ``df`` is read twice: pass a materialized table.  Group columns must not
    be null.
    """
    cut = df.withColumn("_slice", F.floor(F.col(place) * slices).cast("long"))
    keys = [*group, "_slice"]
    totals = cut.groupBy(*keys).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(offsets, keys)
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_slice", "_offset")
    )
