"""File sinks: report CSVs, per-run JSON summaries, keyed JSON messages, and
idempotent per-batch folders for streaming writes.

One-shot outputs refuse to write into an existing folder rather than replace
it; per-batch outputs replace only their own partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report_csv(df: DataFrame, path: str, per_run: str | None = None, order_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header, columns in ``df``'s order, null as an empty field.

    With ``per_run`` the rows are split into one folder per value of that
    column (``<path>/<col>=<value>/``), each sorted by ``order_by``.  Each run's
    rows are written by one task, which keeps one ordered file per run; report
    tables hold one row per window or sample, so a run's rows are bounded by
    its duration.
    """
    writer_df = df
    if per_run:
        writer_df = df.repartition(per_run)
        if order_by:
            # The run comes first, or writing by run would sort again and lose the order.
            writer_df = writer_df.sortWithinPartitions(per_run, *order_by)
        writer_df.write.option("header", True).partitionBy(per_run).csv(path)
        return
    if order_by:
        writer_df = writer_df.orderBy(*order_by)
    writer_df.coalesce(1).write.option("header", True).csv(path)


def write_json_per_run(df: DataFrame, path: str, run_col: str = "escenario") -> None:
    """One JSON summary folder per run (``<path>/<run_col>=<value>/``)."""
    df.repartition(run_col).write.partitionBy(run_col).json(path)


def read_json_per_run(spark: SparkSession, path: str, schema: T.StructType, run_col: str = "escenario") -> DataFrame:
    """Read back every per-run JSON summary; fields absent from a file read as null."""
    return spark.read.schema(schema).json(path).select(*[f.name for f in schema.fields])


def keyed_json(df: DataFrame, key: str, value_columns: list[str]) -> DataFrame:
    """Messages keyed by ``key`` with a UTF-8 JSON value of ``value_columns``.

    Null fields are left out of the JSON text.
    """
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*value_columns)).alias("value"),
    )


def write_partition(df: DataFrame, path: str, column: str, value: int, fmt: str = "parquet") -> None:
    """Write ``df`` as partition ``<path>/<column>=<value>``, replacing only that
    partition (dynamic partition overwrite), so rerunning the same step after a
    failure rewrites its own output and touches nothing else.

    An empty ``df`` writes nothing, without a separate emptiness check.
    """
    (
        df.withColumn(column, F.lit(value).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(column).format(fmt).save(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``<path>/batch_id=<id>``; a replay of the batch
    after a restart replaces its own partition.  Empty batches write nothing."""
    write_partition(df, path, "batch_id", batch_id, fmt)


BACKLOG_CSV_SCHEMA = T.StructType([
    T.StructField("t_rel", T.DoubleType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("lag_main", T.LongType()),
    T.StructField("lag_retry", T.LongType()),
    T.StructField("lag_dlq", T.LongType()),
    T.StructField("lag_total", T.LongType()),
    T.StructField("escenario", T.StringType()),
])


def read_backlog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read per-run backlog CSVs (``<path>/escenario=<run>/*.csv``) back.

    Columns bind by header name.  A missing folder reads as no samples, so a
    run without a backlog series simply has no backlog figures.
    """
    try:
        df = spark.read.option("header", True).schema(BACKLOG_CSV_SCHEMA).option("enforceSchema", False).csv(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], BACKLOG_CSV_SCHEMA)
    return df.select(*BACKLOG_CSV_SCHEMA.fieldNames())
