"""The window table: stored window metric rows keyed by ``doc_id``.

Each micro-batch is written whole to its own ``batch_id=<n>`` folder, replacing
an earlier attempt of the same batch, so a replay after a failure writes the
same files again instead of adding rows.  Readers resolve the table to one row
per ``doc_id`` (latest ``ingested_at``, then larger run, then later batch), a
merge that does not depend on arrival order.  ``compact`` folds the batches
into one snapshot when the folder grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonewatch.functions.timefmt import utc_iso_text
from zonewatch.operators.windows import latest_windows
from zonewatch.sources.sinks import write_batch
from zonewatch.sources.tables import WINDOW_DOCS_SCHEMA

STORED_SCHEMA = T.StructType(list(WINDOW_DOCS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


def ensure_table(spark: SparkSession, table_dir: str) -> None:
    """Create an empty table (schema only) so readers work before the first batch."""
    empty = spark.createDataFrame([], WINDOW_DOCS_SCHEMA)
    empty.write.mode("ignore").parquet(f"{table_dir}/batch_id=-1")


def upsert_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one micro-batch of window rows idempotently; empty batches are skipped."""
    rows = batch.select(*[f.name for f in WINDOW_DOCS_SCHEMA.fields]).persist()
    try:
        write_batch(rows, table_dir, batch_id)
    finally:
        rows.unpersist()


def read_window_table(spark: SparkSession, table_dir: str, per_run: bool = False) -> DataFrame:
    """The window table resolved to one row per ``doc_id``, or per run and ``doc_id``."""
    raw = spark.read.schema(STORED_SCHEMA).parquet(table_dir)
    return latest_windows(raw, extra_order=["batch_id"], per_run=per_run)


def compact(spark: SparkSession, table_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the resolved table to ``snapshot_dir`` and return it."""
    read_window_table(spark, table_dir).write.parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)


def start_upsert(docs_stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                 processing_time: str = "10 seconds") -> StreamingQuery:
    """Stream window rows into the window table."""
    ensure_table(docs_stream.sparkSession, table_dir)
    writer = (
        docs_stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def with_ingest_time(df: DataFrame, clock=None) -> DataFrame:
    """Stamp rows with their write time as ISO-8601 UTC text."""
    ts = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn("ingested_at", utc_iso_text(ts))
