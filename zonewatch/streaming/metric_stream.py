"""Streaming jobs over the metrics topic and the metric event log.

* ``start_decoder``        -- raw messages -> typed events, undecodable ones to quarantine.
* ``start_window_metrics`` -- decoded events -> watermarked sliding windows -> window table.
* ``start_distinct_requests`` -- running per-run event count and distinct-request sketch.

All use checkpoints, so a restarted query resumes after the last committed
batch, and idempotent per-batch writes, so a batch replayed after a failure
replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonewatch.operators.windows import SLIDE_S, WATERMARK, WINDOW_S, window_aggregates, window_measures
from zonewatch.operators.wire import decode_metric_messages
from zonewatch.sources.sinks import write_batch
from zonewatch.streaming import window_store


def _trigger(writer, available_now: bool, processing_time: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def start_decoder(wire_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                  processing_time: str = "10 seconds") -> StreamingQuery:
    """Decode each micro-batch into ``<out_dir>/decoded`` and ``<out_dir>/quarantine``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = decode_metric_messages(batch)
            write_batch(good, f"{out_dir}/decoded", batch_id)
            write_batch(bad, f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    writer = wire_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def windowed_metrics(decoded_stream: DataFrame, width_s: int = WINDOW_S, slide_s: int = SLIDE_S,
                     watermark: str = WATERMARK, run: str = "live") -> DataFrame:
    """Watermarked sliding-window metrics of a decoded event stream.

    Rows older than the watermark still count while their windows are open;
    rows for windows already closed are dropped by Spark's state eviction.
    """
    agg = (
        decoded_stream.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", f"{width_s} seconds", f"{slide_s} seconds"))
        .agg(*window_aggregates(F.col("outcome"), F.col("latencia_ms")))
        .withColumn("window_start", F.col("window.start"))
        .withColumn("window_end", F.col("window.end"))
    )
    return window_measures(agg, []).withColumn("escenario", F.lit(run))


def start_window_metrics(wire_stream: DataFrame, table_dir: str, checkpoint_dir: str, clock=None,
                         available_now: bool = True, processing_time: str = "10 seconds",
                         run: str = "live") -> StreamingQuery:
    """The stream job: decode, watermark, window, and upsert changed windows (update mode)."""
    decoded, _ = decode_metric_messages(wire_stream)
    metrics = windowed_metrics(decoded, run=run)
    window_store.ensure_table(wire_stream.sparkSession, table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        window_store.upsert_batch(window_store.with_ingest_time(batch, clock), batch_id, table_dir)

    writer = (
        metrics.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


def start_distinct_requests(events_stream: DataFrame, out_dir: str, checkpoint_dir: str, rsd: float = 0.01,
                            available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Running per-run event count and HyperLogLog++ estimate of distinct request ids.

    The sketch is merged across micro-batches in the state store; each batch
    writes the complete current result to its own folder.
    """
    req = F.when(F.col("id").isNotNull() & (F.col("id") != F.lit("")), F.col("id"))
    agg = events_stream.groupBy("escenario").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(req, rsd).cast("double").alias("requests_estimate"),
    )
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: write_batch(df, out_dir, bid))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_latest_batch(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The rows of the highest batch written to ``out_dir`` (complete-mode results)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(full).parquet(out_dir)
    last = df.agg(F.max("batch_id").alias("b"))
    return df.join(last, df["batch_id"] == last["b"], "left_semi").drop("batch_id")
