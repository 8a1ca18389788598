"""Window metric jobs: batch windows over the event log, the stream job over the
metrics topic, the stored window table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.functions.numeric import round_half_up
from zonewatch.functions.timefmt import epoch_to_timestamp, utc_iso_text
from zonewatch.operators import reports as R
from zonewatch.operators import windows as W
from zonewatch.operators import wire
from zonewatch.session import run_dir, use_utc
from zonewatch.sources.sinks import keyed_json, write_report_csv
from zonewatch.sources.tables import METRIC_EVENTS_SCHEMA, read_table
from zonewatch.streaming import event_log, metric_stream, window_store
from zonewatch.streaming.sources import stream_table

DECODED_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    *[f for f in METRIC_EVENTS_SCHEMA.fields if f.name not in ("seq", "escenario")],
    T.StructField("event_time", T.TimestampType()),
])

# Ingestion clock used when none is given, so repeated runs stamp the same times.
DEFAULT_INGEST_CLOCK = "2026-04-01T00:00:00Z"


def window_metrics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-second windows every 30 seconds per run over the metric event log."""
    use_utc(spark)
    return W.window_metrics_batch(read_table(spark, data_dir, "metric_events"))


def upsert_windows(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                   checkpoint_dir: str | None = None) -> DataFrame:
    """Stream stored window documents into one window table keyed by ``doc_id``;
    returns the resolved table (latest write per document)."""
    use_utc(spark)
    base = run_dir(spark, "window_table")
    table_dir = table_dir or f"{base}/table"
    q = window_store.start_upsert(stream_table(spark, data_dir, "window_docs"), table_dir,
                                  checkpoint_dir or f"{base}/checkpoint")
    q.awaitTermination()
    return window_store.read_window_table(spark, table_dir)


def export_windows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each run's window rows, ordered by window end, as a CSV report with the
    fixed thirteen-column order; returns the exported rows."""
    use_utc(spark)
    rows = W.export_columns(read_table(spark, data_dir, "window_docs"))
    write_report_csv(rows, output_dir or run_dir(spark, "window_reports"), per_run="escenario", order_by=["window_end"])
    return rows.orderBy("escenario", "window_end")


def freshness_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Seconds from window end to the write of each stored window row (2 dp);
    also written as one CSV per run with header window_end, ingested_at, viz_latency_s."""
    use_utc(spark)
    fresh = W.freshness(read_table(spark, data_dir, "window_docs")).select(
        "escenario", "doc_id", "window_end", "ingested_at", round_half_up(F.col("lag_s"), 2).alias("viz_latency_s")
    )
    write_report_csv(fresh.drop("doc_id"), output_dir or run_dir(spark, "freshness"), per_run="escenario",
                     order_by=["window_end"])
    return fresh


def freshness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, median, p95 and max of freshness per run."""
    use_utc(spark)
    return R.freshness_summary(W.freshness(read_table(spark, data_dir, "window_docs")))


def dashboard_panels(spark: SparkSession, data_dir: str, width_s: int = 300, since: str | None = None,
                     until: str | None = None) -> DataFrame:
    """Dashboard series: stored windows in five-minute buckets of window end, over all time or a range of it."""
    use_utc(spark)
    return W.dashboard_panels(read_table(spark, data_dir, "window_docs"), width_s, since, until)


def dashboard_recent(spark: SparkSession, data_dir: str, last_s: int = 1800, width_s: int = 60) -> DataFrame:
    """What the dashboard shows when opened: the last half hour of each run in one-minute buckets."""
    use_utc(spark)
    return W.recent_panels(read_table(spark, data_dir, "window_docs"), last_s, width_s)


def decode_metric_messages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the metrics topic, decode messages into typed events and quarantine
    undecodable ones; returns the decoded events."""
    use_utc(spark)
    base = output_dir or run_dir(spark, "decoded_metrics")
    spark.createDataFrame([], DECODED_SCHEMA).write.mode("ignore").parquet(f"{base}/decoded/batch_id=-1")
    q = metric_stream.start_decoder(stream_table(spark, data_dir, "metric_wire"), base, f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(DECODED_SCHEMA).parquet(f"{base}/decoded").select(*wire.DECODED_COLUMNS)


def late_events(spark: SparkSession, data_dir: str, delay_s: float = 120.0) -> DataFrame:
    """Metric messages whose event time trails the stream's progress by more than
    the watermark delay."""
    use_utc(spark)
    decoded, _ = wire.decode_metric_messages(read_table(spark, data_dir, "metric_wire"))
    return wire.late_events(decoded, delay_s)


def event_log_ingest(spark: SparkSession, data_dir: str, now: str = DEFAULT_INGEST_CLOCK,
                     log_dir: str | None = None, topic_dir: str | None = None) -> DataFrame:
    """Append posted metric events to the event log (one partition per run) and
    forward each, stamped with its UTC event time, as keyed JSON to the metrics topic.

    Each call appends under a new ingestion folder, so a new run never deletes
    an earlier one.
    """
    use_utc(spark)
    events = read_table(spark, data_dir, "metric_events")
    stamped = events.withColumn(
        "event_time", F.coalesce(epoch_to_timestamp(F.col("ts")), F.lit(now).cast("timestamp"))
    )
    base = run_dir(spark, "event_log")
    stamped.write.mode("append").partitionBy("escenario").parquet(log_dir or f"{base}/log")
    msg_cols = [c for c in stamped.columns if c not in ("seq", "escenario", "event_time")]
    forward = stamped.select(*msg_cols, utc_iso_text(F.col("event_time")).alias("event_time"))
    keyed_json(forward, "id", msg_cols + ["event_time"]).write.mode("append").option("compression", "gzip").json(topic_dir or f"{base}/topic")
    return stamped


def event_log_replay(spark: SparkSession, data_dir: str, log_dir: str | None = None, run: str | None = None) -> DataFrame:
    """Read the stored event log back and replay each distinct event once, in event-time
    order within its run; one run can be replayed alone.

    Without ``log_dir`` the event table is ingested first.
    """
    use_utc(spark)
    if log_dir is None:
        log_dir = f"{run_dir(spark, 'event_log')}/log"
        event_log_ingest(spark, data_dir, log_dir=log_dir)
    return event_log.replay(event_log.read_event_log(spark, log_dir, run))


def repair_windows(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Compare every stored window with the one recomputed from the event log, and write a
    table in which recomputed rows replace missing and different ones."""
    use_utc(spark)
    log = W.window_metrics_batch(read_table(spark, data_dir, "metric_events")).persist()
    stored = read_table(spark, data_dir, "window_docs")
    compared = W.compare_windows(log, stored).checkpoint()
    repaired = W.repaired_windows(log.withColumn("ingested_at", utc_iso_text(F.current_timestamp())), stored, compared)
    repaired.write.parquet(table_dir or run_dir(spark, "repaired_windows"))
    log.unpersist()
    return compared


def window_metrics_stream(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                          checkpoint_dir: str | None = None, clock: str | None = DEFAULT_INGEST_CLOCK) -> DataFrame:
    """The stream job over the metrics topic: decode, two-minute watermark,
    60-second windows every 30 seconds, upserted per window; returns the table."""
    use_utc(spark)
    base = run_dir(spark, "window_stream")
    table_dir = table_dir or f"{base}/table"
    q = metric_stream.start_window_metrics(stream_table(spark, data_dir, "metric_wire"), table_dir,
                                           checkpoint_dir or f"{base}/checkpoint", clock=clock)
    q.awaitTermination()
    return window_store.read_window_table(spark, table_dir)


def distinct_requests_approx(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per run, exact event count and approximate distinct requests, computed on the
    event log read as a stream."""
    use_utc(spark)
    base = output_dir or run_dir(spark, "distinct_requests")
    schema = T.StructType([T.StructField("escenario", T.StringType()), T.StructField("events", T.LongType()),
                           T.StructField("requests_estimate", T.DoubleType())])
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{base}/out/batch_id=-1")
    q = metric_stream.start_distinct_requests(stream_table(spark, data_dir, "metric_events"), f"{base}/out",
                                              f"{base}/checkpoint")
    q.awaitTermination()
    return metric_stream.read_latest_batch(spark, f"{base}/out", schema)
