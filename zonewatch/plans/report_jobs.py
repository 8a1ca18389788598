"""Run summary and comparison jobs over stored windows and backlog samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.operators import backlog as B
from zonewatch.operators import reports as R
from zonewatch.operators import windows as W
from zonewatch.plans import request_jobs
from zonewatch.session import run_dir, use_utc
from zonewatch.sources.sinks import read_json_per_run, write_json_per_run, write_report_csv
from zonewatch.sources.tables import read_table
from zonewatch.streaming import window_store

SUMMARY_SCHEMA = T.StructType([
    T.StructField("escenario", T.StringType()),
    T.StructField("ventanas", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in R.SUMMARY_COLUMNS[2:8]],
    T.StructField("dlq_total", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in R.SUMMARY_COLUMNS[9:]],
])


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    docs = read_table(spark, data_dir, "window_docs")
    backlog = B.backlog_summary(B.backlog_series(B.consumer_lag(read_table(spark, data_dir, "offset_snapshots"))))
    return R.scenario_summary(docs, backlog)


def scenario_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One summary per run from its windows and backlog; written as one JSON
    summary per run and returned."""
    out = output_dir or run_dir(spark, "summaries")
    write_json_per_run(_summary(spark, data_dir), out)
    return read_json_per_run(spark, out, SUMMARY_SCHEMA)


def compare_scenarios(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read every per-run summary back, stack them ordered by run name in the
    thirteen report columns, and write the comparison CSV."""
    base = output_dir or run_dir(spark, "comparison")
    write_json_per_run(_summary(spark, data_dir), f"{base}/summaries")
    table = read_json_per_run(spark, f"{base}/summaries", SUMMARY_SCHEMA).select(*R.SUMMARY_COLUMNS)
    write_report_csv(table, f"{base}/comparison", order_by=["escenario"])
    return table.orderBy("escenario")


REPLAY_SCHEMA = T.StructType([
    SUMMARY_SCHEMA["escenario"], T.StructField("eventos", T.LongType()), *SUMMARY_SCHEMA.fields[1:9],
])


def replay_runs(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replay recorded attempts through the whole system and summarize each run.

    The request consumer writes the metric event log, retries and dead letters
    to ``<output_dir>/requests``; the windows of the events are upserted into
    ``<output_dir>/windows``, and ``<output_dir>/summaries`` gets one JSON
    summary per run.  A run without windows has zeros.
    """
    base = output_dir or run_dir(spark, "replay")
    events = request_jobs.consume_requests(spark, data_dir, f"{base}/requests")
    window_store.ensure_table(spark, f"{base}/windows")
    windows = window_store.with_ingest_time(W.window_metrics_batch(events, exact=True))
    window_store.upsert_batch(windows, 0, f"{base}/windows")
    summary = R.window_summary(window_store.read_window_table(spark, f"{base}/windows", per_run=True))
    counts = events.groupBy("escenario").agg(F.count(F.lit(1)).alias("eventos"))
    # Zeros for runs without windows; every other column is set.
    write_json_per_run(counts.join(summary, "escenario", "left").fillna(0), f"{base}/summaries")
    return read_json_per_run(spark, f"{base}/summaries", REPLAY_SCHEMA)
