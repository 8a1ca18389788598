"""Window, backlog and report jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecheck import assert_same_rows, duck
from zonewatch.plans import backlog_jobs, result_sql, report_jobs, window_jobs

JOBS = {
    "window_metrics_batch": window_jobs,
    "upsert_windows": window_jobs,
    "export_windows": window_jobs,
    "freshness_report": window_jobs,
    "freshness_summary": window_jobs,
    "dashboard_panels": window_jobs,
    "decode_metric_messages": window_jobs,
    "late_events": window_jobs,
    "event_log_ingest": window_jobs,
    "consumer_lag": backlog_jobs,
    "backlog_series": backlog_jobs,
    "backlog_summary": backlog_jobs,
    "scenario_summary": report_jobs,
    "compare_scenarios": report_jobs,
}


def test_compare_scenarios_is_ordered(spark, sf001):
    rows = report_jobs.compare_scenarios(spark, sf001).collect()
    names = [r.escenario for r in rows]
    assert names == sorted(names)


def test_cumulative_stats_matches_sql(spark, data_dir):
    got = backlog_jobs.cumulative_stats(spark, data_dir)
    want = duck(data_dir).execute(result_sql("cumulative_stats")).fetchall()
    assert_same_rows(got, want)


def test_cumulative_stats_leave_nothing_cached(spark, sf001):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    backlog_jobs.cumulative_stats(spark, sf001).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached


def test_cumulative_totals_never_fall(spark, data_dir):
    from pyspark.sql import Window

    w = Window.partitionBy("escenario").orderBy("sample_ts")
    stats = backlog_jobs.cumulative_stats(spark, data_dir).select(
        "ok_total", "total_eventos", F.lag("ok_total").over(w).alias("p_ok"), F.lag("total_eventos").over(w).alias("p_n"))
    assert stats.filter((F.col("ok_total") < F.col("p_ok")) | (F.col("total_eventos") < F.col("p_n"))).count() == 0


def test_consumer_lag_is_never_negative(spark, data_dir):
    assert backlog_jobs.consumer_lag(spark, data_dir).filter(F.col("lag") < 0).count() == 0


def test_each_event_falls_in_two_sliding_windows(spark, data_dir):
    windows = window_jobs.window_metrics_batch(spark, data_dir)
    usable = spark.read.parquet(f"{data_dir}/metric_events.parquet").filter(F.col("ts") > 0).count()
    assert windows.agg(F.sum("total_events")).first()[0] == 2 * usable


def test_late_events_trail_by_more_than_the_delay(spark, data_dir):
    late = window_jobs.late_events(spark, data_dir)
    gap = (F.unix_micros("max_seen") - F.unix_micros("event_time")) / F.lit(1e6)
    assert late.filter((F.col("lag_s") <= 120.0) | (F.abs(F.col("lag_s") - gap) > 1e-6)).count() == 0


def test_iso_instant_shapes(spark):
    import datetime as dt

    from zonewatch.functions.timefmt import parse_iso_instant

    cases = {
        "2026-03-05T01:18:00.126400Z": dt.datetime(2026, 3, 5, 1, 18, 0, 126400),
        "2026-03-05 01:35:16": dt.datetime(2026, 3, 5, 1, 35, 16),
        "2026-03-05T01:22:15-03:00": dt.datetime(2026, 3, 5, 4, 22, 15),
        "2026-03-05T01:22:15.0344249+00:00": dt.datetime(2026, 3, 5, 1, 22, 15, 34424),
        "2026-03-05": None, "garbled-1772673457": None, "": None, "2026-02-30T01:00:00": None, "2026-03-05T1:2:3": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_iso_instant(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_dashboard_panels_over_a_range_of_time(spark):
    from zonewatch.operators.windows import dashboard_panels

    schema = ("escenario string, window_end timestamp, throughput_per_min double, latency_p50_ms double, latency_p95_ms double, "
              "hit_rate double, retry_rate double, ok_events long, retry_events long, dlq_count long")
    ends = ["2026-03-02 10:00:00", "2026-03-02 10:04:30", "2026-03-02 10:05:00", "2026-03-02 10:30:00"]
    docs = spark.createDataFrame([("run", None, float(i), 1.0, 2.0, 0.5, 0.0, i, 0, 0) for i in range(4)], schema)
    at = F.array(*[F.lit(e) for e in ends])[F.col("ok_events").cast("int")].cast("timestamp")
    found = dashboard_panels(docs.withColumn("window_end", at), since=ends[1], until=ends[2])
    assert sorted((r.windows, r.ok_max) for r in found.collect()) == [(1, 1), (1, 2)]
