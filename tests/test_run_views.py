"""Runs replayed through the whole system, and their timeline, waiting times and errors.

All requests and events here are made up for the tests.
"""

from __future__ import annotations

import math
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tablecheck import assert_same_rows, duck

from zonewatch.operators import requests as RQ
from zonewatch.operators import stats as S
from zonewatch.operators import windows as W
from zonewatch.plans import backlog_jobs, report_jobs, request_jobs, result_sql, stats_jobs, window_jobs
from zonewatch.sources.sinks import read_json_per_run
from zonewatch.sources.tables import ATTEMPTS_SCHEMA, METRIC_EVENTS_SCHEMA


def attempt(**own) -> tuple:
    base = {f: None for f in ATTEMPTS_SCHEMA.fieldNames()} | {
        "id": "r", "type": "Q1", "zone_id": "Z1", "topic": "queries.main", "ts": 100.0, "backend_ok": True, "latencia_ms": 5.0,
        "consumer_id": "c", "escenario": "run"}
    return tuple((base | own)[f] for f in base)


def test_replayed_runs_worked_by_hand(spark, sf001, tmp_path):
    # One success, then hits of growing latency, a failure that may retry and one that is dead.
    rows = [attempt(ts=60.0 + i, latencia_ms=float(10 * (i + 1)), id=str(i)) for i in range(20)]
    rows += [attempt(ts=70.0, backend_ok=False, confidence_min=0.7), attempt(ts=71.0, backend_ok=False, confidence_min=0.7, retry_count=2)]
    rows += [attempt(escenario="early", ts=-5.0)]
    spark.createDataFrame(rows, ATTEMPTS_SCHEMA).write.parquet(f"{tmp_path}/attempts.parquet")
    shutil.copy(f"{sf001}/zones.parquet", f"{tmp_path}/zones.parquet")
    found = {r["escenario"]: tuple(r)[1:] for r in report_jobs.replay_runs(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    # Windows from 30 s and from 60 s hold all 22 attempts; half of their 20 latencies are up to 100 ms, 19 up to 190 ms.
    assert found == {"run": (22, 2, 20.0, 20.0, 100.0, 190.0, 0.95, 0.0455, 2), "early": (1, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0)}
    assert read_json_per_run(spark, f"{tmp_path}/out/summaries", report_jobs.REPLAY_SCHEMA).count() == 2
    assert spark.read.parquet(f"{tmp_path}/out/requests/dlq").count() == spark.read.parquet(f"{tmp_path}/out/requests/retry").count() == 1


def test_replayed_windows_use_exact_ranks(spark, sf001):
    events = request_jobs.consume_requests(spark, sf001).cache()
    latencies = defaultdict(list)
    for r in events.where("outcome in ('hit', 'miss_ok')").collect():
        start = math.floor(r["ts"] / 30) * 30
        for at in (start, start - 30):
            latencies[r["escenario"], at].append(r["latencia_ms"])
    windows = W.window_metrics_batch(events, exact=True).withColumn("at", F.unix_timestamp("window_start")).collect()
    for w in windows:
        values = sorted(latencies[w["escenario"], w["at"]])
        assert len(values) == w["ok_events"]
        for name, percent in (("latency_p50_ms", 50), ("latency_p95_ms", 95)):
            want = values[-(-len(values) * percent // 100) - 1] if values else None
            assert w[name] == (None if want is None else pytest.approx(want, abs=0.0051))


def test_timeline_puts_both_series_side_by_side(spark, data_dir, tmp_path):
    timeline = backlog_jobs.run_timeline(spark, data_dir, str(tmp_path / "out"))
    series, running = backlog_jobs.backlog_series_frame(spark, data_dir), backlog_jobs.cumulative_stats(spark, data_dir)
    assert timeline.count() == series.count()
    assert timeline.select(*series.columns).exceptAll(series).isEmpty()
    assert timeline.select(*running.columns).exceptAll(running).isEmpty()
    header = spark.read.text(str(tmp_path / "out")).where("value like 't_rel%'").distinct().collect()
    assert [h["value"] for h in header] == [",".join(timeline.columns[2:])]


def test_waiting_counts_from_creation_to_the_first_success(spark):
    rows = [
        ("a", 10.0, "retry", 12.0), ("a", 10.0, "miss_ok", 15.0), ("a", 10.0, "hit", 14.0), ("a", 10.0, "hit", 14.0),
        ("a", 20.0, "hit", 0.0), ("b", 10.0, "dlq", 11.0), ("c", 30.0, "hit", 29.0), ("", 1.0, "hit", 2.0), (None, 1.0, "hit", 2.0),
        ("d", None, "hit", 2.0), ("d", 0.0, "hit", 2.0), ("e", 5.0, "hit", None),
    ]
    events = spark.createDataFrame([(*r, "run") for r in rows], "id string, created_at double, outcome string, ts double, escenario string")
    assert [tuple(r) for r in S.time_to_answer(events).collect()] == [("run", 5, 2, 1, 1.5, pytest.approx(3.75), 4.0)]
    nothing = S.time_to_answer(events.where("id = 'b'")).collect()
    assert [tuple(r) for r in nothing] == [("run", 1, 0, 0, None, None, None)]
    assert set(events.columns) < set(METRIC_EVENTS_SCHEMA.fieldNames())


def test_backend_errors_group_nulls_together(spark):
    http, named = (503, "busy", None, "m"), (None, None, "Timeout", None)
    rows = [attempt(last_error=http), attempt(last_error=http, ts=5.0, backend_ok=False), attempt(last_error=named, id=None),
            attempt(last_error=(None, None, None, None)), attempt(last_error=(None, "x", None, None)), attempt()]
    found = RQ.backend_errors(spark.createDataFrame(rows, ATTEMPTS_SCHEMA)).collect()
    assert {tuple(r)[1:] for r in found} == {
        (503, None, 2, 1, 1, 5.0, 100.0), (None, "Timeout", 1, 0, 1, 100.0, 100.0), (None, None, 2, 1, 2, 100.0, 100.0)}


@pytest.mark.parametrize(("name", "job"), [
    ("time_to_answer", stats_jobs.time_to_answer), ("backend_errors", request_jobs.backend_errors),
    ("dashboard_recent", window_jobs.dashboard_recent),
])
def test_jobs_match_their_statements(spark, data_dir, name, job):
    assert_same_rows(job(spark, data_dir), duck(data_dir).execute(result_sql(name)).fetchall())


def test_each_event_meets_the_first_sample_at_or_after_it(spark):
    from zonewatch.operators.cumulative import tag_intervals

    samples = spark.createDataFrame([("a", 0, 10.0), ("a", 1, 20.0), ("a", 2, 500.0)], "escenario string, j int, t double")
    times = {1.0: 0, 10.0: 0, 10.5: 1, 20.0: 1, 20.5: 2, 130.0: 2, 500.0: 2, 500.5: None}
    tagged = tag_intervals(spark.createDataFrame([("a", t) for t in times], "escenario string, ts double"), samples)
    assert {r["ts"]: r["j0"] for r in tagged.collect()} == {t: j for t, j in times.items() if j is not None}
    # A frame that reaches to the end is read anew for every row, which is quadratic in a busy minute.
    assert "unboundedfollowing" not in tagged._jdf.queryExecution().toString().lower()
