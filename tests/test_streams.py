"""Streaming jobs: late data, restarts, replays and state across micro-batches."""

from __future__ import annotations

import json
import os
import random
import tempfile
import time

from pyspark.sql import functions as F

from zonewatch.operators import requests as RQ
from zonewatch.operators import reuse as RU
from zonewatch.plans import request_jobs, stats_jobs, window_jobs
from zonewatch.sources.tables import METRIC_WIRE_SCHEMA, read_table, read_zones
from zonewatch.streaming import consumer, metric_stream, window_store
from zonewatch.streaming.sources import stream_table

BASE = 1704067200  # 2024-01-01T00:00:00Z


def _wire_rows(times, start_offset):
    # Made-up metric messages for the test.
    rows = []
    for i, t in enumerate(times):
        ts = BASE + t
        value = json.dumps({"id": f"e{t}", "outcome": "hit", "latencia_ms": 1.0, "ts": float(ts),
                            "event_time": time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime(ts)) + "Z"})
        rows.append((0, start_offset + i, f"e{t}", value, None))
    return rows


def test_watermark_drops_only_closed_windows(spark):
    folder = tempfile.mkdtemp(prefix="wire-")
    table = os.path.join(folder, "metric_wire.parquet")
    offset = 0
    for batch in ([10, 40], [400], [410], [20, 275, 415]):
        rows = _wire_rows(batch, offset)
        offset += len(rows)
        spark.createDataFrame(rows, METRIC_WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(table)
        time.sleep(1.1)
    out = tempfile.mkdtemp(prefix="winstream-")
    stream = stream_table(spark, folder, "metric_wire", max_files_per_trigger=1)
    q = metric_stream.start_window_metrics(stream, f"{out}/table", f"{out}/cp", clock="2024-01-02T00:00:00Z")
    q.awaitTermination()
    got = {int(r.s) - BASE: r.total_events for r in window_store.read_window_table(spark, f"{out}/table")
           .select(F.unix_timestamp("window_start").alias("s"), "total_events").collect()}
    assert got == {-30: 1, 0: 2, 30: 1, 240: 1, 270: 1, 360: 3, 390: 3}


def _split_attempts(spark, data_dir):
    """The attempts table split at its median time into two files (arrival order = time order)."""
    folder = tempfile.mkdtemp(prefix="attempts-")
    table = os.path.join(folder, "attempts.parquet")
    att = read_table(spark, data_dir, "attempts")
    cut = att.approxQuantile("ts", [0.5], 0.0)[0]
    att.filter(F.col("ts") <= cut).coalesce(1).write.mode("append").parquet(table)
    time.sleep(1.1)
    att.filter(F.col("ts") > cut).coalesce(1).write.mode("append").parquet(table)
    return folder


def test_consumer_over_two_batches_equals_one_pass_and_survives_restart(spark, sf001):
    folder = _split_attempts(spark, sf001)
    zones = read_zones(spark, sf001)
    out = tempfile.mkdtemp(prefix="consumer-")
    stream = stream_table(spark, folder, "attempts", max_files_per_trigger=1)
    consumer.start_consumer(stream, zones, out, f"{out}/cp").awaitTermination()
    events = consumer.read_events(spark, out)
    assert events.select("batch_id" if "batch_id" in events.columns else F.lit(1)).count() == 2268
    cols = consumer.EVENT_COLUMNS
    streamed = sorted(tuple(r) for r in events.select(*cols).collect())
    one_pass = sorted(tuple(r) for r in request_jobs.consume_requests(spark, sf001).select(*cols).collect())
    assert streamed == one_pass
    # A restart with the same checkpoint finds nothing new and adds nothing.
    consumer.start_consumer(stream_table(spark, folder, "attempts", max_files_per_trigger=1), zones, out,
                            f"{out}/cp").awaitTermination()
    assert consumer.read_events(spark, out).count() == 2268
    # Replaying a batch rewrites its own folder only.
    batch0 = spark.read.parquet(os.path.join(folder, "attempts.parquet")).orderBy("ts").limit(1)
    consumer.process_batch(spark, batch0, 0, zones, out)
    assert consumer.read_events(spark, out).count() < 2268 + 1
    retry = spark.read.parquet(f"{out}/retry")
    assert retry.filter(F.col("retry_count") < 1).count() == 0
    assert spark.read.parquet(f"{out}/dlq").filter(F.col("retry_count") < RU.MAX_ATTEMPTS).count() == 0


def test_reuse_labels_match_batch_rule(spark, sf001):
    labels = request_jobs.ttl_reuse_stream(spark, sf001)
    norm = RQ.with_result_key(RQ.normalize_requests(read_table(spark, sf001, "attempts"), read_zones(spark, sf001)))
    batch, _ = RU.consume(norm)
    mapped = F.when(F.col("outcome") == "hit", "hit").when(F.col("outcome") == "miss_ok", "success").otherwise("failure")
    want = sorted(tuple(r) for r in batch.select("result_key", "id", "ts", mapped.alias("label")).collect())
    got = sorted(tuple(r) for r in labels.select("result_key", "id", "ts", "label").collect())
    assert got == want


def test_distinct_requests_sketch_within_five_percent(spark, sf001):
    approx = {r.escenario: r for r in window_jobs.distinct_requests_approx(spark, sf001).collect()}
    exact = {r.escenario: r for r in stats_jobs.run_stats(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for run, r in approx.items():
        assert r.events == exact[run].total_eventos
        assert abs(r.requests_estimate - exact[run].consultas_unicas) <= 0.05 * exact[run].consultas_unicas


def test_window_stream_counts_every_decoded_event_once_per_window(spark, sf001):
    table = window_jobs.window_metrics_stream(spark, sf001)
    decoded = window_jobs.decode_metric_messages(spark, sf001).filter(F.col("event_time").isNotNull())
    # With the whole topic in one micro-batch nothing is late, so each event lands in two windows.
    assert table.agg(F.sum("total_events")).first()[0] == 2 * decoded.count()


def test_reuse_labels_carry_periods_across_batches(spark, sf001):
    folder = _split_attempts(spark, sf001)
    zones = read_zones(spark, sf001)
    stream = RQ.with_result_key(RQ.normalize_requests(stream_table(spark, folder, "attempts", max_files_per_trigger=1), zones))
    out = tempfile.mkdtemp(prefix="reuse-labels-")
    q = consumer.start_reuse_labels(stream, out, f"{out}/cp")
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 2
    norm = RQ.with_result_key(RQ.normalize_requests(read_table(spark, sf001, "attempts"), zones))
    batch, _ = RU.consume(norm)
    mapped = F.when(F.col("outcome") == "hit", "hit").when(F.col("outcome") == "miss_ok", "success").otherwise("failure")
    want = sorted(tuple(r) for r in batch.select("result_key", "id", "ts", mapped.alias("label")).collect())
    got = sorted(tuple(r) for r in consumer.read_reuse_labels(spark, out).select("result_key", "id", "ts", "label").collect())
    assert got == want


def _labels_of_batches(spark, batches):
    """Labels by attempt id for made-up attempts ``(key, id, ts, backend_ok)``, one file per micro-batch."""
    folder, out = tempfile.mkdtemp(prefix="keyed-"), tempfile.mkdtemp(prefix="reuse-labels-")
    schema = "escenario string, result_key string, id string, ts double, retry_n int, error string, backend_ok boolean"
    for rows in batches:
        keyed = [("run", key, name, float(ts), 0, None, ok) for key, name, ts, ok in rows]
        spark.createDataFrame(keyed, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    consumer.start_reuse_labels(stream, out, f"{out}/cp").awaitTermination()
    return {r.id: (r.label, r.stored_at) for r in consumer.read_reuse_labels(spark, out).collect()}


def test_reuse_labels_of_late_and_expired_attempts(spark):
    got = _labels_of_batches(spark, [
        [("k", "a", 10_000, True), ("k", "b", 14_000, True)],
        # Inside the first period, between the two, after the second; a success before all of them.
        [("k", "c", 11_000, False), ("k", "d", 13_700, False), ("k", "e", 20_000, False), ("k", "f", 9_000, True)],
        # The late period ends where the next begins.
        [("k", "g", 9_500, False), ("k", "h", 10_500, False), ("k", "i", 8_999, False), ("other", "j", 10_500, False), ("k", "n", "nan", False)],
    ])
    assert got == {
        "a": ("success", 10_000), "b": ("success", 14_000), "c": ("hit", 10_000), "d": ("failure", None),
        "e": ("failure", None), "f": ("success", 9_000), "g": ("hit", 9_000), "h": ("hit", 10_000),
        "i": ("failure", None), "j": ("failure", None), "n": ("failure", None),
    }


def test_reuse_labels_of_a_key_with_many_attempts(spark):
    times = random.Random(4).sample(range(30_000), 30_000)
    got = _labels_of_batches(spark, [[("k", f"r{t}", t, True) for t in times]])
    assert {name for name, (label, _) in got.items() if label == "success"} == {f"r{t}" for t in range(0, 30_000, 3600)}
    assert len(got) == 30_000
