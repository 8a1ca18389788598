"""The second consumer: retry messages, what handled them, late attempts and restarts."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from zonewatch.plans import request_jobs
from zonewatch.sources.tables import ATTEMPTS_SCHEMA, read_table, read_zones
from zonewatch.streaming import retry_consumer
from zonewatch.streaming.sources import stream_table


def _consume(spark, zones, folder, out):
    stream = stream_table(spark, folder, "attempts", max_files_per_trigger=1)
    retry_consumer.start_labelling(stream, zones, out, f"{out}/cp1").awaitTermination()
    retry_consumer.start_retry_consumer(spark, out, f"{out}/cp2").awaitTermination()
    return retry_consumer.read_handled(spark, out)


def _arrive(batch, folder):
    batch.coalesce(1).write.mode("append").parquet(os.path.join(folder, "attempts.parquet"))
    time.sleep(1.1)


def _attempts(spark, rows):
    """Made-up attempts ``(id, zone, topic, retry_count, ts, backend_ok)`` of one run."""
    names = ("id", "zone_id", "topic", "retry_count", "ts", "backend_ok")
    fixed = {"type": "Q1", "escenario": "run", "consumer_id": "c", "latencia_ms": 1.0}
    full = [{**fixed, **dict(zip(names, row, strict=True))} for row in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in ATTEMPTS_SCHEMA.names) for r in full], ATTEMPTS_SCHEMA)


def test_messages_by_hand_and_a_late_success(spark, sf001):
    zones, folder, out = read_zones(spark, sf001), tempfile.mkdtemp(prefix="retry-"), tempfile.mkdtemp(prefix="retry-out-")
    main, retry = "queries.main", "queries.retry"
    _arrive(_attempts(spark, [
        ("a", "Z1", main, 0, 100.0, False), ("a", "Z1", main, 0, 90.0, False),   # redelivered: the earlier failure counts
        ("a", "Z1", retry, 1, 95.0, False), ("a", "Z1", retry, 2, 120.0, False),
        ("b", "Z2", main, None, 200.0, False), ("b", "Z2", retry, 1, 150.0, False),  # delivered before that failure: not for it
        (None, "Z3", main, 0, 300.0, False),
        ("c", "Z4", main, 0, 400.0, False), ("c", "Z4", retry, 1, 410.0, True),
    ]), folder)
    got = {(r.id, r.retry_count): (r.failed_ts, r.handled_ts, r.outcome, r.wait_s) for r in _consume(spark, zones, folder, out).collect()}
    assert got == {
        ("a", 1): (90.0, 95.0, "retry", 5.0), ("a", 2): (95.0, 120.0, "dlq", 25.0),
        ("b", 1): (200.0, None, "pending", None), ("b", 2): (150.0, None, "pending", None),
        ("c", 1): (400.0, 410.0, "miss_ok", 10.0),
    }
    # A success that arrives late had stored the result already: the failure of "c" was none.
    _arrive(_attempts(spark, [("d", "Z4", main, 0, 399.0, True), ("e", "Z5", main, 0, 500.0, False)]), folder)
    again = _consume(spark, zones, folder, out)
    assert {(r.id, r.retry_count, r.outcome) for r in again.collect()} == {
        ("a", 1, "retry"), ("a", 2, "dlq"), ("b", 1, "pending"), ("b", 2, "pending"), ("e", 1, "pending")}
    letters = spark.read.parquet(f"{out}/dlq").where("version = 1")
    assert [tuple(r) for r in letters.select("id", "retry_count").collect()] == [("a", 3)]


def test_arrival_order_and_restarts_change_nothing(spark, sf001):
    zones, attempts = read_zones(spark, sf001), read_table(spark, sf001, "attempts")
    want = sorted(map(tuple, request_jobs.retry_consumer_stream(spark, sf001).fillna(-1.0).collect()))
    cut = attempts.approxQuantile("ts", [0.5], 0.0)[0]
    folder, out = tempfile.mkdtemp(prefix="retry-"), tempfile.mkdtemp(prefix="retry-out-")
    _arrive(attempts.where((F.col("ts") > cut) | (F.crc32("escenario") % 2 == 0) & (F.crc32("consumer_id") % 2 == 0)), folder)
    _consume(spark, zones, folder, out)
    _arrive(attempts.where(~((F.col("ts") > cut) | (F.crc32("escenario") % 2 == 0) & (F.crc32("consumer_id") % 2 == 0))), folder)
    for _ in range(2):
        assert sorted(map(tuple, _consume(spark, zones, folder, out).fillna(-1.0).collect())) == want
    # The restart took up no message again.
    batches = spark.read.parquet(f"{out}/handled").where("batch_id >= 0").groupBy("version").agg(F.countDistinct("batch_id").alias("n"))
    assert {r.n for r in batches.collect()} == {1}
