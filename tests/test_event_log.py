"""Reading the event log back, numbering rows of large groups, and repairing stored windows.

All events here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from zonewatch.operators import windows as W
from zonewatch.operators.ordering import with_position
from zonewatch.plans import stats_jobs, window_jobs
from zonewatch.sources.tables import METRIC_EVENTS_SCHEMA, read_table
from zonewatch.streaming import event_log


def event(seq: int, ts: float | None, run: str = "a", **other) -> tuple:
    row = {f: None for f in METRIC_EVENTS_SCHEMA.fieldNames()} | {
        "seq": seq, "ts": ts, "escenario": run, "id": "r", "outcome": "hit", "latencia_ms": 4.0} | other
    return tuple(row.values())


def test_positions_of_a_group_that_holds_most_rows(spark):
    rows = spark.range(5000).select((F.col("id") % 97 == 0).cast("string").alias("g"), F.pmod(F.col("id") * 7919, 5003).alias("k"))
    found = with_position(rows.repartition(7), "g", ["k"], "n").collect()
    for group in ("true", "false"):
        own = sorted((r for r in found if r["g"] == group), key=lambda r: r["k"])
        assert [r["n"] for r in own] == list(range(1, len(own) + 1))


def test_numbered_rows_are_not_dealt_again(spark):
    rows = spark.range(100).select((F.col("id") % 3).cast("string").alias("g"), "id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)  # As with tables too large to send around.
    try:
        plan = with_position(rows, "g", ["id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_forwarded_events_are_compressed(spark, tmp_path):
    spark.createDataFrame([event(1, 50.0), event(2, 10.0)], METRIC_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/metric_events.parquet")
    window_jobs.event_log_ingest(spark, str(tmp_path), log_dir=f"{tmp_path}/log", topic_dir=f"{tmp_path}/topic")
    assert {f.suffix for f in (tmp_path / "topic").glob("part-*")} == {".gz"}
    assert spark.read.json(f"{tmp_path}/topic").count() == 2


def test_each_event_is_replayed_once_in_event_time_order(spark, tmp_path):
    rows = [event(1, 50.0), event(2, 10.0), event(3, 50.0), event(4, None), event(5, 0.0, id=""), event(6, 10.0, outcome=None),
            event(7, 10.0, run="b"), event(8, 50.0, id="R")]
    spark.createDataFrame(rows, METRIC_EVENTS_SCHEMA).write.parquet(f"{tmp_path}/metric_events.parquet")
    log = f"{tmp_path}/log"
    window_jobs.event_log_ingest(spark, str(tmp_path), log_dir=log, topic_dir=f"{tmp_path}/topic")
    found = {r["seq"]: (r["escenario"], r["copies"], r["position"]) for r in window_jobs.event_log_replay(spark, str(tmp_path), log).collect()}
    # The event without a time was stamped when it came in, after all others.
    assert found == {5: ("a", 1, 1), 2: ("a", 1, 2), 6: ("a", 1, 3), 1: ("a", 2, 4), 8: ("a", 1, 5), 4: ("a", 1, 6), 7: ("b", 1, 1)}
    alone = window_jobs.event_log_replay(spark, str(tmp_path), log, "b")
    assert [r["seq"] for r in alone.collect()] == [7]


def test_log_reads_the_same_as_a_table_and_as_a_stream(spark, data_dir, tmp_path):
    log = f"{tmp_path}/log"
    window_jobs.event_log_ingest(spark, data_dir, log_dir=log, topic_dir=f"{tmp_path}/topic")
    for _ in range(2):  # A restart copies nothing twice.
        stream = event_log.stream_event_log(spark, log, max_files_per_trigger=200)
        event_log.start_copy(stream, f"{tmp_path}/copy", f"{tmp_path}/checkpoint").awaitTermination()
    batch = event_log.replay(event_log.read_event_log(spark, log)).cache()
    streamed = event_log.replay(event_log.read_event_log(spark, f"{tmp_path}/copy"))
    assert batch.exceptAll(streamed).isEmpty() and streamed.exceptAll(batch).isEmpty()
    copies = {r["escenario"]: r["n"] for r in batch.groupBy("escenario").agg(F.sum("copies").alias("n")).collect()}
    assert copies == {r["escenario"]: r["total_eventos"] for r in stats_jobs.run_stats(spark, data_dir).collect()}


def test_damaged_windows_are_found_and_rewritten(spark, tmp_path):
    events = [event(i, 100.0 + i, outcome=["hit", "retry"][i % 2]) for i in range(50)]
    table = spark.createDataFrame(events, METRIC_EVENTS_SCHEMA)
    table.write.parquet(f"{tmp_path}/metric_events.parquet")
    windows = W.window_metrics_batch(table).withColumn("ingested_at", F.lit("2026-03-02T00:00:00Z")).orderBy("window_start").collect()
    lost, doubled, unknown, *_ = windows
    stored = [w for w in windows if w != lost]
    stored = [w.asDict() | ({"hit_events": w["hit_events"] + 1} if w == doubled else {"dlq_count": None} if w == unknown else {}) for w in stored]
    stored.append(lost.asDict() | {"doc_id": "x", "total_events": 3})
    spark.createDataFrame([tuple(s.values()) for s in stored], spark.createDataFrame(windows).schema).write.parquet(f"{tmp_path}/window_docs.parquet")
    found = {r["doc_id"]: (r["status"], r["log_events"], r["stored_events"], r["lost_events"])
             for r in window_jobs.repair_windows(spark, str(tmp_path), f"{tmp_path}/fixed/window_docs.parquet").collect()}
    n = lost["total_events"]
    assert found[lost["doc_id"]] == ("missing", n, None, n)
    assert found["x"] == ("extra", None, 3, -3)
    assert found[doubled["doc_id"]][0] == found[unknown["doc_id"]][0] == "different"
    assert sorted(v[0] for v in found.values()).count("equal") == len(windows) - 3
    again = W.compare_windows(W.window_metrics_batch(table), read_table(spark, f"{tmp_path}/fixed", "window_docs"))
    assert {r["status"] for r in again.collect()} == {"equal", "extra"}


def test_repair_leaves_nothing_to_repair(spark, data_dir, tmp_path):
    found = window_jobs.repair_windows(spark, data_dir, f"{tmp_path}/window_docs.parquet")
    assert found.count() == found.select("escenario", "doc_id").distinct().count()
    log = W.window_metrics_batch(read_table(spark, data_dir, "metric_events"))
    again = W.compare_windows(log, read_table(spark, str(tmp_path), "window_docs"))
    assert again.where("status in ('missing', 'different')").isEmpty()
