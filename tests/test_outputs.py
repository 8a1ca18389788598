"""Files the jobs write: prepared tables, report CSVs, per-run JSON, logs and topics."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from zonewatch.plans import backlog_jobs, report_jobs, request_jobs, window_jobs, zone_jobs
from zonewatch.sources.tables import WINDOW_METRIC_COLUMNS, read_buildings_csv


def _csv_headers(folder):
    heads = []
    for f in sorted(glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True)):
        with open(f) as fh:
            heads.append(fh.readline().strip())
    return heads


def test_export_windows_writes_one_ordered_csv_per_run(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    rows = window_jobs.export_windows(spark, sf001, out)
    runs = {r.escenario for r in rows.select("escenario").distinct().collect()}
    folders = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(out, "escenario=*"))}
    assert folders == runs
    heads = _csv_headers(out)
    assert heads and all(h == ",".join(WINDOW_METRIC_COLUMNS) for h in heads)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == rows.count()
    for f in glob.glob(os.path.join(out, "escenario=*", "*.csv")):
        ends = [line.split(",")[1] for line in open(f).read().splitlines()[1:]]
        assert ends == sorted(ends)


def test_backlog_series_csv_and_freshness_csv(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="series-"), "out")
    backlog_jobs.backlog_series(spark, sf001, out)
    assert set(_csv_headers(out)) == {"t_rel,ts,lag_main,lag_retry,lag_dlq,lag_total"}
    fresh = os.path.join(tempfile.mkdtemp(prefix="fresh-"), "out")
    window_jobs.freshness_report(spark, sf001, fresh)
    assert set(_csv_headers(fresh)) == {"window_end,ingested_at,viz_latency_s"}


def test_summaries_round_trip_through_json(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="summary-"), "out")
    back = report_jobs.scenario_summary(spark, odd, out)
    assert glob.glob(os.path.join(out, "escenario=*", "*.json"))
    direct = report_jobs._summary(spark, odd)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))
    cmp_dir = os.path.join(tempfile.mkdtemp(prefix="compare-"), "out")
    table = report_jobs.compare_scenarios(spark, odd, cmp_dir)
    assert table.columns[0] == "escenario" and len(table.columns) == 13
    assert _csv_headers(os.path.join(cmp_dir, "comparison"))[0].split(",") == table.columns


def test_event_log_is_partitioned_by_run_and_forwarded_as_keyed_json(spark, sf001):
    base = tempfile.mkdtemp(prefix="ingest-")
    window_jobs.event_log_ingest(spark, sf001, log_dir=f"{base}/log", topic_dir=f"{base}/topic")
    window_jobs.event_log_ingest(spark, sf001, log_dir=f"{base}/log", topic_dir=f"{base}/topic")
    assert glob.glob(os.path.join(base, "log", "escenario=*"))
    log = spark.read.parquet(f"{base}/log")
    assert log.count() == 2 * spark.read.parquet(f"{sf001}/metric_events.parquet").count()
    msg = spark.read.json(f"{base}/topic").first()
    value = json.loads(msg["value"])
    assert value.get("id") == msg["key"] and value["event_time"].endswith("+00:00")


def test_event_time_is_within_half_a_microsecond(spark, odd):
    stamped = window_jobs.event_log_ingest(spark, odd)
    diff = stamped.filter(F.col("ts").isNotNull()).select(
        F.max(F.abs(F.unix_micros("event_time") / F.lit(1e6) - F.col("ts"))).alias("d")).first()["d"]
    assert diff <= 0.5e-6 + 1e-9
    now = stamped.filter(F.col("ts").isNull()).select("event_time").distinct().collect()
    assert all(str(r.event_time).startswith("2026-04-01 00:00:00") for r in now)


def test_prepare_buildings_from_csv_binds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "b.csv")
    with open(path, "w") as fh:
        # Made-up points for the test; columns deliberately out of order and with an extra one.
        fh.write("confidence,full_plus_code,longitude,area_in_meters,latitude\n")
        fh.write("0.9,XX,-70.61,100,-33.43\n")
        fh.write("NaN,YY,-70.61,,-33.43\n")
        fh.write("abc,ZZ,-70.61,5,-33.43\n")
    df = read_buildings_csv(spark, path)
    rows = sorted(df.collect(), key=lambda r: (r.area_in_meters is None, r.area_in_meters or 0))
    assert df.columns == ["latitude", "longitude", "area_in_meters", "confidence"]
    assert (rows[0].latitude, rows[0].area_in_meters, rows[0].confidence) == (-33.43, 5.0, None)
    assert rows[1].confidence == 0.9 and rows[2].confidence is None and rows[2].area_in_meters is None
    with pytest.raises(Exception):
        read_buildings_csv(spark, os.path.join(folder, "missing.csv")).count()


def test_prepared_table_is_written_and_matches_box_test(spark, odd):
    out = tempfile.mkdtemp(prefix="prepared-")
    table = zone_jobs.prepare_buildings(spark, odd, os.path.join(out, "t"))
    assert os.path.isdir(os.path.join(out, "t"))
    assigned_once = zone_jobs.assign_zones(spark, odd).count()
    assert table.count() <= assigned_once


def test_served_answers_give_one_answer_per_key(spark, sf001):
    served = request_jobs.served_answers(spark, sf001).filter(F.col("outcome").isin("hit", "miss_ok"))
    answer = F.to_json(F.struct("n", "avg_area", "total_area", "density", "dens_a", "dens_b", "winner", "hist"))
    per_key = served.groupBy("result_key").agg(F.count_distinct(answer).alias("k"))
    assert per_key.filter(F.col("k") != 1).count() == 0
    answered = request_jobs.answer_requests(spark, sf001).filter(F.col("error").isNull())
    assert served.filter(F.col("opener_id").isNull()).count() == 0
    assert answered.count() >= served.count()


def test_precomputed_store_covers_every_standard_parameter_set(spark, sf001):
    store = request_jobs.precompute_answers(spark, sf001, tempfile.mkdtemp(prefix="store-") + "/s")
    zones = spark.read.parquet(f"{sf001}/zones.parquet").count()
    assert store.count() == zones * 5 * 3 + zones * (zones - 1) * 5 + zones * 5 * 4
    assert store.select("result_key").distinct().count() == store.count()
    z = store.filter(F.col("result_key") == "count:Z1:conf=0.5").first()
    n = zone_jobs.zone_count(spark, sf001).filter("zone_id = 'Z1' AND confidence_min = 0.5").first()["n"]
    assert json.loads(z["answer"]) == {"n": n}


def test_invalid_requests_are_quarantined_with_their_error(spark, odd):
    out = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    answered = request_jobs.answer_requests(spark, odd, out)
    quarantined = spark.read.parquet(out)
    assert quarantined.count() == answered.filter(F.col("error").isNotNull()).count() > 0
    assert quarantined.filter(F.col("error").isNull()).count() == 0


def test_backlog_csv_round_trip_gives_the_same_summary(spark, odd):
    from zonewatch.operators import backlog as B
    from zonewatch.sources.sinks import read_backlog_csv

    out = os.path.join(tempfile.mkdtemp(prefix="series-"), "out")
    backlog_jobs.backlog_series(spark, odd, out)
    back = read_backlog_csv(spark, out)
    direct = backlog_jobs.backlog_summary(spark, odd)
    assert sorted(map(tuple, B.backlog_summary(back).collect())) == sorted(map(tuple, direct.collect()))
    assert read_backlog_csv(spark, os.path.join(out, "missing")).count() == 0


def test_run_report_maps_agree_with_breakdowns(spark, odd):
    from zonewatch.plans import stats_jobs

    report = {r.escenario: r for r in stats_jobs.run_report(spark, odd).collect()}
    for r in stats_jobs.run_outcomes(spark, odd).collect():
        assert report[r.escenario].outcomes[r.outcome] == r.events
    for r in stats_jobs.run_stats_by_type(spark, odd).collect():
        assert report[r.escenario].by_type[r.tipo]["total"] == r.total
    for run, rec in report.items():
        assert sum(rec.outcomes.values()) == rec.total_eventos


def test_first_windows_are_the_earliest(spark, sf001):
    from zonewatch.operators.windows import first_n_windows
    from zonewatch.sources.tables import read_table

    docs = read_table(spark, sf001, "window_docs")
    first = first_n_windows(docs, 5).collect()
    cutoff = max(r.window_end for r in first)
    assert len(first) == 5 and docs.filter(F.col("window_end") < cutoff).count() <= 4


def test_window_table_compaction_keeps_the_resolved_rows(spark, odd):
    from zonewatch.streaming import window_store

    base = tempfile.mkdtemp(prefix="wintable-")
    window_jobs.upsert_windows(spark, odd, table_dir=f"{base}/table", checkpoint_dir=f"{base}/cp")
    resolved = window_store.read_window_table(spark, f"{base}/table")
    snapshot = window_store.compact(spark, f"{base}/table", f"{base}/snapshot")
    assert sorted(map(tuple, snapshot.collect())) == sorted(map(tuple, resolved.collect()))
    assert snapshot.select("doc_id").distinct().count() == snapshot.count()
    # Running the same stream again with the same checkpoint adds no batch.
    window_jobs.upsert_windows(spark, odd, table_dir=f"{base}/table", checkpoint_dir=f"{base}/cp")
    assert window_store.read_window_table(spark, f"{base}/table").count() == resolved.count()


def test_row_limits_must_be_positive(spark, sf001):
    from zonewatch.operators.stats import last_n_events
    from zonewatch.operators.windows import first_n_windows
    from zonewatch.sources.tables import read_table

    with pytest.raises(ValueError):
        last_n_events(read_table(spark, sf001, "metric_events"), 0)
    with pytest.raises(ValueError):
        first_n_windows(read_table(spark, sf001, "window_docs"), 0)


def test_undecodable_messages_are_quarantined_with_their_text(spark, odd):
    from tablecheck import duck

    base = os.path.join(tempfile.mkdtemp(prefix="decoded-"), "out")
    decoded = window_jobs.decode_metric_messages(spark, odd, base)
    quarantined = spark.read.parquet(f"{base}/quarantine")
    want = duck(odd).execute(
        "SELECT count(*) FROM metric_wire WHERE msg_value IS NULL OR NOT json_valid(msg_value) "
        "OR json_type(msg_value) <> 'OBJECT'").fetchall()[0][0]
    assert quarantined.count() == want > 0
    total = spark.read.parquet(f"{odd}/metric_wire.parquet").count()
    assert decoded.count() + quarantined.count() == total
    assert set(quarantined.columns) >= {"msg_partition", "msg_offset", "msg_value"}


def test_summary_without_backlog_reads_back_blank(spark):
    from zonewatch.plans.report_jobs import SUMMARY_SCHEMA
    from zonewatch.sources.sinks import read_json_per_run, write_json_per_run

    # A made-up run summary with window figures only.
    row = {"escenario": "solo", "ventanas": 3, "throughput_max_per_min": 1.5, "throughput_avg_per_min": 1.0,
           "p50_ms_avg": 2.0, "p95_ms_max": 9.0, "hit_rate_avg": 0.5, "retry_rate_max": 0.1, "dlq_total": 0}
    out = os.path.join(tempfile.mkdtemp(prefix="solo-"), "out")
    write_json_per_run(spark.createDataFrame([row]), out)
    back = read_json_per_run(spark, out, SUMMARY_SCHEMA).first()
    assert back.escenario == "solo" and back.ventanas == 3
    assert back.backlog_max is None and back.drain_time_main_s is None


def test_missing_building_table_is_an_error(spark):
    from zonewatch.sources.tables import read_buildings

    with pytest.raises(Exception):
        read_buildings(spark, tempfile.mkdtemp(prefix="empty-")).count()
