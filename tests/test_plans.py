"""Physical plan checks: broadcasts where promised, filters at the scan, no Python in batch jobs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from zonewatch.operators import zones as Z
from zonewatch.plans import request_jobs, stats_jobs, window_jobs, zone_jobs
from zonewatch.sources.tables import read_buildings, read_zones


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_zone_join_broadcasts_catalogue_and_pushes_box_to_scan(spark, sf001):
    plan = _plan(zone_jobs.assign_zones(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan
    assert "GreaterThanOrEqual(latitude" in plan and "LessThanOrEqual(longitude" in plan


def test_event_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(window_jobs.window_metrics_batch(spark, sf001))
    assert "ReadSchema: struct<escenario:string,outcome:string,latencia_ms:double,ts:double>" in plan
    assert "GreaterThan(ts,0.0)" in plan


@pytest.mark.parametrize("job", [
    zone_jobs.zone_profile, zone_jobs.confidence_histogram, stats_jobs.run_stats, stats_jobs.request_lifecycle,
    window_jobs.window_metrics_batch, window_jobs.late_events, request_jobs.parameter_sets,
])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_consumer_lag_shuffles_once(spark, sf001):
    from zonewatch.plans import backlog_jobs

    plan = _plan(backlog_jobs.consumer_lag(spark, sf001))
    assert sum(1 for line in plan.splitlines() if line.strip().startswith("+- Exchange")) == 1


def test_buildings_are_aggregated_before_any_shuffle(spark, sf001):
    zones = read_zones(spark, sf001)
    asked = Z.histogram_params(zones)
    per_zone = asked.groupBy("zone_id").agg(
        F.array_sort(F.collect_set("confidence_min")).alias("thresholds"), F.array_sort(F.collect_set("bins")).alias("bin_counts")
    ).checkpoint()
    assigned = Z.assign_zones(read_buildings(spark, sf001), zones)
    plan = _plan(Z.level_aggregates(assigned, per_zone.select("zone_id", "thresholds"), per_zone.select("zone_id", "bin_counts")))
    assert "SortMergeJoin" not in plan and len(re.findall(r"- Exchange \(", plan)) == 1


def test_many_thresholds_give_the_same_answers(spark, sf001, monkeypatch):
    rows = sorted(map(tuple, zone_jobs.zone_count(spark, sf001).collect()))
    monkeypatch.setattr(Z, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(Z, "MAX_BROADCAST_ZONES", 0)
    assert sorted(map(tuple, zone_jobs.zone_count(spark, sf001).collect())) == rows
