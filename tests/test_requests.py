"""Request jobs against their DuckDB statements, plus hand-built reuse cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecheck import assert_same_rows, duck
from zonewatch.operators import requests as RQ
from zonewatch.operators import reuse as RU
from zonewatch.plans import result_sql
from zonewatch.plans import request_jobs as J
from zonewatch.sources.tables import ATTEMPTS_SCHEMA

REQUEST_JOBS = ["answer_requests", "parameter_sets", "request_errors", "top_result_keys", "consume_requests",
                "reuse_key_comparison", "reprocess_retries"]


def _attempts(spark, rows):
    # Made-up request attempts for the test: one key, times and backend answers as given.
    full = []
    for ts, rc, ok in rows:
        full.append(dict(id=f"r{ts}", type="Q1", zone_id="Z1", confidence_min=0.5, retry_count=rc, created_at=float(ts),
                         zone_id_b=None, bins=None, last_error=None, topic="queries.main", ts=float(ts), backend_ok=ok,
                         latencia_ms=1.0, consumer_id="c1", escenario="run"))
    return spark.createDataFrame(full, ATTEMPTS_SCHEMA)


def _zones(spark):
    return spark.createDataFrame([("Z1", "a", 0.0, 1.0, 0.0, 1.0, 1.0)],
                                 "zone_id string, name string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double")


def test_reuse_and_routing_by_hand(spark):
    # One key, a reuse period of 100 s, three attempts at most.
    rows = [(0, 0, False), (1, 1, True), (50, 0, False), (100, 0, True), (101, 0, True), (300, 2, False)]
    norm = RQ.with_result_key(RQ.normalize_requests(_attempts(spark, rows), _zones(spark)))
    out, _ = RU.consume(norm, ttl=100.0)
    got = sorted((r.ts, r.outcome, r.retry_count_out, r.retried) for r in out.collect())
    assert got == [
        (0.0, "retry", 1, True),
        (1.0, "miss_ok", 1, True),
        (50.0, "hit", 0, False),
        (100.0, "hit", 0, False),
        (101.0, "miss_ok", 0, False),
        (300.0, "dlq", 3, True),
    ]


def test_reuse_chain_over_many_periods(spark):
    # A success every 30 s for 20 minutes with a 100 s period: openers every 120 s.
    rows = [(t, 0, True) for t in range(0, 1200, 30)]
    norm = RQ.with_result_key(RQ.normalize_requests(_attempts(spark, rows), _zones(spark)))
    out, openers = RU.consume(norm, ttl=100.0)
    opened = sorted(r.ts for r in out.filter(F.col("outcome") == "miss_ok").collect())
    assert opened == [float(t) for t in range(0, 1200, 120)]
    assert openers.count() == len(opened)


def test_invalid_requests_fail_and_copies_share_a_period(spark):
    rows = [(10, 0, True), (10, 0, True), (20, 2, True)]
    att = _attempts(spark, rows).withColumn("zone_id", F.when(F.col("ts") == 20.0, F.lit(" Z1")).otherwise(F.col("zone_id")))
    norm = RQ.with_result_key(RQ.normalize_requests(att, _zones(spark)))
    out, _ = RU.consume(norm, ttl=100.0)
    got = sorted((r.ts, r.outcome) for r in out.collect())
    assert got == [(10.0, "hit"), (10.0, "miss_ok"), (20.0, "dlq")]


def test_parameter_sets_cover_valid_attempts(spark, sf001):
    total = J.parameter_sets(spark, sf001).agg(F.sum("attempts")).first()[0]
    errors = J.request_errors(spark, sf001).agg(F.sum("attempts")).first()[0] or 0
    assert total + errors == spark.read.parquet(f"{sf001}/attempts.parquet").count()


def test_retry_passes_by_hand(spark):
    from zonewatch.operators.retries import reprocess

    # Made-up attempts: (id, retry_count, ts, backend answered).
    rows = [
        ("ok-first", 0, 1.0, True),
        ("pending-after-one", 0, 2.0, False),
        ("ok-second", 0, 3.0, False), ("ok-second", 1, 4.0, True),
        ("dead", 0, 5.0, False), ("dead", 1, 6.0, False), ("dead", 2, 7.0, False),
        ("tie", 0, 8.0, False), ("tie", 0, 8.0, True),
        ("late-first", 1, 9.0, True),
    ]
    full = [dict(id=i, type="Q1", zone_id="Z1", confidence_min=0.5, retry_count=rc, created_at=ts, zone_id_b=None,
                 bins=None, last_error=None, topic="queries.main", ts=ts, backend_ok=ok, latencia_ms=1.0,
                 consumer_id="c1", escenario="run") for i, rc, ts, ok in rows]
    norm = RQ.normalize_requests(spark.createDataFrame(full, ATTEMPTS_SCHEMA), _zones(spark))
    import tempfile

    out = reprocess(spark, norm, tempfile.mkdtemp(prefix="passes-") + "/p")
    got = {r.id: (r.final_status, r.attempts, r.last_ts) for r in out.collect()}
    assert got == {
        "ok-first": ("ok", 1, 1.0),
        "pending-after-one": ("pending", 1, 2.0),
        "ok-second": ("ok", 2, 4.0),
        "dead": ("dlq", 3, 7.0),
        "tie": ("ok", 1, 8.0),
    }


def test_retry_passes_stop_when_nothing_is_left(spark):
    from zonewatch.operators.retries import reprocess

    # Made-up attempts that all succeed on the first try.
    full = [dict(id=f"r{i}", type="Q1", zone_id="Z1", confidence_min=0.5, retry_count=0, created_at=1.0,
                 zone_id_b=None, bins=None, last_error=None, topic="queries.main", ts=float(i), backend_ok=True,
                 latencia_ms=1.0, consumer_id="c1", escenario="run") for i in range(3)]
    norm = RQ.normalize_requests(spark.createDataFrame(full, ATTEMPTS_SCHEMA), _zones(spark))
    import tempfile

    out = reprocess(spark, norm, tempfile.mkdtemp(prefix="passes-") + "/p")
    assert sorted(r.final_status for r in out.collect()) == ["ok", "ok", "ok"]


@pytest.mark.parametrize("frontier_rounds", [0, 1, 2])
def test_pointer_doubling_finds_the_same_long_chain(spark, frontier_rounds):
    rows = [(t, 0, True) for t in range(0, 3000, 30)] + [(t + 7, 1, False) for t in range(0, 3000, 90)]
    norm = RQ.with_result_key(RQ.normalize_requests(_attempts(spark, rows), _zones(spark)))
    out, openers = RU.consume(norm, ttl=100.0, frontier_rounds=frontier_rounds)
    opened = sorted(r.ts for r in out.filter(F.col("outcome") == "miss_ok").collect())
    assert opened == [float(t) for t in range(0, 3000, 120)]
    assert openers.count() == len(opened)


@pytest.mark.parametrize("frontier_rounds", [0, 1])
def test_pointer_doubling_matches_sql_on_tables(spark, data_dir, frontier_rounds):
    norm = RQ.with_result_key(RQ.normalize_requests(
        spark.read.parquet(f"{data_dir}/attempts.parquet"), spark.read.parquet(f"{data_dir}/zones.parquet")))
    out, _ = RU.consume(norm, frontier_rounds=frontier_rounds)
    got = out.select("id", "result_key", "outcome", F.col("retry_count_out").alias("retry_count"), "retried",
                     "consumer_id", "ts", "latencia_ms", "escenario")
    assert_same_rows(got, duck(data_dir).execute(result_sql("consume_requests")).fetchall())


def test_shortest_decimal_text(spark):
    from zonewatch.functions.numeric import shortest_decimal

    values = [0.0, 0.45, 1.2, 0.3, 0.1 + 0.2, 3.0, 1e-20, None, 123456.789, 1.2345678901234567e-4, -2.5e-30]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(shortest_decimal(F.col("v")).alias("t")).collect()]
    assert got[:6] == ["0.0", "0.45", "1.2", "0.3", "0.30000000000000004", "3.0"]
    assert got[6] == "0.00000000000000000001"
    assert got[9:] == ["0.00012345678901234567", "-0.0000000000000000000000000000025"]
    assert got[7] is None and got[8] == "123456.789"
