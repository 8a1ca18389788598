"""Serving requests from a result store that was filled beforehand.

All requests here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from zonewatch.operators import answers as AN
from zonewatch.operators import requests as RQ
from zonewatch.plans import request_jobs
from zonewatch.sources.tables import ATTEMPTS_SCHEMA, read_zones

START = 1_000_000.0


def attempts(spark, rows: list[dict]):
    base = {f: None for f in ATTEMPTS_SCHEMA.fieldNames()} | {
        "type": "Q1", "zone_id": "Z1", "confidence_min": 0.5, "topic": "queries.main", "backend_ok": True,
        "latencia_ms": 5.0, "consumer_id": "c", "escenario": "run",
    }
    return spark.createDataFrame([tuple((base | r)[f] for f in base) for r in rows], ATTEMPTS_SCHEMA)


@pytest.fixture(scope="module")
def served(spark, sf001):
    rows = [
        {"id": "a", "ts": START, "backend_ok": False},
        {"id": "b", "ts": START + 1799, "backend_ok": False},
        {"id": "c", "ts": START + 1800, "backend_ok": False, "retry_count": 1},
        {"id": "d", "ts": START + 1801},
        {"id": "e", "ts": START + 1801 + 3599},
        {"id": "f", "ts": START + 10, "confidence_min": 0.45},
        {"id": "g", "ts": START + 11, "confidence_min": 0.45, "backend_ok": False},
        {"id": "h", "ts": START + 12, "zone_id": "nowhere", "retry_count": 2},
        {"id": "i", "ts": START + 7000, "escenario": "later"},
    ]
    keyed = RQ.with_result_key(RQ.normalize_requests(attempts(spark, rows), read_zones(spark, sf001)))
    store = spark.createDataFrame([("count:Z1:conf=0.5", "stored")], "result_key string, answer string")
    fresh = spark.createDataFrame([("count:Z1:conf=0.5", "new"), ("count:Z1:conf=0.45", "other")], store.schema)
    return AN.serve(keyed, store, fresh)


def test_stored_answers_last_half_an_hour_into_a_run(served):
    rows = {r["id"]: tuple(r)[5:] for r in served.collect()}
    before = START - 1800
    assert rows == {
        "a": ("hit", before, "precomputed", "stored"),
        "b": ("hit", before, "precomputed", "stored"),
        "c": ("retry", None, None, None),
        "d": ("miss_ok", START + 1801, None, "new"),
        "e": ("hit", START + 1801, "run", "new"),
        "f": ("miss_ok", START + 10, None, "other"),
        "g": ("hit", START + 10, "run", "other"),
        "h": ("dlq", None, None, None),
        "i": ("hit", START + 7000 - 1800, "precomputed", "stored"),
    }
    assert {r["id"]: r["retry_count"] for r in served.collect()}["c"] == 1


def test_new_answers_go_to_the_store_by_key(spark, served, tmp_path):
    store = str(tmp_path / "store")
    spark.createDataFrame([("count:Z1:conf=0.5", "stored")], "result_key string, answer string").withColumn(
        "stored_at", F.lit("2026-04-01").cast("timestamp")).write.parquet(store)
    AN.write_answers(served, store)
    AN.write_answers(served, store)
    own = {r["result_key"]: r["answer"] for r in AN.read_store(spark, store, "run").collect()}
    assert own == {"count:Z1:conf=0.5": "new", "count:Z1:conf=0.45": "other"}
    assert [r["answer"] for r in AN.read_store(spark, store).collect()] == ["stored"]


def test_runs_are_served_from_precomputed_answers(spark, data_dir, tmp_path):
    store = str(tmp_path / "store")
    request_jobs.precompute_answers(spark, data_dir, store)
    served = request_jobs.serve_from_store(spark, data_dir, store).cache()
    assert served.count() == spark.read.parquet(f"{data_dir}/attempts.parquet").count()
    first = served.groupBy("escenario").agg(F.min("ts").alias("first"))
    initial = AN.read_store(spark, store)
    early = served.join(first, "escenario").where(F.col("ts") < F.col("first") + 1800).join(initial, "result_key")
    assert {r["outcome"] for r in early.select("outcome").distinct().collect()} == {"hit"}
    assert early.where(~F.col("result").eqNullSafe(F.col("answer"))).isEmpty()
    # What the backend answers later reads like the stored answer of the same key.
    fresh = served.where(F.col("outcome") == "miss_ok").select("result_key", "result").distinct().join(initial, "result_key")
    for row in fresh.collect():
        new, old = json.loads(row["result"]), json.loads(row["answer"])
        if isinstance(old, list):
            assert new == old
        else:
            assert new.keys() == old.keys()
            assert all(new[k] == pytest.approx(old[k]) for k in old)
    assert served.where("outcome in ('hit', 'miss_ok') and (result is null or stored_at is null)").isEmpty()
