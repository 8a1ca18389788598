"""Event-log statistics against their DuckDB statements, plus percentile checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecheck import duck
from zonewatch.operators.quantiles import exact_percentiles
from zonewatch.plans import stats_jobs as J

STATS_JOBS = ["run_stats", "run_outcomes", "run_stats_by_type", "stats_by_consumer", "stats_by_zone", "retry_funnel",
              "request_lifecycle", "last_n_events"]


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(2, 1.5, 3000), [0.0, -1.5, -1.5, 1e-9, 7.0, 7.0, 7.0]])
    groups = np.array(["a"] * 2000 + ["b"] * (len(values) - 2000))
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, values)], "g string, v double")
    lin = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p0": 0.0, "p1": 1.0}).collect()}
    pos = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, method="position").collect()}
    for g in ("a", "b"):
        vals = np.sort(values[groups == g])
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p0", 0.0), ("p1", 1.0)):
            assert math.isclose(lin[g][name], float(np.percentile(vals, p * 100)), rel_tol=1e-12, abs_tol=1e-12)
        for name, p in (("p50", 0.5), ("p95", 0.95)):
            assert pos[g][name] == vals[int(math.floor(len(vals) * p))]
        assert lin[g]["n"] == len(vals)


def test_exact_percentiles_single_value(spark):
    df = spark.createDataFrame([("a", 5.0)], "g string, v double")
    r = exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).first()
    assert r.p50 == 5.0 and r.p95 == 5.0 and r.n == 1


def test_approx_percentiles_within_rank_bounds(spark, data_dir):
    got = {r.escenario: r for r in J.latency_percentiles_approx(spark, data_dir).collect()}
    con = duck(data_dir)
    rows = con.execute(
        "SELECT escenario, list(latencia_ms) FROM metric_events "
        "WHERE outcome IN ('hit','miss_ok') AND latencia_ms > 0 GROUP BY escenario").fetchall()
    for esc, vals in rows:
        vals = np.sort(np.array(vals))
        n = len(vals)
        r = got[esc]
        assert r.n_ok == n
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            below = int(np.sum(vals < v))
            at_or_below = int(np.sum(vals <= v))
            assert below <= math.ceil((p + 0.001) * n)
            assert at_or_below >= math.floor((p - 0.001) * n)


def test_lifecycle_recovered_bounded_by_run_stats(spark, data_dir):
    lc = J.request_lifecycle(spark, data_dir).groupBy("escenario").agg(F.count_if("recovered").alias("r"))
    rs = J.run_stats(spark, data_dir).select("escenario", "recovered_count")
    bad = lc.join(rs, "escenario").filter(F.col("r") > F.col("recovered_count")).count()
    assert bad == 0


def test_prefix_percentiles_match_numpy(spark):
    from zonewatch.operators.quantiles import prefix_percentiles

    rng = np.random.default_rng(11)
    rows = []
    for key in ("a", "b"):
        for _ in range(600):
            rows.append((key, int(rng.integers(0, 12)), float(np.round(rng.lognormal(1, 1.2), 3)), 1))
    rows.append(("a", 3, 0.0, 4))
    df = spark.createDataFrame(rows, "k string, j0 int, v double, c long")
    steps = spark.createDataFrame([(k, j) for k in ("a", "b", "c") for j in range(12)], "k string, j int")
    got = {(r.k, r.j): r for r in prefix_percentiles(df, steps, "k", {"p50": 0.5, "p95": 0.95}).collect()}
    for key in ("a", "b"):
        for j in range(12):
            vals = np.sort(np.concatenate([[v] * c for k, j0, v, c in rows if k == key and j0 <= j]))
            if len(vals) == 0:
                assert (key, j) not in got
                continue
            r = got[(key, j)]
            assert r.n == len(vals)
            assert math.isclose(r.p50, float(np.percentile(vals, 50)), rel_tol=1e-12, abs_tol=1e-12)
            assert math.isclose(r.p95, float(np.percentile(vals, 95)), rel_tol=1e-12, abs_tol=1e-12)
    assert not any(k == "c" for k, _ in got)


def rows_handled(plan) -> int:
    """Most rows that any operator of an executed plan gave."""
    kind = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    children = plan.children()
    inner += [children.apply(i) for i in range(children.size())]
    own = plan.metrics().get("numOutputRows")
    return max([own.get().value() if own.isDefined() else 0, *map(rows_handled, inner)])


def test_prefix_percentiles_do_not_pair_steps_with_all_value_ranges(spark):
    from zonewatch.operators.quantiles import prefix_percentiles

    # Values of both signs over many magnitudes: nearly each has a range of its own.
    rng = np.random.default_rng(5)
    vals = np.round(rng.choice([-1, 1], 3000) * rng.lognormal(0, 4, 3000), 6)
    df = spark.createDataFrame([("a", i // 10, float(v), 1) for i, v in enumerate(vals)], "k string, j0 int, v double, c long")
    steps = spark.createDataFrame([("a", j) for j in range(300)], "k string, j int")
    found = prefix_percentiles(df, steps, "k", {"p5": 0.05, "p50": 0.5, "p95": 0.95})
    for r in found.collect():
        want = np.percentile(vals[:10 * (r.j + 1)], [5, 50, 95])
        assert r.n == 10 * (r.j + 1) and np.allclose([r.p5, r.p50, r.p95], want, rtol=1e-12, atol=0)
    assert rows_handled(found._jdf.queryExecution().executedPlan()) < 50_000
