"""Statistics over the metric event log (one row per handled attempt).

Counts are conditional aggregates in one pass.  Distinct-id statistics go
through one ``groupBy(run, id)`` whose partial aggregation collapses a hot id
(a replayed probe request can hold a tenth of the log) map-side before the
shuffle.  Latency percentiles are exact (see ``quantiles``) unless a job asks
for the approximate sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.numeric import ratio_or_zero
from zonewatch.operators.quantiles import exact_percentiles

OK_OUTCOMES = ("hit", "miss_ok")
MIN_DURATION_S = 1e-6


def is_ok(outcome: Column) -> Column:
    return F.coalesce(outcome.isin(*OK_OUTCOMES), F.lit(False))


def is_outcome(outcome: Column, value: str) -> Column:
    return F.coalesce(outcome == F.lit(value), F.lit(False))


def _usable_ts(ts: Column) -> Column:
    return F.when(ts.isNotNull() & (ts != F.lit(0.0)), ts)


def duration_s(min_ts: Column, max_ts: Column) -> Column:
    """max(1e-6, max - min) over usable times; 1e-6 when none or when max <= 0."""
    span = F.greatest(F.lit(MIN_DURATION_S), max_ts - min_ts)
    return F.when(max_ts.isNull() | (max_ts <= F.lit(0.0)), F.lit(MIN_DURATION_S)).otherwise(span)


def ok_latency_percentiles(events: DataFrame, keys: list[str], exact: bool = True) -> DataFrame:
    """p50_ms / p95_ms of latency over ok events with latency > 0, per group.

    Exact ones interpolate linearly at position ``p * (n - 1)``.  Groups without
    such events are absent (callers fill 0.0).
    """
    sel = events.filter(is_ok(F.col("outcome")) & (F.col("latencia_ms") > F.lit(0.0))).select(*keys, "latencia_ms")
    if exact:
        return exact_percentiles(sel, keys, "latencia_ms", {"p50_ms": 0.5, "p95_ms": 0.95}).drop("n")
    pct = F.percentile_approx("latencia_ms", F.array(F.lit(0.5), F.lit(0.95)), 10000)
    return sel.groupBy(*keys).agg(pct.alias("_p")).select(
        *keys, F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms")
    )


def _with_percentiles(base: DataFrame, events: DataFrame, keys: list[str], exact: bool = True) -> DataFrame:
    pct = ok_latency_percentiles(events, keys, exact)
    joined = base.join(pct, [base[k].eqNullSafe(pct[k]) for k in keys], "left")
    return joined.select(
        *[base[k] for k in keys],
        *[base[c] for c in base.columns if c not in keys],
        F.coalesce(pct["p50_ms"], F.lit(0.0)).alias("p50_ms"),
        F.coalesce(pct["p95_ms"], F.lit(0.0)).alias("p95_ms"),
    )


def id_flags(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, id): whether the id was dead-lettered, retried, or succeeded after a retry.

    A null id and the empty id are each one member.
    """
    return events.groupBy(*keys, "id").agg(
        F.bool_or(is_outcome(F.col("outcome"), "dlq")).alias("has_dlq"),
        F.bool_or(is_outcome(F.col("outcome"), "retry")).alias("has_retry"),
        F.bool_or(is_ok(F.col("outcome")) & F.coalesce(F.col("retried"), F.lit(False))).alias("ok_retried"),
    )


def run_stats(events: DataFrame, keys: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Whole-run statistics per group (default: per ``escenario``)."""
    keys = keys or ["escenario"]
    ts = _usable_ts(F.col("ts"))
    base = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_eventos"),
        F.count_if(is_ok(F.col("outcome"))).alias("ok"),
        F.count_if(is_outcome(F.col("outcome"), "retry")).alias("retries"),
        F.min(ts).alias("ts_min"),
        F.max(ts).alias("ts_max"),
    )
    flags = id_flags(events, keys)
    ids = flags.groupBy(*keys).agg(
        F.count_if(F.col("id").isNotNull() & (F.col("id") != F.lit(""))).alias("consultas_unicas"),
        F.count_if("has_dlq").alias("dlq_count"),
        F.count_if(F.col("ok_retried") & ~F.col("has_dlq")).alias("recovered_count"),
        F.count_if(F.col("ok_retried") | F.col("has_retry")).alias("retried_ids"),
    )
    joined = base.join(ids, keys, "left")
    dur = duration_s(F.col("ts_min"), F.col("ts_max"))
    out = joined.select(
        *keys,
        F.col("total_eventos").cast("long").alias("total_eventos"),
        F.col("consultas_unicas").cast("long").alias("consultas_unicas"),
        dur.alias("duracion_s"),
        (F.col("ok").cast("double") / dur).alias("throughput_ok_per_s"),
        (F.lit(100.0) * F.col("retries") / F.col("total_eventos")).alias("retry_rate_pct"),
        F.col("dlq_count").cast("long").alias("dlq_count"),
        (F.lit(100.0) * F.col("dlq_count") / F.greatest(F.lit(1), F.col("consultas_unicas"))).alias("dlq_rate_pct"),
        F.col("recovered_count").cast("long").alias("recovered_count"),
        (F.lit(100.0) * ratio_or_zero(F.col("recovered_count"), F.col("retried_ids"))).alias("recovery_rate_pct"),
    )
    res = _with_percentiles(out, events, keys, exact)
    return res.select(
        *keys, "total_eventos", "consultas_unicas", "duracion_s", "throughput_ok_per_s", "p50_ms", "p95_ms",
        "retry_rate_pct", "dlq_count", "dlq_rate_pct", "recovered_count", "recovery_rate_pct",
    )


def run_outcomes(events: DataFrame) -> DataFrame:
    """Event count per run and outcome; a null outcome is reported as 'unknown'."""
    return events.groupBy("escenario", F.coalesce("outcome", F.lit("unknown")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("events")
    )


def run_stats_by_type(events: DataFrame, exact: bool = True) -> DataFrame:
    """Per run and query type: outcome counts and ok-latency percentiles."""
    typed = events.withColumn("tipo", F.coalesce("tipo", F.lit("unknown")))
    o = F.col("outcome")
    base = typed.groupBy("escenario", "tipo").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_outcome(o, "hit")).alias("hit"),
        F.count_if(is_outcome(o, "miss_ok")).alias("miss_ok"),
        F.count_if(is_outcome(o, "retry")).alias("retry"),
        F.count_if(is_outcome(o, "dlq")).alias("dlq"),
    )
    return _with_percentiles(base, typed, ["escenario", "tipo"], exact)


def stats_by_consumer(events: DataFrame, exact: bool = True) -> DataFrame:
    """Per run and consumer: volume, ok throughput, latency and share of the run's ok events."""
    ts = _usable_ts(F.col("ts"))
    base = events.groupBy("escenario", "consumer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_ok(F.col("outcome"))).alias("ok_events"),
        F.min(ts).alias("ts_min"),
        F.max(ts).alias("ts_max"),
    )
    run_ok = base.groupBy("escenario").agg(F.sum("ok_events").alias("run_ok"))
    dur = duration_s(F.col("ts_min"), F.col("ts_max"))
    shaped = base.join(run_ok, "escenario").select(
        "escenario", "consumer_id",
        F.col("events").cast("long").alias("events"),
        F.col("ok_events").cast("long").alias("ok_events"),
        dur.alias("duracion_s"),
        (F.col("ok_events").cast("double") / dur).alias("throughput_ok_per_s"),
        ratio_or_zero(F.col("ok_events"), F.col("run_ok")).alias("ok_share"),
    )
    res = _with_percentiles(shaped, events, ["escenario", "consumer_id"], exact)
    return res.select("escenario", "consumer_id", "events", "ok_events", "duracion_s", "throughput_ok_per_s",
                      "p50_ms", "p95_ms", "ok_share")


def stats_by_zone(events: DataFrame, exact: bool = True) -> DataFrame:
    """Per run and zone: volume, hit rate over ok events, retry rate and ok latency."""
    zoned = events.withColumn("zona", F.coalesce("zona", F.lit("unknown")))
    o = F.col("outcome")
    base = zoned.groupBy("escenario", "zona").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_ok(o)).alias("ok_events"),
        F.count_if(is_outcome(o, "hit")).alias("hits"),
        F.count_if(is_outcome(o, "retry")).alias("retries"),
    ).select(
        "escenario", "zona",
        F.col("events").cast("long").alias("events"),
        F.col("ok_events").cast("long").alias("ok_events"),
        ratio_or_zero(F.col("hits"), F.col("ok_events")).alias("hit_rate"),
        ratio_or_zero(F.col("retries"), F.col("events")).alias("retry_rate"),
    )
    return _with_percentiles(base, zoned, ["escenario", "zona"], exact)


def request_lifecycle(events: DataFrame) -> DataFrame:
    """One row per (run, request id): attempts, first/last time, final outcome, fate."""
    ts = _usable_ts(F.col("ts"))
    o = F.col("outcome")
    last = F.max_by(o, F.when(ts.isNotNull(), F.struct(ts, F.col("seq"))))
    return (
        events.filter(F.col("id").isNotNull() & (F.col("id") != F.lit("")))
        .groupBy("escenario", "id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            last.alias("final_outcome"),
            F.bool_or(is_outcome(o, "dlq")).alias("dead_lettered"),
            F.bool_or(is_ok(o) & F.coalesce(F.col("retried"), F.lit(False))).alias("ok_retried"),
        )
        .select(
            "escenario", "id", F.col("events").cast("long").alias("events"), "first_ts", "last_ts",
            F.when(F.col("first_ts").isNotNull(), F.col("final_outcome")).alias("final_outcome"),
            "dead_lettered",
            (F.col("ok_retried") & ~F.col("dead_lettered")).alias("recovered"),
        )
    )


def last_n_events(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently arrived events (largest ``seq``), oldest first.

    Spark plans the ordered limit as a per-partition top-n followed by one merge
    of at most ``n`` rows per partition.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return events.orderBy(F.col("seq").desc()).limit(n).orderBy("seq")


def latency_percentiles_approx(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate ok-latency p50/p95 per run from a mergeable quantile sketch.

    With the default accuracy the rank error is at most ``n / 10000``.
    """
    ok = is_ok(F.col("outcome")) & (F.col("latencia_ms") > F.lit(0.0))
    lat = F.when(ok, F.col("latencia_ms"))
    agg = events.groupBy("escenario").agg(
        F.count(lat).alias("n_ok"),
        F.percentile_approx(lat, F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("_p"),
    )
    return agg.select(
        "escenario", F.col("n_ok").cast("long").alias("n_ok"),
        F.coalesce(F.col("_p")[0], F.lit(0.0)).alias("p50_ms"),
        F.coalesce(F.col("_p")[1], F.lit(0.0)).alias("p95_ms"),
    )


def run_report(events: DataFrame, exact: bool = True) -> DataFrame:
    """One record per run combining ``run_stats`` with the events per outcome and
    the per-type breakdown as maps (outcome -> events, type -> statistics)."""
    outcomes = run_outcomes(events).groupBy("escenario").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("outcome", "events")))).alias("outcomes")
    )
    per_type = run_stats_by_type(events, exact).groupBy("escenario").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            "tipo", F.struct("total", "hit", "miss_ok", "retry", "dlq", "p50_ms", "p95_ms"))))).alias("by_type")
    )
    return run_stats(events, exact=exact).join(outcomes, "escenario", "left").join(per_type, "escenario", "left")


def retry_funnel(lifecycle: DataFrame) -> DataFrame:
    """Per run, requests by how many events they took and how they ended.

    Built on ``request_lifecycle`` rows: ``fate`` is ``dead_letter`` for a
    dead-lettered request, ``recovered`` for one that succeeded after a retry,
    otherwise its final outcome (``unknown`` when it has none).
    """
    fate = (
        F.when(F.col("dead_lettered"), F.lit("dead_letter"))
        .when(F.col("recovered"), F.lit("recovered"))
        .otherwise(F.coalesce(F.col("final_outcome"), F.lit("unknown")))
    )
    return lifecycle.groupBy("escenario", F.col("events").alias("events_per_request"), fate.alias("fate")).agg(
        F.count(F.lit(1)).cast("long").alias("requests")
    )


def time_to_answer(events: DataFrame) -> DataFrame:
    """Per run: requests, those answered and retried, and percentiles of the seconds from
    creation to the first successful event (null when nothing was answered).

    A request is one id and creation time; an id created again is a new request.
    """
    created = F.col("created_at")
    ok = is_ok(F.col("outcome")) & (F.col("ts") != 0)
    requests = events.where((F.col("id") != "") & (created != 0)).groupBy("escenario", "id", "created_at").agg(
        (F.min(F.when(ok, F.col("ts"))) - created).alias("wait"), F.max(is_outcome(F.col("outcome"), "retry")).alias("retried"))
    waits = exact_percentiles(requests, ["escenario"], "wait", {"p50_s": 0.5, "p95_s": 0.95})
    return requests.groupBy("escenario").agg(
        F.count(F.lit(1)).alias("requests"), F.count("wait").alias("answered"), F.count_if("retried").alias("retried"),
        F.max("wait").alias("max_s"),
    ).join(waits.drop("n"), "escenario", "left").select(
        "escenario", "requests", "answered", "retried", "p50_s", "p95_s", "max_s")
