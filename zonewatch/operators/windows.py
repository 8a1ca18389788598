"""Sliding-window service metrics and the stored window table.

The same aggregate definitions serve the batch job over the event log and the
stream job over the metrics topic: per window, counts per outcome, ok
throughput per minute, approximate p50/p95 of ok latency, hit rate over ok
events and retry rate over all events.  Window length for throughput comes
from the window's own bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.numeric import ratio_or_zero, round_half_up
from zonewatch.functions.timefmt import epoch_bucket_start, parse_iso_instant, seconds_between, utc_second_text
from zonewatch.operators.quantiles import exact_percentiles
from zonewatch.sources.tables import WINDOW_METRIC_COLUMNS

WINDOW_S = 60
SLIDE_S = 30
WATERMARK = "2 minutes"

COUNT_COLUMNS = ("total_events", "ok_events", "hit_events", "miss_ok_events", "retry_events", "dlq_count")


def window_aggregates(outcome: Column, latency: Column) -> list[Column]:
    """Aggregate expressions of one window (counts and a latency sketch)."""
    ok = F.coalesce(outcome.isin("hit", "miss_ok"), F.lit(False))

    def n(value: str) -> Column:
        return F.count_if(F.coalesce(outcome == F.lit(value), F.lit(False)))

    return [
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(ok).alias("ok_events"),
        n("hit").alias("hit_events"),
        n("miss_ok").alias("miss_ok_events"),
        n("retry").alias("retry_events"),
        n("dlq").alias("dlq_count"),
        F.percentile_approx(F.when(ok, latency), F.array(F.lit(0.5), F.lit(0.95)), 10000).alias("_lat"),
    ]


def window_measures(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Rates, rounded latencies and the document id from window aggregates.

    ``agg`` carries ``window_start``/``window_end`` plus the aggregate columns.
    """
    minutes = seconds_between(F.col("window_end"), F.col("window_start")) / F.lit(60.0)
    return agg.select(
        *keys,
        "window_start",
        "window_end",
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        round_half_up(F.col("ok_events") / minutes, 2).alias("throughput_per_min"),
        round_half_up(F.col("_lat")[0], 2).alias("latency_p50_ms"),
        round_half_up(F.col("_lat")[1], 2).alias("latency_p95_ms"),
        round_half_up(ratio_or_zero(F.col("hit_events"), F.col("ok_events")), 4).alias("hit_rate"),
        round_half_up(ratio_or_zero(F.col("retry_events"), F.col("total_events")), 4).alias("retry_rate"),
        F.concat_ws("_", utc_second_text(F.col("window_start")), utc_second_text(F.col("window_end"))).alias("doc_id"),
    )


def sliding_windows_epoch(events: DataFrame, width_s: int = WINDOW_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Tag each event with every epoch-aligned window [start, start + width) holding its ``ts``.

    Membership is decided on the epoch seconds themselves, so an event a
    fraction of a microsecond before a boundary stays in the earlier window.
    Events with null ``ts`` or ``ts <= 0`` are left out.
    """
    copies = -(-width_s // slide_s)
    base = F.floor(F.col("ts") / F.lit(float(slide_s)))
    starts = F.array(*[(base - F.lit(k)) * F.lit(slide_s) for k in range(copies)])
    return (
        events.filter(F.col("ts").isNotNull() & (F.col("ts") > F.lit(0.0)))
        .select("*", F.explode(starts).alias("_start"))
        .filter(F.col("ts") < F.col("_start") + F.lit(width_s))
        .withColumn("window_start", F.timestamp_seconds(F.col("_start")))
        .withColumn("window_end", F.timestamp_seconds(F.col("_start") + F.lit(width_s)))
        .drop("_start")
    )


def window_metrics_batch(events: DataFrame, width_s: int = WINDOW_S, slide_s: int = SLIDE_S,
                         exact: bool = False) -> DataFrame:
    """Per run and window: counts, throughput, latency percentiles, rates and doc id.

    Percentiles come from a sketch, or with ``exact`` are the values at rank ``ceil(n * p)``.
    """
    keys = ["escenario", "window_start", "window_end"]
    tagged = sliding_windows_epoch(events, width_s, slide_s)
    aggregates = window_aggregates(F.col("outcome"), F.col("latencia_ms"))
    if not exact:
        return window_measures(tagged.groupBy(*keys).agg(*aggregates), ["escenario"])
    ok = tagged.where(F.col("outcome").isin("hit", "miss_ok"))
    latency = exact_percentiles(ok, keys, "latencia_ms", {"_p50": 0.5, "_p95": 0.95}, method="rank")
    agg = tagged.groupBy(*keys).agg(*aggregates[:-1]).join(latency, keys, "left")
    return window_measures(agg.withColumn("_lat", F.array("_p50", "_p95")), ["escenario"])


def compare_windows(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Windows recomputed from the event log against the stored ones, per run and document.

    ``status`` is ``missing`` (from the store), ``extra`` (only stored),
    ``equal`` when all counts agree, a null only with a null, else ``different``.
    """
    keys = ["escenario", "doc_id"]
    sides = [df.select(*keys, F.struct(*COUNT_COLUMNS).alias(name)) for df, name in ((log, "_log"), (stored, "_stored"))]
    both = sides[0].join(sides[1], keys, "full")
    logged, kept = F.col("_log.total_events"), F.col("_stored.total_events")
    return both.select(
        *keys, logged.alias("log_events"), kept.alias("stored_events"),
        (F.coalesce(logged, F.lit(0)) - F.coalesce(kept, F.lit(0))).alias("lost_events"),
        F.when(F.col("_stored").isNull(), "missing").when(F.col("_log").isNull(), "extra")
        .when(F.col("_log") == F.col("_stored"), "equal").otherwise("different").alias("status"),
    )


def repaired_windows(log: DataFrame, stored: DataFrame, compared: DataFrame) -> DataFrame:
    """The stored windows with those of the log in place of missing and different ones."""
    keys = ["escenario", "doc_id"]
    damaged = compared.where(F.col("status").isin("missing", "different")).select(*keys)
    return stored.join(damaged, keys, "left_anti").unionByName(log.join(damaged, keys, "left_semi").select(*stored.columns))


def latest_windows(docs: DataFrame, extra_order: list[str] | None = None, per_run: bool = False) -> DataFrame:
    """One row per ``doc_id``, or with ``per_run`` per run and ``doc_id``: the row
    with the latest parsed ``ingested_at``.

    Rows whose ``ingested_at`` does not parse lose to any row with a time;
    remaining ties go to the larger ``escenario``, then to the later of
    ``extra_order`` (for instance a batch id).  Merging is order-free, so
    replaying or re-splitting the input gives the same table.
    """
    cols = [c for c in docs.columns if c not in (extra_order or [])]
    parsed = parse_iso_instant(F.col("ingested_at"))
    rank = F.struct(parsed.isNotNull(), parsed, F.col("escenario"), *[F.col(c) for c in (extra_order or [])])
    return docs.groupBy(*["escenario"] * per_run, "doc_id").agg(F.max_by(F.struct(*cols), rank).alias("_w")).select(
        *[F.col(f"_w.{c}").alias(c) for c in cols]
    )


def first_n_windows(docs: DataFrame, n: int) -> DataFrame:
    """The ``n`` earliest stored windows by ``window_end`` (a bounded read, for
    clients that page through the table); reports read the whole table."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return docs.orderBy("window_end", "doc_id", "escenario").limit(n)


def export_columns(docs: DataFrame) -> DataFrame:
    """The run column plus the thirteen report columns, in report order."""
    return docs.select("escenario", *WINDOW_METRIC_COLUMNS)


def freshness(docs: DataFrame) -> DataFrame:
    """Seconds from window end to the time the window row was written.

    Rows whose ``ingested_at`` is missing or does not parse are skipped;
    negative values (written before the window closed) are kept.
    Returns ``escenario, doc_id, window_end, ingested_at, lag_s`` (unrounded).
    """
    ing = parse_iso_instant(F.col("ingested_at"))
    return (
        docs.select("escenario", "doc_id", "window_end", ing.alias("ingested_at"))
        .filter(F.col("ingested_at").isNotNull())
        .withColumn("lag_s", seconds_between(F.col("ingested_at"), F.col("window_end")))
    )


def recent_panels(docs: DataFrame, last_s: int = 1800, width_s: int = 60) -> DataFrame:
    """The panels over the windows that end in the last ``last_s`` seconds of each run, both ends included."""
    # One row per run: adaptive execution broadcasts the ends when they are few.
    ends = docs.groupBy("escenario").agg(F.max("window_end").alias("_last"))
    recent = docs.join(ends, "escenario").where(seconds_between(F.col("_last"), F.col("window_end")) <= F.lit(last_s))
    return dashboard_panels(recent, width_s)


def dashboard_panels(docs: DataFrame, width_s: int = 300, since: str | None = None, until: str | None = None) -> DataFrame:
    """Stored windows re-aggregated into epoch-aligned buckets of ``window_end``.

    ``since`` and ``until`` (UTC timestamps, both inclusive) keep the windows
    that end in that range.
    """
    if since is not None:
        docs = docs.filter(F.col("window_end") >= F.lit(since).cast("timestamp"))
    if until is not None:
        docs = docs.filter(F.col("window_end") <= F.lit(until).cast("timestamp"))
    return docs.groupBy("escenario", epoch_bucket_start(F.col("window_end"), width_s).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.max("throughput_per_min").alias("throughput_max"),
        F.avg("latency_p50_ms").alias("p50_avg"),
        F.avg("latency_p95_ms").alias("p95_avg"),
        F.avg("hit_rate").alias("hit_rate_avg"),
        F.avg("retry_rate").alias("retry_rate_avg"),
        F.max("ok_events").alias("ok_max"),
        F.max("retry_events").alias("retry_max"),
        F.max("dlq_count").alias("dlq_max"),
    )
