"""Run reports built from stored window rows and backlog figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.numeric import round_half_up
from zonewatch.operators.quantiles import exact_percentiles

SUMMARY_COLUMNS = (
    "escenario", "ventanas", "throughput_max_per_min", "throughput_avg_per_min", "p50_ms_avg", "p95_ms_max",
    "hit_rate_avg", "retry_rate_max", "dlq_total", "backlog_max", "backlog_avg", "recovery_time_s",
    "drain_time_main_s",
)


def window_summary(docs: DataFrame) -> DataFrame:
    """Per run over its window rows, nulls read as 0: count, throughput max and mean,
    mean p50, max p95, mean hit rate, max retry rate and the dead-letter sum.

    Overlapping windows count a dead letter once per window holding it.
    """
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return docs.groupBy("escenario").agg(
        F.count(F.lit(1)).alias("ventanas"),
        round_half_up(F.max(z("throughput_per_min")).cast("double"), 2).alias("throughput_max_per_min"),
        round_half_up(F.avg(z("throughput_per_min")), 2).alias("throughput_avg_per_min"),
        round_half_up(F.avg(z("latency_p50_ms")), 2).alias("p50_ms_avg"),
        round_half_up(F.max(z("latency_p95_ms")).cast("double"), 2).alias("p95_ms_max"),
        round_half_up(F.avg(z("hit_rate")), 4).alias("hit_rate_avg"),
        round_half_up(F.max(z("retry_rate")).cast("double"), 4).alias("retry_rate_max"),
        F.sum(z("dlq_count")).cast("long").alias("dlq_total"),
    )


def scenario_summary(docs: DataFrame, backlog: DataFrame) -> DataFrame:
    """One row per run found in the windows or the backlog; runs without windows
    get zeros, runs without backlog samples get null backlog figures."""
    w = window_summary(docs)
    joined = w.join(backlog, "escenario", "full")
    zeros = {"ventanas": 0, "dlq_total": 0}
    return joined.select(
        "escenario",
        *[
            F.coalesce(F.col(c), F.lit(zeros.get(c, 0.0))).alias(c)
            for c in SUMMARY_COLUMNS[1:9]
        ],
        *SUMMARY_COLUMNS[9:],
    ).select(*SUMMARY_COLUMNS)


def freshness_summary(fresh: DataFrame) -> DataFrame:
    """Per run: count, min, p50, p95 and max of freshness (positions ``floor(n*p)``), 1 dp."""
    pct = exact_percentiles(fresh, ["escenario"], "lag_s", {"p50_s": 0.5, "p95_s": 0.95}, method="position")
    ext = fresh.groupBy("escenario").agg(F.min("lag_s").alias("min_s"), F.max("lag_s").alias("max_s"))
    return pct.join(ext, "escenario").select(
        "escenario",
        F.col("n").cast("long").alias("n"),
        round_half_up(F.col("min_s"), 1).alias("min_s"),
        round_half_up(F.col("p50_s"), 1).alias("p50_s"),
        round_half_up(F.col("p95_s"), 1).alias("p95_s"),
        round_half_up(F.col("max_s"), 1).alias("max_s"),
    )
