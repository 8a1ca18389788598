"""Consumer lag and backlog from sampled topic offsets.

Snapshots are tiny per (run, sample, group, topic) -- one row per topic
partition -- so every statistic here is a grouped aggregate.  Per-run values
(start time, peaks) are computed as small per-run tables and joined back,
instead of windows over a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.numeric import round_half_up
from zonewatch.functions.timefmt import seconds_between, timestamp_to_epoch

# (output column, consumer group, topic) of the three backlog series.
BACKLOG_SERIES = (
    ("lag_main", "handlers", "queries.main"),
    ("lag_retry", "retry-handlers", "queries.retry"),
    ("lag_dlq", "handlers", "queries.dlq"),
)

LAG_KEYS = ["escenario", "sample_ts", "group_id", "topic"]


def consumer_lag(snapshots: DataFrame) -> DataFrame:
    """Per (run, sample, group, topic): summed end and committed offsets and lag.

    Copies of a partition's sample count once; a null commit counts as 0; the
    lag is clamped at 0 after summing the partitions.
    """
    # One shuffle on (run, sample) serves the copy removal, the sums and the
    # per-sample backlog series; a sample holds one row per group, topic and partition.
    once = snapshots.repartition("escenario", "sample_ts").dropDuplicates(LAG_KEYS + ["partition"])
    agg = once.groupBy(*LAG_KEYS).agg(
        F.sum("end_offset").alias("end_offsets"),
        F.sum(F.coalesce("committed", F.lit(0))).alias("committed"),
        F.count("partition").alias("partitions"),
    )
    return agg.select(
        *LAG_KEYS,
        F.col("end_offsets").cast("long").alias("end_offsets"),
        F.col("committed").cast("long").alias("committed"),
        F.greatest(F.lit(0), F.col("end_offsets") - F.col("committed")).cast("long").alias("lag"),
        F.col("partitions").cast("long").alias("partitions"),
    )


def backlog_series(lag: DataFrame, series=BACKLOG_SERIES) -> DataFrame:
    """Per (run, sample): main, retry and dead-letter lag, their total, and times.

    A (group, topic) missing from a sample counts 0.  ``t_rel`` is seconds from
    the run's first sample (2 dp); ``ts`` is the sample time in epoch seconds (3 dp).
    """
    per_sample = lag.groupBy("escenario", "sample_ts").agg(
        *[
            F.coalesce(
                F.sum(F.when((F.col("group_id") == F.lit(g)) & (F.col("topic") == F.lit(t)), F.col("lag"))),
                F.lit(0),
            ).cast("long").alias(name)
            for name, g, t in series
        ]
    )
    start = lag.groupBy("escenario").agg(F.min("sample_ts").alias("_t0"))
    total = sum((F.col(name) for name, _, _ in series), F.lit(0))
    return per_sample.join(start, "escenario").select(
        "escenario",
        "sample_ts",
        round_half_up(seconds_between(F.col("sample_ts"), F.col("_t0")), 2).alias("t_rel"),
        round_half_up(timestamp_to_epoch(F.col("sample_ts")), 3).alias("ts"),
        *[name for name, _, _ in series],
        total.cast("long").alias("lag_total"),
    )


def backlog_summary(series: DataFrame) -> DataFrame:
    """Per run: peak and mean total backlog, recovery time and main-queue drain time.

    Recovery runs from the earliest peak of ``lag_total`` to the first sample at
    or after it with ``lag_total <= max(1, 5% of peak)``; drain runs from the
    earliest peak of ``lag_main`` to the first sample at or after it with
    ``lag_main = 0``.  Without such a sample the last sample ends the span; a
    zero peak gives 0.
    """
    peaks = series.groupBy("escenario").agg(
        F.max("lag_total").alias("_max_total"),
        F.avg("lag_total").alias("_avg_total"),
        F.max("lag_main").alias("_max_main"),
        F.max("t_rel").alias("_last"),
    )
    with_peaks = series.join(peaks, "escenario")
    peak_times = with_peaks.groupBy("escenario").agg(
        F.min(F.when(F.col("lag_total") == F.col("_max_total"), F.col("t_rel"))).alias("_peak_total"),
        F.min(F.when(F.col("lag_main") == F.col("_max_main"), F.col("t_rel"))).alias("_peak_main"),
    )
    target = F.greatest(F.lit(1.0), F.lit(0.05) * F.col("_max_total"))
    ends = with_peaks.join(peak_times, "escenario").groupBy("escenario").agg(
        F.min(F.when((F.col("t_rel") >= F.col("_peak_total")) & (F.col("lag_total") <= target), F.col("t_rel"))).alias("_rec"),
        F.min(F.when((F.col("t_rel") >= F.col("_peak_main")) & (F.col("lag_main") == 0), F.col("t_rel"))).alias("_drain"),
    )
    out = peaks.join(peak_times, "escenario").join(ends, "escenario")
    recovery = F.when(F.col("_max_total") == 0, F.lit(0.0)).otherwise(
        F.coalesce(F.col("_rec"), F.col("_last")) - F.col("_peak_total"))
    drain = F.when(F.col("_max_main") == 0, F.lit(0.0)).otherwise(
        F.coalesce(F.col("_drain"), F.col("_last")) - F.col("_peak_main"))
    return out.select(
        "escenario",
        round_half_up(F.col("_max_total").cast("double"), 1).alias("backlog_max"),
        round_half_up(F.col("_avg_total"), 1).alias("backlog_avg"),
        round_half_up(recovery.cast("double"), 2).alias("recovery_time_s"),
        round_half_up(drain.cast("double"), 2).alias("drain_time_main_s"),
    )
