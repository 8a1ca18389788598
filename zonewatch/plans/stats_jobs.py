"""Metric event log statistics jobs: each reads ``metric_events`` from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewatch.operators import stats as S
from zonewatch.session import use_utc
from zonewatch.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "metric_events")


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-run volume, throughput, exact latency percentiles and retry, dead-letter
    and recovery rates per run."""
    return S.run_stats(_events(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the whole-run statistics plus events per outcome and the per-type
    breakdown as maps, the single record a run report is printed from."""
    return S.run_report(_events(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per run and outcome."""
    return S.run_outcomes(_events(spark, data_dir))


def run_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and ok-latency percentiles per run and query type."""
    return S.run_stats_by_type(_events(spark, data_dir))


def stats_by_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, ok throughput, latency and ok share per run and consumer."""
    return S.stats_by_consumer(_events(spark, data_dir))


def stats_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, hit rate, retry rate and ok latency per run and zone."""
    return S.stats_by_zone(_events(spark, data_dir))


def request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per request and run: attempts, times, final outcome and fate."""
    return S.request_lifecycle(_events(spark, data_dir))


def retry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per run by number of events and fate (dead letter, recovered, or final outcome)."""
    return S.retry_funnel(S.request_lifecycle(_events(spark, data_dir)))


def last_n_events(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The last ``n`` events in arrival order."""
    return S.last_n_events(_events(spark, data_dir), n)


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ok-latency p50/p95 per run."""
    return S.latency_percentiles_approx(_events(spark, data_dir))


def time_to_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long callers waited per run, from creating a request to its first successful attempt."""
    return S.time_to_answer(_events(spark, data_dir))
