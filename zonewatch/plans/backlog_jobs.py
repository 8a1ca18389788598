"""Backlog jobs over sampled consumer offsets (``offset_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewatch.operators import backlog as B
from zonewatch.operators.cumulative import cumulative_stats as cumulative_build
from zonewatch.session import run_dir, use_utc
from zonewatch.sources.sinks import write_report_csv
from zonewatch.sources.tables import read_table


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag per run, sample, consumer group and topic."""
    use_utc(spark)
    return B.consumer_lag(read_table(spark, data_dir, "offset_snapshots"))


def backlog_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return B.backlog_series(B.consumer_lag(read_table(spark, data_dir, "offset_snapshots")))


def backlog_series(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Main, retry and dead-letter lag and their total per run and sample; also
    written as one CSV per run with a header."""
    series = backlog_series_frame(spark, data_dir)
    write_report_csv(series.drop("sample_ts"), output_dir or run_dir(spark, "backlog_series"),
                     per_run="escenario", order_by=["t_rel"])
    return series


def backlog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and mean backlog, recovery time and main-queue drain time per run."""
    return B.backlog_summary(backlog_series_frame(spark, data_dir))


def cumulative_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics over the events recorded up to each backlog sample time."""
    use_utc(spark)
    return cumulative_build(read_table(spark, data_dir, "offset_snapshots"), read_table(spark, data_dir, "metric_events"))


def run_timeline(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backlog and running statistics side by side at every sample; also written as one
    CSV per run, in time order."""
    series = backlog_series_frame(spark, data_dir)
    timeline = series.join(cumulative_stats(spark, data_dir), ["escenario", "sample_ts"]).checkpoint()
    write_report_csv(timeline.drop("sample_ts"), output_dir or run_dir(spark, "run_timeline"),
                     per_run="escenario", order_by=["ts"])
    return timeline
