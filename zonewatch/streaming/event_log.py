"""The metric event log: written by ingestion, one partition per run, and read back.

The log can be read as a table or as a stream of its files, whole or for one
run; a single run is read without opening the files of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonewatch.operators.ordering import with_position
from zonewatch.sources.sinks import write_batch
from zonewatch.sources.tables import METRIC_EVENTS_SCHEMA

LOG_SCHEMA = T.StructType([*METRIC_EVENTS_SCHEMA.fields, T.StructField("event_time", T.TimestampType())])
EVENT_COLUMNS = [c for c in LOG_SCHEMA.fieldNames() if c != "seq"]


def _of_run(log: DataFrame, run: str | None) -> DataFrame:
    log = log if run is None else log.where(F.col("escenario") == run)
    return log.select(*LOG_SCHEMA.fieldNames())


def read_event_log(spark: SparkSession, log_dir: str, run: str | None = None) -> DataFrame:
    """Every stored event, or those of one run."""
    return _of_run(spark.read.schema(LOG_SCHEMA).parquet(log_dir), run)


def stream_event_log(spark: SparkSession, log_dir: str, run: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream that goes on with what is appended later."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _of_run(reader.parquet(log_dir), run)


def distinct_events(events: DataFrame) -> DataFrame:
    """Each distinct event once, with its smallest ``seq`` and its number of ``copies``.

    Rows equal in every column but ``seq`` are one event; nulls are equal.
    """
    merged = events.groupBy(*EVENT_COLUMNS).agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"))
    return merged.select(*LOG_SCHEMA.fieldNames(), "copies")


def replay(events: DataFrame) -> DataFrame:
    """Distinct events with their ``position`` in their run's event-time order."""
    return with_position(distinct_events(events), "escenario", ["event_time", "seq"])


def start_copy(events: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Write a stream of events to ``out_dir``, each micro-batch to its own folder."""
    events.sparkSession.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{out_dir}/batch_id=-1")
    return (
        events.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
