"""Streaming sources.

Tables arrive as Parquet files in a folder (one or more files per trigger);
the fixed schemas of ``zonewatch.sources.tables`` are always given, so a
stream never infers types from its first file.  A message broker can stand in
for the folder by passing ``fmt`` and ``options`` (for instance ``kafka`` with
``subscribe`` and ``startingOffsets``); its ``value`` column then needs the
same decoding as the ``msg_value`` column here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewatch.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``data_dir`` as a stream with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(data_dir, name))


def stream_source(spark: SparkSession, fmt: str, options: dict[str, str], path: str | None = None) -> DataFrame:
    """Any streaming source by format and options (broker, files, ...)."""
    reader = spark.readStream.format(fmt).options(**options)
    return reader.load(path) if path else reader.load()



def _stream_path(data_dir: str, name: str) -> str:
    """File streams watch folders; a glob matching just the table's path streams a
    table stored as one file, and the files of a table stored as a folder."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"
