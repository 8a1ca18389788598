"""Readers for the input tables.

Every table lives at ``<data_dir>/<name>.parquet``.  Readers select columns by
name so extra source columns never leak in, and Parquet scans get column
pruning and predicate pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.functions.numeric import nan_to_null

ZONES_SCHEMA = T.StructType([
    T.StructField("zone_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lon_max", T.DoubleType()),
    T.StructField("area_km2", T.DoubleType()),
])

BUILDING_COLUMNS = ("latitude", "longitude", "area_in_meters", "confidence")

LAST_ERROR_TYPE = T.StructType([
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("msg", T.StringType()),
])

ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("zone_id", T.StringType()),
    T.StructField("confidence_min", T.DoubleType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("created_at", T.DoubleType()),
    T.StructField("zone_id_b", T.StringType()),
    T.StructField("bins", T.IntegerType()),
    T.StructField("last_error", LAST_ERROR_TYPE),
    T.StructField("topic", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("backend_ok", T.BooleanType()),
    T.StructField("latencia_ms", T.DoubleType()),
    T.StructField("consumer_id", T.StringType()),
    T.StructField("escenario", T.StringType()),
])

METRIC_EVENT_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("consumer_id", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("zona", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("retried", T.BooleanType()),
    T.StructField("latencia_ms", T.DoubleType()),
    T.StructField("created_at", T.DoubleType()),
    T.StructField("ts", T.DoubleType()),
])

METRIC_EVENTS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("escenario", T.StringType())]
    + list(METRIC_EVENT_FIELDS.fields)
)

METRIC_WIRE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
])

OFFSET_SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("escenario", T.StringType()),
    T.StructField("sample_ts", T.TimestampType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("committed", T.LongType()),
])

WINDOW_METRIC_COLUMNS = (
    "window_start", "window_end", "total_events", "ok_events", "hit_events", "miss_ok_events",
    "retry_events", "dlq_count", "throughput_per_min", "latency_p50_ms", "latency_p95_ms",
    "hit_rate", "retry_rate",
)

WINDOW_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("escenario", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("ok_events", T.LongType()),
    T.StructField("hit_events", T.LongType()),
    T.StructField("miss_ok_events", T.LongType()),
    T.StructField("retry_events", T.LongType()),
    T.StructField("dlq_count", T.LongType()),
    T.StructField("throughput_per_min", T.DoubleType()),
    T.StructField("latency_p50_ms", T.DoubleType()),
    T.StructField("latency_p95_ms", T.DoubleType()),
    T.StructField("hit_rate", T.DoubleType()),
    T.StructField("retry_rate", T.DoubleType()),
    T.StructField("ingested_at", T.StringType()),
])

SCHEMAS = {
    "zones": ZONES_SCHEMA,
    "attempts": ATTEMPTS_SCHEMA,
    "metric_events": METRIC_EVENTS_SCHEMA,
    "metric_wire": METRIC_WIRE_SCHEMA,
    "offset_snapshots": OFFSET_SNAPSHOTS_SCHEMA,
    "window_docs": WINDOW_DOCS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, selecting and casting its known columns by name."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def clean_buildings(raw: DataFrame) -> DataFrame:
    """Keep the four analytic columns by name; a NaN area or confidence becomes null.

    Coordinates stay as read so that box filters on them reach the Parquet
    scan; a NaN coordinate fails every box test, so it never reaches a result.
    """
    return raw.select(
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        nan_to_null(F.col("area_in_meters").cast("double")).alias("area_in_meters"),
        nan_to_null(F.col("confidence").cast("double")).alias("confidence"),
    )


def read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building points from the Parquet table, cleaned (see ``clean_buildings``).

    A missing table raises (Spark's path check) instead of yielding an empty set.
    """
    return clean_buildings(spark.read.parquet(table_path(data_dir, "buildings")))


def read_buildings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Building points from a (possibly gzip) CSV with a header.

    Columns are bound by header name, never by position, so extra or
    reordered columns are harmless; values that are not numbers become null.
    """
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    missing = [c for c in BUILDING_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"building source {path} lacks columns {missing}")
    return raw.select(*[nan_to_null(F.col(c).try_cast("double")).alias(c) for c in BUILDING_COLUMNS])
