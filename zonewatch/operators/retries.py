"""Replaying failed requests pass after pass (no result reuse).

Attempt ``k`` of a request is decided by its recorded attempt with
``retry_count = k`` (earliest ``ts``; at equal ``ts`` a successful backend
answer wins).  Pass 0 replays every request that has a first attempt; each
later pass reads the previous pass's retry output, so the loop passes through
a table the way a retry topic does.  Passes stop when nothing is left to
retry or after ``max_attempts`` attempts, when the request is dead-lettered.
Each pass overwrites its own folders, so a rerun of a pass is harmless, and
dead letters are keyed by (id, attempt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.sources.sinks import write_partition

FINAL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("final_status", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("last_ts", T.DoubleType()),
])

RETRY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("last_ts", T.DoubleType()),
])


def deciding_attempts(normalized: DataFrame) -> DataFrame:
    """One row per (id, attempt number): the attempt's outcome and time."""
    ok = F.col("error").isNull() & F.coalesce(F.col("backend_ok"), F.lit(False))
    backend = F.coalesce(F.col("backend_ok"), F.lit(False))
    rows = normalized.filter(F.col("id").isNotNull()).select(
        "id", F.col("retry_n").alias("attempt"), "ts", ok.alias("ok"), backend.alias("backend"))
    # Earliest row decides; at equal times a successful backend answer wins, then a valid request.
    pick = F.min_by(F.struct("ok", "ts"), F.struct(F.col("ts"), ~F.col("backend"), ~F.col("ok")))
    return rows.groupBy("id", "attempt").agg(pick.alias("_d")).select(
        "id", "attempt", F.col("_d.ok").alias("ok"), F.col("_d.ts").alias("ts")
    )


def _pass(spark: SparkSession, root: str, schema: T.StructType, k: int) -> DataFrame:
    """Rows written by pass ``k`` under ``root`` (none when the pass wrote nothing)."""
    full = T.StructType(list(schema.fields) + [T.StructField("pass", T.LongType())])
    return spark.read.schema(full).parquet(root).filter(F.col("pass") == F.lit(k)).select(*schema.fieldNames())


def reprocess(spark: SparkSession, normalized: DataFrame, base: str, max_attempts: int = 3) -> DataFrame:
    """Run the passes; returns one row per replayed request with its final status."""
    decided = deciding_attempts(normalized).persist()
    spark.createDataFrame([], FINAL_SCHEMA).write.mode("ignore").parquet(f"{base}/final/pass=-1")
    spark.createDataFrame([], RETRY_SCHEMA).write.mode("ignore").parquet(f"{base}/retry/pass=-1")
    pending = decided.filter(F.col("attempt") == 0).select("id", F.lit(0).alias("attempt"), F.lit(None).cast("double").alias("last_ts"))
    for k in range(max_attempts):
        this = pending.join(decided, ["id", "attempt"], "left").select(
            "id", "attempt", F.col("ok"), F.coalesce(F.col("ts"), F.col("last_ts")).alias("ts"),
            F.col("ts").isNull().alias("missing"),
        )
        last = k == max_attempts - 1
        final = this.filter(F.col("ok") | F.col("missing") | F.lit(last)).select(
            "id",
            F.when(F.col("missing"), F.lit("pending")).when(F.col("ok"), F.lit("ok")).otherwise(F.lit("dlq")).alias("final_status"),
            F.when(F.col("missing"), F.col("attempt")).otherwise(F.col("attempt") + 1).cast("int").alias("attempts"),
            F.col("ts").alias("last_ts"),
        )
        write_partition(final, f"{base}/final", "pass", k)
        if last:
            dead = _pass(spark, f"{base}/final", FINAL_SCHEMA, k).filter(F.col("final_status") == "dlq")
            write_partition(dead.select("id", "attempts"), f"{base}/dlq", "pass", k)
            break
        retry = this.filter(~F.col("ok") & ~F.col("missing")).select(
            "id", (F.col("attempt") + 1).cast("int").alias("attempt"), F.col("ts").alias("last_ts"))
        write_partition(retry, f"{base}/retry", "pass", k + 1)
        pending = _pass(spark, f"{base}/retry", RETRY_SCHEMA, k + 1)
        if pending.isEmpty():
            break
    decided.unpersist()
    return spark.read.schema(FINAL_SCHEMA).parquet(f"{base}/final").select(*FINAL_SCHEMA.fieldNames())
