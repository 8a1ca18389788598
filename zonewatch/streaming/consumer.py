"""The request consumer and the reuse labels as streaming jobs.

``start_consumer`` reads request attempts as a stream and, per micro-batch:
answers reuse from the stored periods (the store is a table of period
openers partitioned by period and batch), routes failures to the retry or dead-letter
folder with the attempt count raised and ``last_error`` set, stores the new
periods, and appends one metric event per attempt to the event log.  Every
output of batch ``n`` goes to its own ``batch_id=n`` folder and is replaced
when the batch is replayed, and the checkpoint records which batches are
done, so a restart neither loses nor repeats outputs.

Across batches attempts are taken in arrival order: one that falls into any
period stored before is a hit, however late it comes.  The others of a batch
are taken in ``(ts, id, retry_count)`` order.

``start_reuse_labels`` keeps the same periods and only labels the attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonewatch.operators import requests as RQ
from zonewatch.operators import reuse as RU
from zonewatch.sources.sinks import write_batch
from zonewatch.sources.tables import ATTEMPTS_SCHEMA

STORE_SCHEMA = T.StructType([
    T.StructField("escenario", T.StringType()),
    T.StructField("result_key", T.StringType()),
    T.StructField("stored_at", T.DoubleType()),
    T.StructField("opener_id", T.StringType()),
    T.StructField("period", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

EVENT_COLUMNS = ["id", "result_key", "outcome", "retry_count", "retried", "consumer_id", "ts", "latencia_ms", "escenario"]

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("result_key", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("retried", T.BooleanType()),
    T.StructField("consumer_id", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("latencia_ms", T.DoubleType()),
    T.StructField("escenario", T.StringType()),
])


KEYS = ["escenario", "result_key"]


def _with_stored_period(attempts: DataFrame, store_dir: str, batch_id: int, ttl: float) -> DataFrame:
    """Add ``stored_at``: the start of the period, stored by batches before
    ``batch_id``, that covers the attempt; null without one.

    The store is partitioned by ``period`` (stored time in ttl-sized steps);
    only periods that can cover these attempts are read, so the read stays
    bounded however long the stream runs.
    """
    finite = F.when(F.abs("ts") < F.lit(float("inf")), F.col("ts"))
    first, last = attempts.agg(F.min(finite), F.max(finite)).first()
    store = attempts.sparkSession.read.schema(STORE_SCHEMA).parquet(store_dir).filter(F.col("batch_id") < F.lit(batch_id))
    if first is not None:
        store = store.filter(F.col("period").between(int(first // ttl) - 1, int(last // ttl)))
    # A late success may have opened a period that reaches into the next one: it ends there.
    following = F.lead("stored_at").over(Window.partitionBy(*KEYS).orderBy("stored_at"))
    periods = store.select(*KEYS, "stored_at", "period").distinct().withColumn(
        "_ends", F.least(F.col("stored_at") + F.lit(ttl), following)
    ).withColumn("_step", F.explode(F.array(F.col("period"), F.col("period") + 1))).drop("period")
    a, p = attempts.withColumn("_step", F.floor(F.col("ts") / F.lit(ttl))).alias("a"), periods.alias("p")
    covered = [F.col(f"a.{k}").eqNullSafe(F.col(f"p.{k}")) for k in KEYS] + [
        F.col("a._step") == F.col("p._step"), F.col("a.ts") >= F.col("p.stored_at"), F.col("a.ts") < F.col("p._ends"),
    ]
    return a.join(p, covered, "left").select(*[F.col(f"a.{c}") for c in attempts.columns], "p.stored_at")


def _label_batch(keyed: DataFrame, batch_id: int, store_dir: str, ttl: float, max_attempts: int) -> DataFrame:
    """Label one micro-batch of keyed attempts and store the periods it opens.

    Adds ``outcome``, ``retry_count_out``, ``retried`` and ``stored_at`` (null
    for a failure).
    """
    attempts = _with_stored_period(keyed, store_dir, batch_id, ttl).checkpoint()
    added = ["outcome", "retry_count_out", "retried", "stored_at"]
    reused = attempts.filter(F.col("stored_at").isNotNull()).select(
        *keyed.columns, F.lit("hit").alias("outcome"), F.col("retry_n").cast("int").alias("retry_count_out"),
        (F.col("retry_n") > 0).alias("retried"), "stored_at",
    )
    fresh, openers = RU.consume(attempts.filter(F.col("stored_at").isNull()).drop("stored_at"), ttl, max_attempts)
    labelled = fresh.withColumn("stored_at", F.col("_opener.ts")).select(*keyed.columns, *added).unionByName(reused)
    (
        openers.select(
            *KEYS, F.col("_o.ts").alias("stored_at"), F.col("_o.id").alias("opener_id"),
            F.floor(F.col("_o.ts") / F.lit(ttl)).cast("long").alias("period"), F.lit(batch_id).cast("long").alias("batch_id"),
        )
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("period", "batch_id").parquet(store_dir)
    )
    return labelled


def _create_store(spark: SparkSession, store_dir: str) -> None:
    empty = spark.createDataFrame([], T.StructType(STORE_SCHEMA.fields[:-2]))
    empty.write.mode("ignore").parquet(f"{store_dir}/period=-1/batch_id=-1")


def _last_error(error_col: str = "error") -> F.Column:
    return F.struct(
        F.lit(None).cast("int").alias("status_code"),
        F.lit(None).cast("string").alias("body"),
        F.coalesce(F.col(error_col), F.lit("backend_error")).alias("error"),
        F.concat(F.lit("attempt "), F.col("retry_count_out").cast("string"), F.lit(" failed")).alias("msg"),
    )


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, zones: DataFrame, out_dir: str,
                  ttl: float = RU.TTL_S, max_attempts: int = RU.MAX_ATTEMPTS) -> None:
    """Handle one micro-batch of request attempts (idempotent per ``batch_id``)."""
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        norm = RQ.with_result_key(RQ.normalize_requests(batch, zones))
        labelled = _label_batch(norm, batch_id, f"{out_dir}/store", ttl, max_attempts).persist()
        events = labelled.select(*[F.col("retry_count_out").alias("retry_count") if c == "retry_count" else F.col(c)
                                   for c in EVENT_COLUMNS])
        write_batch(events, f"{out_dir}/events", batch_id)
        request_cols = [f.name for f in ATTEMPTS_SCHEMA.fields if f.name not in ("retry_count", "last_error")]
        failed = labelled.filter(F.col("outcome").isin("retry", "dlq")).select(
            *request_cols, F.col("retry_count_out").alias("retry_count"), _last_error().alias("last_error"), "outcome"
        )
        write_batch(failed.filter(F.col("outcome") == "retry").drop("outcome"), f"{out_dir}/retry", batch_id)
        write_batch(failed.filter(F.col("outcome") == "dlq").drop("outcome"), f"{out_dir}/dlq", batch_id)
        labelled.unpersist()
    finally:
        batch.unpersist()


def start_consumer(attempts_stream: DataFrame, zones: DataFrame, out_dir: str, checkpoint_dir: str,
                   ttl: float = RU.TTL_S, max_attempts: int = RU.MAX_ATTEMPTS, available_now: bool = True,
                   processing_time: str = "1 second") -> StreamingQuery:
    """Start the request consumer over a stream of request attempts."""
    spark = attempts_stream.sparkSession
    _create_store(spark, f"{out_dir}/store")
    spark.createDataFrame([], T.StructType(EVENT_SCHEMA.fields)).write.mode("ignore").parquet(f"{out_dir}/events/batch_id=-1")
    for route in ("retry", "dlq"):
        spark.createDataFrame([], ATTEMPTS_SCHEMA).write.mode("ignore").parquet(f"{out_dir}/{route}/batch_id=-1")
    writer = (
        attempts_stream.writeStream
        .foreachBatch(lambda df, bid: process_batch(spark, df, bid, zones, out_dir, ttl, max_attempts))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every metric event the consumer has emitted."""
    return spark.read.schema(T.StructType(EVENT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])).parquet(
        f"{out_dir}/events").select(*EVENT_COLUMNS)


REUSE_LABEL_SCHEMA = T.StructType([
    T.StructField("escenario", T.StringType()),
    T.StructField("result_key", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("stored_at", T.DoubleType()),
])


def start_reuse_labels(keyed_attempts: DataFrame, out_dir: str, checkpoint_dir: str, ttl: float = RU.TTL_S) -> StreamingQuery:
    """Label a stream of keyed attempts hit, success or failure, with the start of the period that serves them.

    ``keyed_attempts`` needs ``escenario, result_key, id, ts, retry_n, error``
    and ``backend_ok``.  Labels go to ``<out_dir>/labels``, periods to
    ``<out_dir>/store``.
    """
    spark = keyed_attempts.sparkSession
    _create_store(spark, f"{out_dir}/store")
    spark.createDataFrame([], REUSE_LABEL_SCHEMA).write.mode("ignore").parquet(f"{out_dir}/labels/batch_id=-1")

    def label(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*KEYS, "id", "ts", "retry_n", "error", "backend_ok")
        labelled = _label_batch(rows, batch_id, f"{out_dir}/store", ttl, RU.MAX_ATTEMPTS)
        name = F.when(F.col("outcome") == "hit", "hit").when(F.col("outcome") == "miss_ok", "success").otherwise("failure")
        write_batch(
            labelled.select(*KEYS, "id", "ts", F.col("retry_n").cast("int").alias("retry_count"), name.alias("label"), "stored_at"),
            f"{out_dir}/labels", batch_id,
        )

    return (
        keyed_attempts.writeStream.foreachBatch(label).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start()
    )


def read_reuse_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every attempt that ``start_reuse_labels`` has labelled."""
    fields = [*REUSE_LABEL_SCHEMA.fields, T.StructField("batch_id", T.LongType())]
    return spark.read.schema(T.StructType(fields)).parquet(f"{out_dir}/labels").drop("batch_id")
