"""The second consumer: it takes up the retry messages that failed attempts leave.

``start_labelling`` is the side that both consumers share.  It keeps every
attempt with its outcome in one result store and, when more of a run arrives,
labels that run anew in event-time order, so outcomes don't depend on the order
of arrival.  Failures leave retry messages, or dead letters after the last
attempt.  ``start_retry_consumer`` reads those messages as a stream of its own
and finds the delivery that handled each.

Everything written for a run carries the micro-batch that labelled it
(``version``); the newest version of a run replaces the older ones.  A run lasts
minutes to hours, which bounds what is labelled again.  Replayed micro-batches
replace their own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from zonewatch.operators import requests as RQ
from zonewatch.operators import reuse as RU
from zonewatch.sources.sinks import write_batch, write_partition

ATTEMPT_COLUMNS = ["escenario", "result_key", "id", "topic", "ts", "retry_n", "error", "backend_ok"]
STORE_SCHEMA = (
    StructType().add("escenario", "string").add("result_key", "string").add("id", "string").add("topic", "string")
    .add("ts", "double").add("retry_n", "integer").add("error", "string").add("backend_ok", "boolean")
    .add("outcome", "string").add("version", "long")
)
#: A message without an id only says that its run has a new version.
MESSAGE_SCHEMA = (
    StructType().add("escenario", "string").add("id", "string").add("retry_count", "integer").add("failed_ts", "double")
    .add("version", "long")
)
HANDLED_SCHEMA = (
    StructType().add("escenario", "string").add("id", "string").add("retry_count", "integer").add("failed_ts", "double")
    .add("handled_ts", "double").add("outcome", "string").add("wait_s", "double").add("version", "long").add("batch_id", "long")
)
RETRY_TOPIC = "queries.retry"
#: Which outcome counts when a message was delivered more than once at the same time.
PREFERRED = ["miss_ok", "hit", "retry", "dlq"]


def _newest(versioned: DataFrame) -> DataFrame:
    return versioned.groupBy("escenario").agg(F.max("version").alias("version"))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _create(spark: SparkSession, path: str, schema: StructType, partition: str) -> None:
    columns = StructType([f for f in schema.fields if f.name != partition])
    spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{path}/{partition}=-1")


def messages_left(labelled: DataFrame, dead: bool = False) -> DataFrame:
    """The retry messages (or dead letters) of labelled attempts, equal ones as one.

    ``failed_ts`` is the earliest failure that left the message.  Attempts
    without an id can't be taken up again and leave none.
    """
    failed = labelled.where((F.col("outcome") == ("dlq" if dead else "retry")) & F.col("id").isNotNull())
    return failed.groupBy("escenario", "id", (F.col("retry_n") + 1).alias("retry_count")).agg(F.min("ts").alias("failed_ts"))


def handled_messages(messages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each message with the first delivery on the retry topic at or after its failure.

    Messages that nothing has taken up yet are ``pending``.
    """
    place = F.array_position(F.array(*[F.lit(name) for name in PREFERRED]), F.col("outcome"))
    deliveries = labelled.where(F.col("topic") == RETRY_TOPIC).select(
        "escenario", "id", F.col("retry_n").alias("retry_count"), F.struct("ts", place.alias("place"), "outcome").alias("_by"))
    key = ["escenario", "id", "retry_count"]
    first = messages.join(deliveries, key).where(F.col("_by.ts") >= F.col("failed_ts")).groupBy(*key).agg(F.min("_by").alias("_by"))
    return messages.join(first, key, "left").select(
        *key, "failed_ts", F.col("_by.ts").alias("handled_ts"), F.coalesce("_by.outcome", F.lit("pending")).alias("outcome"),
        (F.col("_by.ts") - F.col("failed_ts")).alias("wait_s"),
    )


def label_batch(batch: DataFrame, version: int, zones: DataFrame, out_dir: str, ttl: float, max_attempts: int) -> None:
    """Label the runs that have attempts in ``batch`` and write what their failures leave."""
    spark = batch.sparkSession
    new = RQ.with_result_key(RQ.normalize_requests(batch, zones)).select(*ATTEMPT_COLUMNS).checkpoint()
    runs = new.select("escenario").distinct()
    earlier = _newest(_read(spark, f"{out_dir}/retry", MESSAGE_SCHEMA).where(F.col("version") < version)).join(runs, "escenario")
    known = _read(spark, f"{out_dir}/store", STORE_SCHEMA).join(earlier, ["escenario", "version"]).select(*ATTEMPT_COLUMNS)
    labelled, _ = RU.consume(new.unionByName(known).checkpoint(), ttl, max_attempts)
    write_partition(labelled.select(*ATTEMPT_COLUMNS, "outcome"), f"{out_dir}/store", "version", version)

    stored = _read(spark, f"{out_dir}/store", STORE_SCHEMA).where(F.col("version") == version)
    write_partition(messages_left(stored, dead=True), f"{out_dir}/dlq", "version", version)
    # Written last: a message is only read once all it refers to is there.
    write_partition(messages_left(stored).unionByName(runs, allowMissingColumns=True), f"{out_dir}/retry", "version", version)


def start_labelling(attempts: DataFrame, zones: DataFrame, out_dir: str, checkpoint_dir: str, ttl: float = RU.TTL_S,
                    max_attempts: int = RU.MAX_ATTEMPTS) -> StreamingQuery:
    """Label a stream of request attempts, first tries and retries alike."""
    _create(attempts.sparkSession, f"{out_dir}/store", STORE_SCHEMA, "version")
    for route in ("retry", "dlq"):
        _create(attempts.sparkSession, f"{out_dir}/{route}", MESSAGE_SCHEMA, "version")
    return (
        attempts.writeStream.foreachBatch(lambda df, n: label_batch(df, n, zones, out_dir, ttl, max_attempts))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def start_retry_consumer(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Take up the retry messages under ``out_dir`` that were not taken up before."""
    _create(spark, f"{out_dir}/handled", HANDLED_SCHEMA, "batch_id")

    def take_up(batch: DataFrame, batch_id: int) -> None:
        messages = batch.join(_newest(batch), ["escenario", "version"]).checkpoint()
        of_runs = messages.where(F.col("id").isNull()).select("escenario", "version")
        labelled = _read(spark, f"{out_dir}/store", STORE_SCHEMA).join(of_runs, ["escenario", "version"])
        handled = handled_messages(messages.where(F.col("id").isNotNull()), labelled).join(of_runs, "escenario")
        write_batch(handled.unionByName(of_runs, allowMissingColumns=True), f"{out_dir}/handled", batch_id)

    return (
        spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{out_dir}/retry").writeStream.foreachBatch(take_up)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def read_handled(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per retry message: how it was handled and how long it waited."""
    rows = _read(spark, f"{out_dir}/handled", HANDLED_SCHEMA)
    current = rows.join(_newest(rows), ["escenario", "version"]).where(F.col("id").isNotNull())
    # A replayed labelling batch sends its messages again; they say the same.
    return current.select(*HANDLED_SCHEMA.names[:-2]).distinct()
