"""The result store: serialized answers by result key, filled beforehand and updated by requests.

Rows without a run were put there beforehand and serve every run; rows with a
run were written while it was served.  New answers are appended, and readers
take the latest row of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.functions.histogram import bucket_lower, bucket_upper
from zonewatch.functions.requests import normalized_result_key
from zonewatch.functions.timefmt import epoch_to_timestamp
from zonewatch.operators import reuse as RU

STORE_SCHEMA = T.StructType([
    T.StructField("escenario", T.StringType()),
    T.StructField("result_key", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
])

#: How long before a run's first attempt its store was filled, in seconds.
FILLED_BEFORE_S = 1800.0


def serialized_answers(answers: DataFrame) -> DataFrame:
    """``result_key`` and ``answer`` (JSON text) of answered parameter sets (see ``requests.answer_parameter_sets``)."""
    def bucket(count: Column, i: Column) -> Column:
        return F.struct(i.alias("bucket"), bucket_lower(i, F.col("bins")).alias("min"),
                        bucket_upper(i, F.col("bins")).alias("max"), count.alias("count"))

    kind = F.col("type")
    compared = F.struct(F.col("zone_id").alias("zone_a"), F.col("zone_id_b").alias("zone_b"), "dens_a", "dens_b", "winner")
    text = (
        F.when(kind == "Q1", F.to_json(F.struct("n")))
        .when(kind == "Q2", F.to_json(F.struct("avg_area", "total_area", "n")))
        .when(kind == "Q3", F.to_json(F.struct("density")))
        .when(kind == "Q4", F.to_json(compared))
        .otherwise(F.to_json(F.transform("hist", bucket)))
    )
    key = normalized_result_key(kind, F.col("zone_id"), F.col("zone_id_b"), F.col("confidence_min"), F.col("bins"))
    return answers.select(key.alias("result_key"), text.alias("answer"))


def read_store(spark: SparkSession, store_dir: str, run: str | None = None) -> DataFrame:
    """The latest answer of every key: those stored beforehand, and those of ``run`` if one is named."""
    rows = spark.read.schema(STORE_SCHEMA).parquet(store_dir)
    own = F.col("escenario").isNull()
    latest = F.max_by(F.struct("answer", "stored_at"), F.struct(F.col("escenario").isNotNull(), "stored_at", "answer"))
    return rows.where(own if run is None else own | (F.col("escenario") == run)).groupBy("result_key").agg(
        latest.alias("_row")).select("result_key", "_row.*")


def write_answers(served: DataFrame, store_dir: str) -> None:
    """Append to the store the newest answer of each run and key that ``served`` attempts brought."""
    newest = served.where(F.col("outcome") == "miss_ok").groupBy("escenario", "result_key").agg(
        F.max("stored_at").alias("stored_at"), F.max_by("result", "stored_at").alias("answer"))
    newest.withColumn("stored_at", epoch_to_timestamp(F.col("stored_at"))).select(
        *STORE_SCHEMA.fieldNames()).write.mode("append").parquet(store_dir)


def serve(keyed: DataFrame, store: DataFrame, fresh: DataFrame, ttl: float = RU.TTL_S,
          max_attempts: int = RU.MAX_ATTEMPTS) -> DataFrame:
    """Every attempt with the answer it returns and where this came from.

    ``keyed`` are normalized attempts with ``result_key``; ``store`` and
    ``fresh`` have ``result_key`` and ``answer``.  In each run the stored rows
    count from half an hour before its first attempt, like a success at that
    time: until they expire every attempt for their key is a hit.
    """
    runs = keyed.groupBy("escenario").agg((F.min("ts") - F.lit(FILLED_BEFORE_S)).alias("ts"))
    # Only keys that a run asks for enter its chain of reuse periods.  The missing attempt count marks a stored row.
    filled = keyed.select("escenario", "result_key").distinct().join(store.select("result_key"), "result_key").join(
        runs, "escenario"
    ).withColumn("backend_ok", F.lit(True))
    labelled, _ = RU.consume(keyed.unionByName(filled, allowMissingColumns=True), ttl, max_attempts)
    attempts = labelled.where(F.col("retry_n").isNotNull())
    stored = F.col("_opener").isNotNull() & F.col("_opener.retry_n").isNull()
    answered = F.col("outcome").isin("hit", "miss_ok")
    return (
        attempts.join(store.select("result_key", F.col("answer").alias("_stored")), "result_key", "left")
        .join(fresh.select("result_key", F.col("answer").alias("_fresh")), "result_key", "left")
        .select(
            "escenario", "id", F.col("retry_n").alias("retry_count"), "ts", "result_key", "outcome",
            F.when(answered, F.col("_opener.ts")).alias("stored_at"),
            F.when(F.col("outcome") == "hit", F.when(stored, "precomputed").otherwise("run")).alias("source"),
            F.when(answered, F.when(stored, F.col("_stored")).otherwise(F.col("_fresh"))).alias("result"),
        )
    )
