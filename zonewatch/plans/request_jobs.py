"""Request jobs: bulk answering, request-feed quality, result reuse and retries.

All read ``attempts`` (and ``zones``; answering jobs also ``buildings``) from
``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.functions.numeric import shortest_decimal
from zonewatch.operators import answers as AN
from zonewatch.operators import requests as RQ
from zonewatch.operators import retries as RT
from zonewatch.operators import reuse as RU
from zonewatch.operators import zones as Z
from zonewatch.session import run_dir, use_utc
from zonewatch.sources.tables import ATTEMPTS_SCHEMA, read_buildings, read_table, read_zones
from zonewatch.streaming import consumer, retry_consumer
from zonewatch.streaming.sources import stream_table


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return RQ.normalize_requests(read_table(spark, data_dir, "attempts"), read_zones(spark, data_dir))


def answer_requests(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every request attempt with its zone query answer, or its validation error.

    Invalid attempts are also written, with their error, to a quarantine folder.
    """
    norm = _normalized(spark, data_dir)
    request_cols = [f.name for f in ATTEMPTS_SCHEMA.fields]
    norm.filter(F.col("error").isNotNull()).select(*request_cols, "error").write.parquet(
        quarantine_dir or run_dir(spark, "quarantined_requests"))
    return RQ.answer_requests(norm, read_buildings(spark, data_dir), read_zones(spark, data_dir))


def parameter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized parameter sets of valid attempts with attempt and request counts."""
    return RQ.parameter_sets(_normalized(spark, data_dir))


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing attempts and requests per run and validation error."""
    return RQ.request_errors(_normalized(spark, data_dir))


def backend_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which backend errors sent requests to retry per run, and how often the next attempt succeeded."""
    use_utc(spark)
    return RQ.backend_errors(read_table(spark, data_dir, "attempts"))


def top_result_keys(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The result keys asked for most often."""
    return RQ.top_result_keys(RQ.with_result_key(_normalized(spark, data_dir)), n)


def consume_requests(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     ttl: float = RU.TTL_S, max_attempts: int = RU.MAX_ATTEMPTS) -> DataFrame:
    """Run the request consumer over the attempts stream; returns the metric events it emitted."""
    use_utc(spark)
    base = output_dir or run_dir(spark, "consumer")
    q = consumer.start_consumer(stream_table(spark, data_dir, "attempts"), read_zones(spark, data_dir), base,
                                f"{base}/checkpoint", ttl, max_attempts)
    q.awaitTermination()
    return consumer.read_events(spark, base)


def reuse_key_comparison(spark: SparkSession, data_dir: str, ttl: float = RU.TTL_S) -> DataFrame:
    """Per run, hits under normalized result keys against hits under the legacy raw keys."""
    norm = _normalized(spark, data_dir)
    normalized_hits, _ = RU.consume(RQ.with_result_key(norm), ttl)
    legacy_hits, _ = RU.consume(RQ.with_result_key(norm, legacy=True), ttl)

    def hits(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("escenario").agg(F.count_if(F.col("outcome") == "hit").cast("long").alias(name))

    attempts = norm.groupBy("escenario").agg(F.count(F.lit(1)).cast("long").alias("attempts"))
    return (
        attempts.join(hits(normalized_hits, "hits_normalized"), "escenario", "left")
        .join(hits(legacy_hits, "hits_legacy"), "escenario", "left")
        .select("escenario", "attempts",
                F.coalesce("hits_normalized", F.lit(0)).cast("long").alias("hits_normalized"),
                F.coalesce("hits_legacy", F.lit(0)).cast("long").alias("hits_legacy"))
    )


def served_answers(spark: SparkSession, data_dir: str, ttl: float = RU.TTL_S) -> DataFrame:
    """The answer each attempt returns: a fresh answer on a miss, the stored answer of
    the period's opening request on a hit, none on a failure."""
    norm = RQ.with_result_key(_normalized(spark, data_dir))
    labelled, _ = RU.consume(norm, ttl)
    opener_params = labelled.filter(F.col("_opened")).select(
        "escenario", "result_key", F.col("_ord").alias("_opener"),
        F.col("id").alias("opener_id"), *[F.col(f"p_{s}").alias(f"o_{s}") for s in ("type", "zone", "conf", "zone_b", "bins")],
    )
    with_opener = labelled.join(opener_params, ["escenario", "result_key", "_opener"], "left")
    psets = RQ.distinct_parameter_sets(norm)
    answers = RQ.answer_parameter_sets(psets, read_buildings(spark, data_dir), read_zones(spark, data_dir))
    a = answers.select(*[F.col(k).alias(f"_a_{k}") for k in RQ.PARAM_KEYS], *RQ.ANSWER_COLUMNS)
    served = F.col("outcome").isin("hit", "miss_ok")
    cond = [with_opener[f"o_{s}"].eqNullSafe(a[f"_a_{k}"]) for s, k in
            (("type", "type"), ("zone", "zone_id"), ("conf", "confidence_min"), ("zone_b", "zone_id_b"), ("bins", "bins"))]
    out = with_opener.join(a, cond + [served], "left")
    return out.select("escenario", "id", "ts", "result_key", "outcome", "opener_id", *RQ.ANSWER_COLUMNS)


def reprocess_retries(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      max_attempts: int = RU.MAX_ATTEMPTS) -> DataFrame:
    """Replay failed requests pass after pass until each succeeds, is dead-lettered,
    or has no further attempt recorded."""
    norm = _normalized(spark, data_dir)
    return RT.reprocess(spark, norm, output_dir or run_dir(spark, "reprocess"), max_attempts)


def ttl_reuse_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     ttl: float = RU.TTL_S) -> DataFrame:
    """Streaming result reuse with periods kept across micro-batches; returns the
    labelled attempts (hit, success or failure)."""
    use_utc(spark)
    base = output_dir or run_dir(spark, "reuse_stream")
    stream = RQ.with_result_key(RQ.normalize_requests(stream_table(spark, data_dir, "attempts"), read_zones(spark, data_dir)))
    consumer.start_reuse_labels(stream, base, f"{base}/checkpoint", ttl).awaitTermination()
    return consumer.read_reuse_labels(spark, base)


def retry_consumer_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          ttl: float = RU.TTL_S, max_attempts: int = RU.MAX_ATTEMPTS) -> DataFrame:
    """How the second consumer handled each retry message that failed attempts left,
    and how long the message waited for it."""
    use_utc(spark)
    base = output_dir or run_dir(spark, "retry_consumer")
    retry_consumer.start_labelling(stream_table(spark, data_dir, "attempts"), read_zones(spark, data_dir), base,
                                   f"{base}/checkpoint_labels", ttl, max_attempts).awaitTermination()
    retry_consumer.start_retry_consumer(spark, base, f"{base}/checkpoint_retries").awaitTermination()
    return retry_consumer.read_handled(spark, base)


def precompute_answers(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       stored_at: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Fill the result store with a serialized answer for every parameter set the
    request workload asks (all zones, standard thresholds and bucket counts, and
    every ordered zone pair), keyed as the consumer keys them."""
    use_utc(spark)
    points, zones = read_buildings(spark, data_dir), read_zones(spark, data_dir)
    assigned = Z.assign_zones(points, zones)
    prof, hist_rows = Z.zone_answers(assigned, zones, Z.threshold_params(zones), Z.histogram_params(zones))
    c = shortest_decimal(F.col("confidence_min"))
    rows = [
        prof.select(F.concat(F.lit("count:"), "zone_id", F.lit(":conf="), c).alias("result_key"),
                    F.to_json(F.struct("n")).alias("answer")),
        prof.select(F.concat(F.lit("area:"), "zone_id", F.lit(":conf="), c).alias("result_key"),
                    F.to_json(F.struct("avg_area", "total_area", "n")).alias("answer")),
        prof.select(F.concat(F.lit("density:"), "zone_id", F.lit(":conf="), c).alias("result_key"),
                    F.to_json(F.struct("density")).alias("answer")),
    ]
    cmp = Z.zone_compare(prof.select("zone_id", "confidence_min", "density"))
    rows.append(cmp.select(F.concat(F.lit("compare:density:"), "zone_a", F.lit(":"), "zone_b", F.lit(":conf="), c).alias("result_key"),
                           F.to_json(F.struct("zone_a", "zone_b", "dens_a", "dens_b", "winner")).alias("answer")))
    hist = hist_rows.groupBy("zone_id", "confidence_min", "bins").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "min", "max", "count"))).alias("h"))
    rows.append(hist.select(
        F.concat(F.lit("confidence_dist:"), "zone_id", F.lit(":bins="), F.col("bins").cast("string"), F.lit(":conf="), c).alias("result_key"),
        F.to_json("h").alias("answer")))
    store = rows[0]
    for r in rows[1:]:
        store = store.unionByName(r)
    store = store.withColumn("stored_at", F.lit(stored_at).cast("timestamp"))
    out = output_dir or run_dir(spark, "result_store")
    store.write.parquet(out)
    return spark.read.schema(T.StructType([
        T.StructField("result_key", T.StringType()), T.StructField("answer", T.StringType()),
        T.StructField("stored_at", T.TimestampType())])).parquet(out)


def serve_from_store(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                     ttl: float = RU.TTL_S) -> DataFrame:
    """Serve every run from a result store filled beforehand: stored answers while
    they last, the backend's after that; new answers go back to the store.

    An existing ``store_dir`` must hold what ``precompute_answers`` wrote; without
    one the store is filled first.
    """
    use_utc(spark)
    if store_dir is None:
        store_dir = run_dir(spark, "result_store")
        precompute_answers(spark, data_dir, store_dir)
    keyed = RQ.with_result_key(_normalized(spark, data_dir))
    answers = RQ.answer_parameter_sets(
        RQ.distinct_parameter_sets(keyed), read_buildings(spark, data_dir), read_zones(spark, data_dir))
    out = run_dir(spark, "served")
    AN.serve(keyed, AN.read_store(spark, store_dir), AN.serialized_answers(answers), ttl).write.parquet(out)
    served = spark.read.parquet(out)
    AN.write_answers(served, store_dir)
    return served
