"""Request handling in bulk: normalize, validate, key and answer request attempts.

Requests are answered per distinct parameter set, never per attempt: the
attempts are reduced to their distinct (type, zone, threshold, zone B, bins)
sets, every set is answered from one scan of the building table (see
``zones``), and the answers are joined back to the attempts.  The answer
table is as small as the request vocabulary, so adaptive execution broadcasts
it; the attempts are never joined to the buildings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.functions import requests as RQ
from zonewatch.operators import zones as Z

PARAM_KEYS = ["type", "zone_id", "confidence_min", "zone_id_b", "bins"]


def _zone_ids(zones: DataFrame, flag: str, key: str) -> DataFrame:
    return Z.small_lookup(zones.select(F.col("zone_id").alias(key), F.lit(True).alias(flag)).distinct())


def normalize_requests(attempts: DataFrame, zones: DataFrame) -> DataFrame:
    """Attempts with normalized fields, their validation ``error`` and parameter set.

    Adds ``conf_n`` (threshold, null -> 0.0), ``bins_n`` (null or 0 -> 5),
    ``retry_n`` (null -> 0), ``error`` and the parameter-set columns
    ``p_type, p_zone, p_conf, p_zone_b`` (Q4 only), ``p_bins`` (Q5 only).
    Zone ids and types compare exactly: no trimming, no case folding.
    """
    a = attempts.select(
        "*",
        RQ.norm_confidence(F.col("confidence_min")).alias("conf_n"),
        RQ.norm_bins(F.col("bins")).alias("bins_n"),
        RQ.norm_retry_count(F.col("retry_count")).alias("retry_n"),
    )
    a = a.join(_zone_ids(zones, "_zk", "_z1"), a["zone_id"] == F.col("_z1"), "left")
    a = a.join(_zone_ids(zones, "_zbk", "_z2"), a["zone_id_b"] == F.col("_z2"), "left")
    err = RQ.validation_error(F.col("type"), F.col("_zk"), F.col("_zbk"), F.col("bins_n"))
    return a.drop("_z1", "_z2").withColumn("error", err).drop("_zk", "_zbk").select(
        "*",
        F.col("type").alias("p_type"),
        F.col("zone_id").alias("p_zone"),
        F.col("conf_n").alias("p_conf"),
        F.when(F.col("type") == F.lit("Q4"), F.col("zone_id_b")).alias("p_zone_b"),
        F.when(F.col("type") == F.lit("Q5"), F.col("bins_n")).alias("p_bins"),
    )


def parameter_sets(normalized: DataFrame) -> DataFrame:
    """Distinct parameter sets of valid attempts, with attempt and request counts."""
    return (
        normalized.filter(F.col("error").isNull())
        .groupBy(
            F.col("p_type").alias("type"), F.col("p_zone").alias("zone_id"), F.col("p_conf").alias("confidence_min"),
            F.col("p_zone_b").alias("zone_id_b"), F.col("p_bins").alias("bins"),
        )
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("id").alias("requests"))
        .select(*PARAM_KEYS, F.col("attempts").cast("long"), F.col("requests").cast("long"))
    )


def request_errors(normalized: DataFrame) -> DataFrame:
    """Per run and validation error: failing attempts and distinct requests."""
    return (
        normalized.filter(F.col("error").isNotNull())
        .groupBy("escenario", "error")
        .agg(F.count(F.lit(1)).cast("long").alias("attempts"), F.count_distinct("id").cast("long").alias("requests"))
    )


def backend_errors(attempts: DataFrame) -> DataFrame:
    """Per run and backend error (status code and name of ``last_error``): the attempts that
    followed it, their requests, how many succeeded, and when the first and last took place."""
    error = F.col("last_error")
    return attempts.where(error.isNotNull()).groupBy(
        "escenario", error["status_code"].alias("status_code"), error["error"].alias("error")
    ).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("id").alias("requests"),
        F.count_if("backend_ok").alias("next_ok"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def with_result_key(normalized: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``result_key`` (normalized, or the legacy raw form with ``legacy``)."""
    build = RQ.legacy_result_key if legacy else RQ.normalized_result_key
    return normalized.withColumn(
        "result_key", build(F.col("type"), F.col("zone_id"), F.col("zone_id_b"), F.col("confidence_min"), F.col("bins"))
    )


def top_result_keys(keyed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys asked for most often; ties go to the smaller key (binary order)."""
    counts = keyed.groupBy("result_key").agg(F.count(F.lit(1)).cast("long").alias("attempts"))
    top = counts.orderBy(F.col("attempts").desc(), F.col("result_key").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("attempts").desc(), F.col("result_key").asc()))
    return top.select("result_key", "attempts", rank.cast("int").alias("rank"))


def answer_parameter_sets(psets: DataFrame, points: DataFrame, zones: DataFrame) -> DataFrame:
    """Answers for distinct parameter sets (``PARAM_KEYS`` columns).

    One scan of the buildings serves every threshold and bucket count asked for.
    """
    assigned = Z.assign_zones(points, zones).select("zone_id", "confidence", "area_in_meters")
    thr = (
        psets.select("zone_id", "confidence_min")
        .unionByName(psets.filter(F.col("type") == "Q4").select(F.col("zone_id_b").alias("zone_id"), "confidence_min"))
        .distinct()
    )
    hist_params = psets.filter((F.col("type") == "Q5") & (F.col("bins") >= 1)).select("zone_id", "confidence_min", "bins").distinct()
    prof, hist = Z.zone_answers(assigned, zones, thr, hist_params)
    hist_arr = hist.groupBy("zone_id", "confidence_min", "bins").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bucket", "count"))), lambda x: x["count"]).alias("hist")
    )
    pa = prof.alias("pa")
    pb = prof.select(F.col("zone_id").alias("zb"), F.col("confidence_min").alias("cb"), F.col("density").alias("dens_b"))
    ans = (
        psets.alias("p")
        .join(pa, ["zone_id", "confidence_min"], "left")
        .join(pb, (F.col("zone_id_b") == F.col("zb")) & (F.col("confidence_min") == F.col("cb")), "left")
        .join(hist_arr.alias("h"), ["zone_id", "confidence_min", "bins"], "left")
    )
    t = F.col("type")
    return ans.select(
        *PARAM_KEYS,
        F.when(t.isin("Q1", "Q2"), F.col("n")).alias("n"),
        F.when(t == "Q2", F.col("avg_area")).alias("avg_area"),
        F.when(t == "Q2", F.col("total_area")).alias("total_area"),
        F.when(t == "Q3", F.col("density")).alias("density"),
        F.when(t == "Q4", F.col("density")).alias("dens_a"),
        F.when(t == "Q4", F.col("dens_b")).alias("dens_b"),
        F.when(t == "Q4", F.when(F.col("density") > F.col("dens_b"), F.col("zone_id")).otherwise(F.col("zone_id_b"))).alias("winner"),
        F.when(t == "Q5", F.col("hist")).alias("hist"),
    )


ANSWER_COLUMNS = ["n", "avg_area", "total_area", "density", "dens_a", "dens_b", "winner", "hist"]


def distinct_parameter_sets(normalized: DataFrame) -> DataFrame:
    """The distinct parameter sets of valid attempts, materialized once.

    The set is as small as the request vocabulary; it is checkpointed so the
    attempts are not scanned again for every answer type.
    """
    return normalized.filter(F.col("error").isNull()).select(
        F.col("p_type").alias("type"), F.col("p_zone").alias("zone_id"), F.col("p_conf").alias("confidence_min"),
        F.col("p_zone_b").alias("zone_id_b"), F.col("p_bins").alias("bins"),
    ).distinct().checkpoint()


def answer_requests(normalized: DataFrame, points: DataFrame, zones: DataFrame) -> DataFrame:
    """Every attempt with its answer, or its validation error and null answers."""
    answers = answer_parameter_sets(distinct_parameter_sets(normalized), points, zones)
    a = answers.select(*[F.col(k).alias(f"_a_{k}") for k in PARAM_KEYS], *ANSWER_COLUMNS)
    cond = [normalized[f"p_{s}"].eqNullSafe(a[f"_a_{k}"]) for s, k in
            (("type", "type"), ("zone", "zone_id"), ("conf", "confidence_min"), ("zone_b", "zone_id_b"), ("bins", "bins"))]
    joined = normalized.join(a, cond + [normalized["error"].isNull()], "left")
    return joined.select(
        "id", "type", "zone_id", F.col("retry_n").alias("retry_count"), "error", *ANSWER_COLUMNS,
    )
