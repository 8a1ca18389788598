"""Run statistics as they stood at each backlog sample time.

Every event is tagged with the first sample at or after its time (its
*interval*); an event counts at that sample and every later one.  The tag is
found by sorting events and sample times together inside (run, time bucket)
partitions, so a busy run spreads over many tasks; a sample beyond the
event's bucket comes from a small per-bucket table.

Counts, sums and time bounds are aggregated per interval and accumulated
over the (small) sample table of each run.  Distinct-id sets become +1/-1
changes: an id enters a set at the first interval it qualifies and, for the
recovered set, leaves it when it is first dead-lettered.

Exact percentiles of the values so far come from ``prefix_percentiles``, which
looks each wanted rank up in ever narrower value ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.functions.numeric import ratio_or_zero, round_half_up
from zonewatch.functions.timefmt import timestamp_to_epoch
from zonewatch.operators.quantiles import prefix_percentiles
from zonewatch.operators.stats import MIN_DURATION_S, is_ok, is_outcome

BUCKET_S = 60.0


def sample_index(snapshots: DataFrame) -> DataFrame:
    """Distinct (run, sample_ts) with ``j`` (0-based order in the run) and ``t`` (epoch s)."""
    samples = snapshots.select("escenario", "sample_ts").distinct()
    w = Window.partitionBy("escenario").orderBy("sample_ts")
    return samples.select(
        "escenario", "sample_ts", (F.row_number().over(w) - 1).alias("j"), timestamp_to_epoch(F.col("sample_ts")).alias("t")
    )


def tag_intervals(events: DataFrame, samples: DataFrame, bucket_s: float = BUCKET_S) -> DataFrame:
    """Events (with usable ``ts``) plus ``j0``: index of the first sample with time >= ts.

    Events after a run's last sample get no row.
    """
    ev_cols = list(events.columns)
    ev = events.filter(F.col("ts").isNotNull() & (F.col("ts") != F.lit(0.0))).select(
        *ev_cols, F.col("ts").alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_j"))
    sm = samples.select(
        *[F.col(c) if c == "escenario" else F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols],
        F.col("t").alias("_t"), F.lit(1).alias("_kind"), F.col("j").cast("long").alias("_j"))
    both = ev.unionByName(sm).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_s)))
    # Within a bucket: the first sample at or after each event (samples sort after events at equal times).
    # From the latest row back, so that each row adds to a running minimum instead of reading all later rows.
    after = Window.partitionBy("escenario", "_b").orderBy(F.desc("_t"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, 0)
    tagged = both.withColumn("_next", F.min("_j").over(after)).filter(F.col("_kind") == 0)
    # Otherwise: the first sample of the nearest later bucket holding one.
    sample_buckets = samples.groupBy("escenario", F.floor(F.col("t") / F.lit(bucket_s)).alias("_b")).agg(
        F.min("j").alias("_first"))
    open_buckets = tagged.filter(F.col("_next").isNull()).select("escenario", "_b").distinct()
    buckets = sample_buckets.join(open_buckets, ["escenario", "_b"], "full")
    later = Window.partitionBy("escenario").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    fallback = buckets.select("escenario", "_b", F.min("_first").over(later).alias("_later"))
    out = tagged.join(fallback, ["escenario", "_b"], "left").withColumn("j0", F.coalesce("_next", "_later"))
    return out.filter(F.col("j0").isNotNull()).select(*ev_cols, "j0")


def cumulative_stats(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Per (run, sample): ok throughput, exact p50/p95, retry, dead-letter and
    recovery rates (3 dp) over events so far, plus ok and total counts."""
    samples = sample_index(snapshots)
    tagged = tag_intervals(events.select("escenario", "id", "outcome", "retried", "latencia_ms", "ts"), samples).checkpoint()
    o = F.col("outcome")
    per = tagged.groupBy("escenario", "j0").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_ok(o)).alias("ok"), F.count_if(is_outcome(o, "retry")).alias("rt"),
        F.min("ts").alias("tmin"), F.max("ts").alias("tmax"),
    )
    okr = is_ok(o) & F.coalesce(F.col("retried"), F.lit(False))
    ids = tagged.groupBy("escenario", "id").agg(
        F.min("j0").alias("seen"),
        F.min(F.when(is_outcome(o, "dlq"), F.col("j0"))).alias("dlq"),
        F.min(F.when(okr, F.col("j0"))).alias("okr"),
        F.min(F.when(is_outcome(o, "retry"), F.col("j0"))).alias("rty"),
    )
    named = F.col("id").isNotNull() & (F.col("id") != F.lit(""))
    recovers = F.col("okr").isNotNull() & (F.col("dlq").isNull() | (F.col("okr") < F.col("dlq")))
    changes = ids.select("escenario", F.explode(F.array(
        F.struct(F.when(named, F.col("seen")).alias("j"), F.lit("u").alias("k"), F.lit(1).alias("d")),
        F.struct(F.col("dlq").alias("j"), F.lit("dlq").alias("k"), F.lit(1).alias("d")),
        F.struct(F.when(recovers, F.col("okr")).alias("j"), F.lit("rec").alias("k"), F.lit(1).alias("d")),
        F.struct(F.when(recovers, F.col("dlq")).alias("j"), F.lit("rec").alias("k"), F.lit(-1).alias("d")),
        F.struct(F.least("okr", "rty").alias("j"), F.lit("ret").alias("k"), F.lit(1).alias("d")),
    )).alias("c")).filter(F.col("c.j").isNotNull())
    id_per = changes.groupBy("escenario", F.col("c.j").alias("j0")).agg(
        *[F.sum(F.when(F.col("c.k") == k, F.col("c.d")).otherwise(0)).alias(f"d_{k}") for k in ("u", "dlq", "rec", "ret")]
    )
    grid = samples.join(per, (samples["escenario"] == per["escenario"]) & (samples["j"] == per["j0"]), "left").select(
        samples["escenario"], "sample_ts", "j", "n", "ok", "rt", "tmin", "tmax")
    grid = grid.join(id_per.withColumnRenamed("j0", "j"), ["escenario", "j"], "left")
    run = Window.partitionBy("escenario").orderBy("j").rowsBetween(Window.unboundedPreceding, 0)
    acc = grid.select(
        "escenario", "sample_ts", "j",
        *[F.coalesce(F.sum(c).over(run), F.lit(0)).alias(c) for c in ("n", "ok", "rt", "d_u", "d_dlq", "d_rec", "d_ret")],
        F.min("tmin").over(run).alias("tmin"), F.max("tmax").over(run).alias("tmax"),
    )
    lat = tagged.filter(is_ok(o) & (F.col("latencia_ms") > 0)).select(
        "escenario", "j0", F.col("latencia_ms").alias("v"), F.lit(1).alias("c"))
    pct = prefix_percentiles(lat, samples.select("escenario", "j"), "escenario", {"p50_ms": 0.5, "p95_ms": 0.95})
    res = acc.join(pct.drop("n"), ["escenario", "j"], "left")
    dur = F.when(F.col("tmax").isNull() | (F.col("tmax") <= 0), F.lit(MIN_DURATION_S)).otherwise(
        F.greatest(F.lit(MIN_DURATION_S), F.col("tmax") - F.col("tmin")))
    empty = F.col("n") == 0

    def r3(c):
        return F.when(empty, F.lit(0.0)).otherwise(round_half_up(c, 3))

    out = res.select(
        "escenario", "sample_ts",
        r3(F.col("ok").cast("double") / dur).alias("throughput_ok_per_s"),
        r3(F.coalesce(F.col("p50_ms"), F.lit(0.0))).alias("p50_ms"),
        r3(F.coalesce(F.col("p95_ms"), F.lit(0.0))).alias("p95_ms"),
        r3(F.lit(100.0) * ratio_or_zero(F.col("rt"), F.col("n"))).alias("retry_rate_pct"),
        r3(F.lit(100.0) * F.col("d_dlq") / F.greatest(F.lit(1), F.col("d_u"))).alias("dlq_rate_pct"),
        r3(F.lit(100.0) * ratio_or_zero(F.col("d_rec"), F.col("d_ret"))).alias("recovery_rate_pct"),
        F.col("ok").cast("long").alias("ok_total"),
        F.col("n").cast("long").alias("total_eventos"),
    )
    return out
