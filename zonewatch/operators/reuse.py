"""Result reuse with a fixed reuse period, and failure routing.

Per result key, a successful attempt that is not itself reused opens a reuse
period ``[ts, ts + ttl)``; later attempts of the key inside the period are
hits, and hits neither open nor extend periods.  Attempts are ordered by
``(ts, id, retry_count)`` within a key.

Each period's opener depends on the previous one, so the openers form a chain
per key: the first success, then the first success at least ``ttl`` after it,
and so on.  The chain is built over the successful attempts only.  The first
rounds each find the next opener of every key at once with one grouped
minimum (map-side combined, so a hot key costs one row per task before the
shuffle).  Chains longer than a few periods switch to pointer doubling over
"next opener" links, so a chain of length L costs about log2(L) rounds.
Attempts are then labelled with one equi-join on (run, key, ttl-sized time
bucket): periods do not overlap, so each attempt meets at most one period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TTL_S = 3600.0
MAX_ATTEMPTS = 3
# Opener rounds run one at a time before switching to pointer doubling.
FRONTIER_ROUNDS = 4
# Time bucket (seconds) inside which the next-success links are sorted.
LINK_BUCKET_S = 60.0


def with_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_ord``: the attempt's position ``(ts, id, retry_count, copy)`` within its key.

    A missing id sorts after every id at the same time.  ``copy`` numbers
    exact ties (redelivered copies) so every attempt has its own position;
    tie groups are tiny, so this window is balanced.
    """
    tie = keys + ["ts", "id", "retry_n"]
    others = [c for c in rows.columns if c not in tie and not c.startswith("_") and _sortable(rows, c)]
    # One hash of the remaining columns orders ties deterministically without sorting long texts.
    w = Window.partitionBy(*tie).orderBy(F.xxhash64(*others))
    return rows.withColumn("_copy", F.row_number().over(w)).withColumn(
        "_ord", F.struct(F.col("ts"), F.col("id").isNull().alias("no_id"), F.col("id"), F.col("retry_n"), F.col("_copy"))
    ).drop("_copy")


def _sortable(df: DataFrame, c: str) -> bool:
    name = df.schema[c].dataType.typeName()
    return name not in ("map", "variant")


def next_links(succ: DataFrame, keys: list[str], ttl: float = TTL_S, bucket_s: float = LINK_BUCKET_S) -> DataFrame:
    """For every success, the first success of its key at least ``ttl`` later.

    Returns ``keys`` + ``_node`` + ``_nx`` (null when there is none).  Probe
    times and success times are sorted together inside (key, time bucket)
    partitions, so a busy key spreads over many tasks; a probe with no later
    success in its bucket takes the first success of the nearest later bucket.
    """
    probes = succ.select(*keys, (F.col("_ord.ts") + F.lit(ttl)).alias("_t"), F.lit(0).alias("_kind"),
                         F.col("_ord").alias("_node"), F.lit(None).alias("_cand"))
    cands = succ.select(*keys, F.col("_ord.ts").alias("_t"), F.lit(1).alias("_kind"),
                        F.lit(None).alias("_node"), F.col("_ord").alias("_cand"))
    probes = probes.withColumn("_cand", F.col("_cand").cast(succ.schema["_ord"].dataType))
    cands = cands.withColumn("_node", F.col("_node").cast(succ.schema["_ord"].dataType))
    both = probes.unionByName(cands).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_s)))
    after = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind", "_cand").rowsBetween(0, Window.unboundedFollowing)
    linked = both.withColumn("_in", F.min("_cand").over(after)).filter(F.col("_kind") == 0)
    cand_buckets = both.filter(F.col("_kind") == 1).groupBy(*keys, "_b").agg(F.min("_cand").alias("_first"))
    open_buckets = linked.filter(F.col("_in").isNull()).select(*keys, "_b").distinct()
    buckets = cand_buckets.join(open_buckets, [*keys, "_b"], "full")
    later = Window.partitionBy(*keys).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    fallback = buckets.select(*keys, "_b", F.min("_first").over(later).alias("_later"))
    return linked.join(fallback, [*keys, "_b"], "left").select(
        *keys, "_node", F.coalesce("_in", "_later").alias("_nx"))


def _double_chain(succ: DataFrame, start: DataFrame, keys: list[str], ttl: float) -> list[DataFrame]:
    """Openers after ``start`` (one node per key) by pointer doubling: round ``r``
    adds the nodes ``2^r .. 2^(r+1) - 1`` links away, so a chain of length L
    needs about log2(L) rounds, each one join of the link table with itself."""
    jump = next_links(succ, keys, ttl).filter(F.col("_nx").isNotNull()).checkpoint()
    path = start.select(*keys, F.col("_o").alias("_node")).checkpoint()
    found = []
    while True:
        new = (
            path.join(jump, [*keys, "_node"])
            .select(*keys, F.col("_nx").alias("_node"))
            .checkpoint()
        )
        if new.isEmpty():
            return found
        found.append(new.select(*keys, F.col("_node").alias("_o")))
        path = path.unionByName(new).checkpoint()
        j2 = jump.select(*[F.col(k).alias(f"_j_{k}") for k in keys], F.col("_node").alias("_mid"),
                         F.col("_nx").alias("_far"))
        jump = (
            jump.join(j2, [F.col(k) == F.col(f"_j_{k}") for k in keys] + [F.col("_nx") == F.col("_mid")])
            .select(*keys, "_node", F.col("_far").alias("_nx"))
            .checkpoint()
        )


def reuse_openers(rows: DataFrame, keys: list[str], success: Column, ttl: float = TTL_S,
                  frontier_rounds: int = FRONTIER_ROUNDS) -> DataFrame:
    """The chain of period openers per key: ``keys`` + ``_o`` (an ``_ord`` value).

    The first ``frontier_rounds`` openers after the first are found one round
    at a time (a scan of the successes and a grouped minimum per round, cheap
    for the usual short chains); longer chains switch to pointer doubling.
    """
    succ = rows.filter(success).select(*keys, "_ord").persist()
    frontier = succ.groupBy(*keys).agg(F.min("_ord").alias("_o")).checkpoint()
    chain = [frontier]
    rounds = 0
    while True:
        if rounds >= frontier_rounds:
            chain.extend(_double_chain(succ, frontier, keys, ttl))
            break
        rounds += 1
        nxt = (
            succ.join(frontier, keys)
            .filter(F.col("_ord.ts") >= F.col("_o.ts") + F.lit(ttl))
            .groupBy(*keys)
            .agg(F.min("_ord").alias("_o"))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        chain.append(nxt)
        frontier = nxt
    succ.unpersist()
    out = chain[0]
    for c in chain[1:]:
        out = out.unionByName(c)
    return out


def label_reuse(rows: DataFrame, openers: DataFrame, keys: list[str], ttl: float = TTL_S) -> DataFrame:
    """Add ``_hit``, ``_opened`` and ``_opener`` (the period's opener position, if any)."""
    bucket = F.floor(F.col("_o.ts") / F.lit(ttl))
    per_bucket = openers.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys], F.col("_o").alias("_p_o"),
        F.explode(F.array(bucket, bucket + 1)).alias("_p_bk"),
    )
    r = rows.withColumn("_bk", F.floor(F.col("ts") / F.lit(ttl)))
    cond = [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys] + [
        F.col("_bk") == F.col("_p_bk"),
        F.col("ts") >= F.col("_p_o.ts"),
        F.col("ts") < F.col("_p_o.ts") + F.lit(ttl),
    ]
    j = r.join(per_bucket, cond, "left")
    return j.select(
        *rows.columns,
        (F.col("_p_o").isNotNull() & (F.col("_p_o") < F.col("_ord"))).alias("_hit"),
        F.coalesce(F.col("_p_o") == F.col("_ord"), F.lit(False)).alias("_opened"),
        F.col("_p_o").alias("_opener"),
    )


def route(success: Column, retry_n: Column, max_attempts: int = MAX_ATTEMPTS) -> tuple[Column, Column, Column]:
    """(outcome, retry_count, retried) of a labelled attempt.

    Failures count one more attempt and go to dead letter once the count
    reaches ``max_attempts``, else to retry.
    """
    failed = ~F.col("_hit") & ~success
    new_count = F.when(failed, retry_n + F.lit(1)).otherwise(retry_n)
    outcome = (
        F.when(F.col("_hit"), F.lit("hit"))
        .when(success, F.lit("miss_ok"))
        .when(new_count >= F.lit(max_attempts), F.lit("dlq"))
        .otherwise(F.lit("retry"))
    )
    retried = F.when(failed, F.lit(True)).otherwise(retry_n > F.lit(0))
    return outcome, new_count.cast("int"), retried


def consume(normalized: DataFrame, ttl: float = TTL_S, max_attempts: int = MAX_ATTEMPTS,
            keys: list[str] | None = None, frontier_rounds: int = FRONTIER_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Label keyed, normalized attempts with reuse and routing.

    Returns (attempts with ``outcome``, ``retry_count_out``, ``retried``,
    ``_opener``; the openers found).  ``normalized`` needs ``escenario``,
    ``result_key``, ``ts``, ``id``, ``retry_n``, ``error`` and ``backend_ok``.
    """
    keys = keys or ["escenario", "result_key"]
    success = F.col("error").isNull() & F.coalesce(F.col("backend_ok"), F.lit(False))
    ordered = with_order(normalized, keys)
    openers = reuse_openers(ordered, keys, success, ttl, frontier_rounds)
    labelled = label_reuse(ordered, openers, keys, ttl)
    outcome, count, retried = route(success, F.col("retry_n"), max_attempts)
    return (
        labelled.withColumn("outcome", outcome).withColumn("retry_count_out", count).withColumn("retried", retried),
        openers,
    )
