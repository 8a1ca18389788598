"""Exact percentiles that never gather a whole group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
buffer, which a hot group (one run holding a third of a log) cannot afford.
Here the values are first counted per (group, value) -- a shuffle keyed by the
value too, so a hot group spreads over all reducers -- then per (group, coarse
range) where a coarse range spans a factor of 2^(1/256) of magnitude.  The
coarse counts locate the range holding each wanted rank; only that range's
distinct values are then ordered to read the exact value.

Three definitions are offered:

* ``linear``   -- position ``p * (n - 1)`` from 0, interpolating between the
  two neighbouring values (NumPy's default, DuckDB's ``quantile_cont``).
* ``position`` -- the value at 0-based position ``floor(n * p)`` of the sorted
  values (no interpolation).
* ``rank``     -- the value at 1-based rank ``ceil(n * p)`` of the sorted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.session import run_dir

_SCALE = 256


def _coarse(v: Column) -> Column:
    """A monotone coarse range id: 0 for zero, log-spaced for each sign."""
    return (
        F.when(v > 0, F.lit(1_000_000) + F.floor(F.log2(v) * F.lit(_SCALE)))
        .when(v < 0, F.lit(-1_000_000) - F.floor(F.log2(-v) * F.lit(_SCALE)))
        .otherwise(F.lit(0))
        .cast("long")
    )


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    method: str = "linear",
    weight: str | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with non-null values: ``n`` and one column per
    entry of ``probs`` (output name -> probability in [0, 1]).

    ``weight`` optionally names a count column (rows standing for several values).
    Groups without values are absent; callers left-join and fill.
    """
    w = F.col(weight) if weight else F.lit(1)
    out_keys = keys
    # Group keys travel as one struct so groups with null key values join too.
    df = df.select(F.struct(*keys).alias("_gk"), value, *([weight] if weight else []))
    keys = ["_gk"]
    hist = (
        df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.sum(w).cast("long").alias("_c"))
        .withColumn("_coarse", _coarse(F.col("_v")))
    )
    coarse = hist.groupBy(*keys, "_coarse").agg(F.sum("_c").alias("_cc"))
    order = Window.partitionBy(*keys).orderBy("_coarse")
    coarse = (
        coarse.withColumn("_end", F.sum("_cc").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_cc").over(Window.partitionBy(*keys)))
        .withColumn("_start", F.col("_end") - F.col("_cc"))
    )

    # Wanted 1-based ranks per group: (name, side, rank, fraction).
    wanted = []
    for name, p in probs.items():
        if method == "linear":
            pos = F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")
            lo = F.floor(pos).cast("long")
            frac = pos - lo.cast("double")
            wanted.append(F.struct(F.lit(name).alias("q"), F.lit(0).alias("side"), (lo + 1).alias("r"), frac.alias("f")))
            wanted.append(F.struct(F.lit(name).alias("q"), F.lit(1).alias("side"),
                                   F.least(lo + 2, F.col("_n")).alias("r"), frac.alias("f")))
        elif method == "position":
            r = F.least(F.floor(F.col("_n").cast("double") * F.lit(float(p))).cast("long") + 1, F.col("_n"))
            wanted.append(F.struct(F.lit(name).alias("q"), F.lit(0).alias("side"), r.alias("r"), F.lit(0.0).alias("f")))
        elif method == "rank":
            # Over whole millionths, so that a whole rank is not rounded up.
            r = F.greatest(F.ceil(F.col("_n") * F.lit(round(p * 1_000_000)) / F.lit(1_000_000)).cast("long"), F.lit(1))
            wanted.append(F.struct(F.lit(name).alias("q"), F.lit(0).alias("side"), r.alias("r"), F.lit(0.0).alias("f")))
        else:
            raise ValueError(f"unknown percentile method {method!r}")

    targets = (
        coarse.select(*keys, "_coarse", "_start", "_end", "_n", F.explode(F.array(*wanted)).alias("t"))
        .filter((F.col("t.r") > F.col("_start")) & (F.col("t.r") <= F.col("_end")))
        .select(*keys, "_coarse", "_n", "_start", F.col("t.q").alias("_q"), F.col("t.side").alias("_side"),
                (F.col("t.r") - F.col("_start")).alias("_r"), F.col("t.f").alias("_f"))
    )
    within = Window.partitionBy(*keys, "_q", "_side").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        targets.join(hist, [*keys, "_coarse"])
        .withColumn("_cum", F.sum("_c").over(within))
        .filter(F.col("_cum") >= F.col("_r"))
        .groupBy(*keys, "_q", "_side")
        .agg(F.min("_v").alias("_val"), F.first("_f").alias("_f"), F.first("_n").alias("_n"))
    )
    per_q = picked.groupBy(*keys, "_q").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_val"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_val"))).alias("_hi"),
        F.first("_f").alias("_f"),
        F.first("_n").alias("_n"),
    )
    if method == "linear":
        # NumPy's interpolation: from the lower value below the midpoint, from the upper one above it.
        diff = F.col("_hi") - F.col("_lo")
        result = (
            F.when(F.col("_hi").isNull() | (F.col("_f") == 0), F.col("_lo"))
            .when(F.col("_f") >= 0.5, F.col("_hi") - diff * (F.lit(1.0) - F.col("_f")))
            .otherwise(F.col("_lo") + diff * F.col("_f"))
        )
    else:
        result = F.col("_lo")
    out = per_q.select(*keys, "_n", "_q", result.alias("_res"))
    res = out.groupBy(*keys).agg(
        F.first("_n").cast("long").alias("n"),
        *[F.max(F.when(F.col("_q") == name, F.col("_res"))).alias(name) for name in probs],
    )
    return res.select(*[F.col("_gk")[k].alias(k) for k in out_keys], "n", *probs)


def _narrow_range(v: Column) -> Column:
    """Like ``_coarse`` with 2^13 ranges per factor of two; ids shifted right by k bits name ranges 2^k times as wide."""
    place = F.floor(F.log2(F.abs(v)) * F.lit(1 << 13))
    return F.when(v > 0, F.lit(1 << 27) + place).when(v < 0, F.lit(-(1 << 27)) - place).otherwise(F.lit(0)).cast("long")


def _locate(asked: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Find the part of its range in which each wanted rank lies.

    ``asked`` holds (``key``, ``_range``, ``j``, ``_n``, ``_ranks``), the ranks
    wanted inside a range at step ``j``; ``counts`` holds (``key``, ``_range``,
    ``_part``, ``j``, ``_c``), the values that join a part of it at step ``j``.
    Returns ``asked`` with the parts as ranges and ranks counted inside them.
    """
    parts = counts.select(key, "_range", "_part").distinct()
    rows = asked.join(parts, [key, "_range"]).unionByName(counts, allowMissingColumns=True)
    # Equal steps are peers, so a step's count includes what joins at it.
    so_far = Window.partitionBy(key, "_range", "_part").orderBy("j")
    lower = Window.partitionBy(key, "_range", "j").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_held", F.sum("_c").over(so_far)).where(F.col("_ranks").isNotNull() & (F.col("_held") > 0))
    rows = rows.withColumn("_end", F.sum("_held").over(lower)).withColumn("_start", F.col("_end") - F.col("_held"))
    inside = F.filter("_ranks", lambda w: (w["r"] > F.col("_start")) & (w["r"] <= F.col("_end")))
    return rows.select(
        key, F.col("_part").alias("_range"), "j", "_n",
        F.transform(inside, lambda w: F.struct(w["i"].alias("i"), (w["r"] - F.col("_start")).alias("r"))).alias("_ranks"),
    ).where(F.size("_ranks") > 0)


def prefix_percentiles(
    values: DataFrame,
    steps: DataFrame,
    key: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact linear percentiles of growing prefixes of a value multiset.

    ``values`` holds (``key``, ``j0``, ``v``, ``c``): ``c`` copies of value ``v``
    that join the multiset at step ``j0`` and stay.  ``steps`` holds (``key``,
    ``j``), the steps to report.  Returns (``key``, ``j``, ``n``, one column per
    probability) for steps with at least one value.

    Each wanted rank is looked up in wide value ranges first, then in the parts
    of the range that holds it, and last among that part's values.  A step is
    so compared with a few dozen parts at a time, however many values there
    are or however far they spread.  ``values`` is read once per lookup: pass a
    table that is cheap to read again.  The ranges found are written to the
    shared folder.
    """
    spark = values.sparkSession
    held = values.select(key, F.col("j0").cast(steps.schema["j"].dataType).alias("j"), "v", F.col("c").cast("long").alias("_c"),
                         _narrow_range(F.col("v")).alias("_id"))
    joined = held.groupBy(key, "j").agg(F.sum("_c").alias("_c"))
    counted = steps.select(key, "j", F.lit(True).alias("_step")).unionByName(joined, allowMissingColumns=True)
    counted = counted.withColumn("_n", F.sum("_c").over(Window.partitionBy(key).orderBy("j"))).where("_step and _n > 0")
    position = [F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double") for p in probs.values()]
    ranks = []
    for i, pos in enumerate(position):
        low = F.floor(pos).cast("long") + 1
        ranks += [F.struct(F.lit(2 * i).alias("i"), low.alias("r")),
                  F.struct(F.lit(2 * i + 1).alias("i"), F.least(low + 1, F.col("_n")).alias("r"))]
    asked = counted.select(key, F.lit(0).cast("long").alias("_range"), "j", "_n", F.array(*ranks).alias("_ranks"))
    # From wide parts to single values; each part is a range of the next lookup.
    ranges = [F.lit(0).cast("long"), F.shiftright("_id", 10), F.shiftright("_id", 5), F.col("_id")]
    for around, part in zip(ranges, [*ranges[1:], F.col("v")]):
        near = held.select(key, "j", "_c", around.alias("_range"), part.alias("_part"))
        if around is not ranges[0]:
            path = run_dir(spark, "percentile_ranges")
            asked.write.parquet(path)
            asked = spark.read.schema(asked.schema).parquet(path)
            near = near.join(asked.select(key, "_range").distinct(), [key, "_range"], "left_semi")
        asked = _locate(asked, near.groupBy(key, "_range", "_part", "j").agg(F.sum("_c").alias("_c")), key)

    def at(i: int) -> Column:
        return F.max(F.when(F.exists("_ranks", lambda w: w["i"] == i), F.col("_range")))

    found = asked.groupBy(key, "j", "_n").agg(*[at(i).alias(f"_{i}") for i in range(2 * len(probs))])
    results = []
    for i, (name, pos) in enumerate(zip(probs, position)):
        low, high, part = F.col(f"_{2 * i}"), F.col(f"_{2 * i + 1}"), pos - F.floor(pos).cast("double")
        # NumPy's interpolation: from the lower value below the midpoint, from the upper one above it.
        results.append(F.when(part == 0, low).when(part >= 0.5, high - (high - low) * (F.lit(1.0) - part))
                       .otherwise(low + (high - low) * part).alias(name))
    return found.select(key, "j", F.col("_n").alias("n"), *results)
