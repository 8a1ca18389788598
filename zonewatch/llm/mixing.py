"""Mix document sources to target weights.

Each source gets a budget of words.  Whole passes over the source (epochs) come
first; what is left of the budget is filled by weighted sampling without
replacement: every document draws the key ``u ** (1 / quality)`` from a hash of
its id, and documents are taken in falling order of that key until their
running size reaches the rest of the budget.  The document at the edge gives
only its first words, so a source ends within one word of its budget.

Everything is DataFrame code; a source that holds most of the table is cut into
slices of the key, so no task holds a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewatch.llm.common import WORD, materialize, read_table, unit_hash

#: Characters that running prose rarely holds; a text made of them weighs less.
NOISE = "0123456789|{}[]<>=_\\/#*+~^%$@&"
LEAST_QUALITY = 0.1


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """Quality weight in [0.1, 1]: the share of characters that prose is made of."""
    clean = F.try_divide(F.length(F.translate(text, NOISE, "")), F.length(text))
    return F.greatest(F.coalesce(clean, F.lit(LEAST_QUALITY)), F.lit(LEAST_QUALITY))


def draw_place(seed: int = 0) -> Column:
    """Where a document stands in its source's drawing order, in [0, 1).

    Rising places are falling keys ``u ** (1 / quality)``.  Raised to the least
    quality, keys don't bunch: no stretch of places holds over ten times its
    even share, whatever the texts are.
    """
    by_text = F.when(F.col("doc_id").isNull(), F.col("text"))
    return F.lit(1.0) - F.pow(unit_hash("doc_id", by_text, seed=seed), F.lit(LEAST_QUALITY) / prose_quality(F.col("text")))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The word budget of every source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code point
    order (null last) weigh ``weights`` in turn and share ``share`` times all
    words.  No target passes ``most`` times its source's size; the excess goes
    to the other sources by weight.  The ordering windows run over one row per
    source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = by_source.withColumn("_weight", F.array(*[F.lit(float(w)) for w in weights])[turn]).withColumn(
        "_cap", F.lit(most) * F.col("source_size")
    )
    # Filling all sources at one level per weight, those with the least room
    # for their weight stop first; the level of the rest follows from sums.
    order = [F.col("_cap") / F.col("_weight"), F.col("source")]
    fuller = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(fuller), F.lit(0.0))
    ) / F.sum("_weight").over(rest)
    levels = weighed.withColumn("_level", level).withColumn(
        "_open", F.when(F.col("_cap") > F.col("_weight") * F.col("_level"), F.col("_level"))
    )
    final = F.first("_open", ignorenulls=True).over(everything)
    return levels.withColumn("_final", final).select(
        "source", "source_size",
        F.least(F.col("_cap"), F.coalesce(F.col("_weight") * F.col("_final"), F.col("_cap"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document the mix takes.

    Takes ``doc_id``, ``text`` and ``source``; of the other columns only those
    that ``keep`` names are handed on.  Returns one row per input row:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of
    its source), ``epochs`` (whole passes) and ``taken`` (words taken, repeats
    counted).  Null and empty texts have size 0 and give nothing; null sources
    form one source; rows without an id are drawn by their text; rows that are
    equal share one key and are taken one after the other.  Results depend on
    the rows and ``seed`` only.
    """
    sizes = materialize(
        docs.select(
            *keep, "doc_id", "source", word_count(F.col("text")).alias("size"), draw_place(seed).alias("_place"),
            F.col("source").isNull().alias("_no_source"), F.coalesce("source", F.lit("")).alias("_group"),
        ),
        "mixing",
    )
    # About as many slices as rows in a full one, which holds ten times its share: neither a slice nor
    # the list of a source's slices grows with the table itself.
    slices = 10 * (math.isqrt(sizes.count()) + 1)
    sliced = sizes.withColumn("_slice", F.floor(F.col("_place") * slices).cast("int"))
    cell = ["_no_source", "_group", "_slice"]
    totals = sliced.groupBy(*cell).agg(F.first("source").alias("source"), F.sum("size").alias("size"))
    targets = source_targets(totals, weights, share, most).withColumnRenamed("source", "_source")
    earlier = Window.partitionBy("_no_source", "_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Targets reach documents through the slices, so documents are never brought together by source.
    planned = totals.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        *cell, "source_size", "target", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_offset"),
        F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).alias("epochs"),
    )
    inside = Window.partitionBy(*cell).orderBy("_place", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    left = F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size")
    sampled = F.greatest(F.least(left - F.col("_before"), F.col("size")), F.lit(0))
    return sliced.join(planned, cell).withColumn("_before", before).select(
        *keep, "doc_id", "source", "size", "source_size", "target", "epochs",
        (F.col("epochs") * F.col("size") + sampled).alias("taken"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, repeated as the mix takes them.

    A document taken twice stands there twice; one taken in part has only its
    first words, joined by single spaces.  ``docs`` keeps its columns.  Every
    row has its own place in the mix, also where ids are null or shared.
    """
    # Written once, so that a row has one number wherever it is read.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "mixing-rows")
    plan = mix_sources(rows, **options, keep=("_row",)).select("_row", "size", "taken")
    plan = plan.withColumnsRenamed({"size": "_size", "taken": "_taken"})
    size, taken = F.col("_size"), F.col("_taken")
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(0)
    part = F.when(size > 0, taken % size).otherwise(0)
    copies = F.concat(
        F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")),
        F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")),
    )
    text = F.when(
        F.col("_words") >= 0,
        F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("_words").cast("int")), " "),
    ).otherwise(F.col("text"))
    return (
        rows.join(plan, "_row")
        .withColumn("_words", F.explode(copies))
        .withColumn("text", text)
        .select(*docs.columns)
    )


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents"))
