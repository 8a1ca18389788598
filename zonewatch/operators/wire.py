"""Decoding metric messages from the metrics topic.

Each message value is UTF-8 JSON text.  It is parsed once into a VARIANT and
every field is read by name with its JSON type checked, so a field of the
wrong type becomes null without discarding the rest of the message.  Messages
that are not JSON objects are routed to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.functions.timefmt import parse_iso_instant

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")

DECODED_COLUMNS = (
    "msg_partition", "msg_offset", "id", "consumer_id", "tipo", "zona", "outcome", "retry_count",
    "retried", "latencia_ms", "created_at", "ts", "event_time",
)


_FIELDS = ("id", "consumer_id", "tipo", "zona", "outcome", "retry_count", "retried", "latencia_ms", "created_at",
           "ts", "event_time")


def _typed(f: Column, kind: str) -> Column:
    """The value of field variant ``f`` when its JSON type fits ``kind``, else null."""
    t = F.schema_of_variant(f)
    if kind == "string":
        return F.when(t == F.lit("STRING"), F.try_variant_get(f, "$", "string"))
    if kind == "int":
        return F.when(t.isin(*_INTEGRAL), F.try_variant_get(f, "$", "int"))
    if kind == "boolean":
        return F.when(t == F.lit("BOOLEAN"), F.try_variant_get(f, "$", "boolean"))
    numeric = t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(f, "$", "double"))


def with_parsed_value(wire: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed value) and ``_is_object`` to raw messages."""
    # Repeated field names are valid JSON; the last value counts.
    wire.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value; text behind it breaks an enclosing list or object.
    enclosed = [F.concat(F.lit(a), F.col("msg_value"), F.lit(b)) for a, b in (("[", "]"), ('{"v":', "}"))]
    whole = F.try_parse_json(enclosed[0]).isNotNull() & F.try_parse_json(enclosed[1]).isNotNull()
    v = F.when(whole, F.try_parse_json(F.col("msg_value")))
    # Valid JSON whose first non-blank character opens an object is an object.
    first = F.ltrim(F.col("msg_value"), F.lit(" \t\n\r"))
    return wire.withColumn("_v", v).withColumn(
        "_is_object", F.coalesce(F.col("_v").isNotNull() & first.startswith("{"), F.lit(False))
    )


def decode_fields(parsed: DataFrame) -> DataFrame:
    """Typed metric event columns from rows carrying ``_v`` (see ``with_parsed_value``).

    Each field's sub-value is pulled out of the parsed message once, then typed.
    """
    keep = [c for c in parsed.columns if c not in ("_v", "_is_object")]
    fields = parsed.select(*keep, *[F.try_variant_get("_v", f"$.{f}", "variant").alias(f"_f_{f}") for f in _FIELDS])

    def f(name: str) -> Column:
        return F.col(f"_f_{name}")

    return fields.select(
        *keep,
        *[_typed(f(n), "string").alias(n) for n in ("id", "consumer_id", "tipo", "zona", "outcome")],
        _typed(f("retry_count"), "int").alias("retry_count"),
        _typed(f("retried"), "boolean").alias("retried"),
        *[_typed(f(n), "double").alias(n) for n in ("latencia_ms", "created_at", "ts")],
        parse_iso_instant(_typed(f("event_time"), "string")).alias("event_time"),
    )


def decode_metric_messages(wire: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into (decoded events, quarantined messages).

    Decoded rows keep ``msg_partition``/``msg_offset`` (and ``msg_time``);
    quarantined rows keep partition, offset and the raw text.
    """
    parsed = with_parsed_value(wire)
    good = decode_fields(parsed.filter("_is_object").select("msg_partition", "msg_offset", "msg_time", "_v", "_is_object"))
    bad = parsed.filter(~F.col("_is_object")).select("msg_partition", "msg_offset", "msg_time", "msg_value")
    return good, bad


def late_events(decoded: DataFrame, delay_s: float = 120.0, bucket_s: int = 60) -> DataFrame:
    """Messages whose event time trails the largest earlier event time by more than ``delay_s``.

    Arrival order is (msg_time, msg_partition, msg_offset).  The running maximum
    over that order is computed in two levels so no single task sees the whole
    stream: a maximum per ``bucket_s`` arrival bucket, a running maximum over the
    (small) bucket table, then a running maximum inside each bucket.
    """
    rows = decoded.filter(F.col("event_time").isNotNull()).select(
        "msg_partition", "msg_offset", "msg_time", "event_time",
        F.floor(F.unix_micros("msg_time") / F.lit(bucket_s * 1_000_000)).alias("_b"),
    )
    per_bucket = rows.groupBy("_b").agg(F.max("event_time").alias("_bmax"))
    prior = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    inside = Window.partitionBy("_b").orderBy("msg_time", "msg_partition", "msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = rows.withColumn("_in", F.max("event_time").over(inside)).join(prior, "_b", "left")
    max_seen = F.greatest(F.col("_in"), F.col("_before"))
    lag = (F.unix_micros("max_seen") - F.unix_micros("event_time")).cast("double") / F.lit(1_000_000.0)
    return (
        seen.select("msg_partition", "msg_offset", "msg_time", "event_time", max_seen.alias("max_seen"))
        .filter(F.col("max_seen").isNotNull()
                & (F.unix_micros("event_time") < F.unix_micros("max_seen") - F.lit(int(delay_s * 1_000_000))))
        .select("msg_partition", "msg_offset", "msg_time", "event_time", "max_seen", lag.alias("lag_s"))
    )
