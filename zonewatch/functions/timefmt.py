"""Time expressions: ISO-8601 parsing, epoch conversion and UTC formatting.

All of these stay inside Spark's JVM expressions (no Python UDF).  They assume
the session time zone is UTC (see ``zonewatch.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-8601 instants: a date, 'T' or a space, a time with an optional
# fraction, then an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?$"



def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text -> TIMESTAMP; null for anything that is not an instant.

    A missing offset means UTC.  Fractions are kept to the microsecond
    (Spark's timestamp precision); longer fractions are truncated.
    """
    ok = text.rlike(ISO_INSTANT_PATTERN)
    # Once the shape is checked, Spark's own string-to-timestamp cast reads it
    # (either separator, any fraction, 'Z' or an offset, else the session zone).
    return F.when(ok, text.try_cast("timestamp"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (DOUBLE) -> TIMESTAMP, rounded to the nearest microsecond.

    ``timestamp_seconds`` truncates below a microsecond, so round first.
    """
    micros = F.round(seconds * F.lit(1_000_000)).cast("long")
    return F.timestamp_micros(micros)


def timestamp_to_epoch(ts: Column) -> Column:
    """TIMESTAMP -> epoch seconds as DOUBLE (microsecond exact)."""
    return F.unix_micros(ts).cast("double") / F.lit(1_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def utc_second_text(ts: Column) -> Column:
    """TIMESTAMP -> 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def utc_iso_text(ts: Column) -> Column:
    """TIMESTAMP -> ISO-8601 UTC text with microseconds and a '+00:00' offset."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def epoch_bucket_start(ts: Column, width_s: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_s`` seconds holding ``ts``."""
    width_us = int(width_s * 1_000_000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))
