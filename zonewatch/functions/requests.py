"""Request normalization, validation and result keys as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewatch.functions.numeric import shortest_decimal

# The five zone query types a request may ask for.
QUERY_TYPES = ("Q1", "Q2", "Q3", "Q4", "Q5")

# Defaults applied to missing request fields.
DEFAULT_CONFIDENCE_MIN = 0.0
DEFAULT_BINS = 5
DEFAULT_RETRY_COUNT = 0

# Validation errors, in the order they are checked.
ERR_UNKNOWN_ZONE = "unknown_zone"
ERR_UNKNOWN_ZONE_B = "unknown_zone_b"
ERR_UNKNOWN_TYPE = "unknown_type"
ERR_BAD_BINS = "bad_bins"


def norm_confidence(c: Column) -> Column:
    """Missing threshold -> 0.0."""
    return F.coalesce(c.cast("double"), F.lit(DEFAULT_CONFIDENCE_MIN))


def norm_bins(c: Column) -> Column:
    """Missing or 0 bucket count -> 5."""
    return F.coalesce(F.nullif(c.cast("int"), F.lit(0)), F.lit(DEFAULT_BINS))


def norm_retry_count(c: Column) -> Column:
    """Missing retry count -> 0."""
    return F.coalesce(c.cast("int"), F.lit(DEFAULT_RETRY_COUNT))


def validation_error(type_: Column, zone_known: Column, zone_b_known: Column, bins: Column) -> Column:
    """First validation error of a request, or null when it is valid.

    ``zone_known`` / ``zone_b_known`` are booleans from the catalogue lookup;
    ``bins`` is the normalized bucket count.  Strings compare exactly.
    """
    return (
        F.when(~F.coalesce(zone_known, F.lit(False)), F.lit(ERR_UNKNOWN_ZONE))
        .when((type_ == F.lit("Q4")) & ~F.coalesce(zone_b_known, F.lit(False)), F.lit(ERR_UNKNOWN_ZONE_B))
        .when(~F.coalesce(type_.isin(*QUERY_TYPES), F.lit(False)), F.lit(ERR_UNKNOWN_TYPE))
        .when((type_ == F.lit("Q5")) & (bins < F.lit(0)), F.lit(ERR_BAD_BINS))
    )


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def result_key(type_: Column, zone: Column, zone_b: Column, conf_text: Column, bins_text: Column, with_q5_conf: bool = True) -> Column:
    """Result-store key of a request.

    Q1 ``count:Z:conf=C``, Q2 ``area:Z:conf=C``, Q3 ``density:Z:conf=C``,
    Q4 ``compare:density:Z:ZB:conf=C``, Q5 ``confidence_dist:Z:bins=B:conf=C``
    (``confidence_dist:Z:bins=B`` with ``with_q5_conf=False``), anything else
    ``unknown:Z:T``.  A null part is empty text.
    """
    z, zb, t, c, b = _text(zone), _text(zone_b), _text(type_), _text(conf_text), _text(bins_text)
    q5 = F.concat(F.lit("confidence_dist:"), z, F.lit(":bins="), b)
    if with_q5_conf:
        q5 = F.concat(q5, F.lit(":conf="), c)
    return (
        F.when(type_ == F.lit("Q1"), F.concat(F.lit("count:"), z, F.lit(":conf="), c))
        .when(type_ == F.lit("Q2"), F.concat(F.lit("area:"), z, F.lit(":conf="), c))
        .when(type_ == F.lit("Q3"), F.concat(F.lit("density:"), z, F.lit(":conf="), c))
        .when(type_ == F.lit("Q4"), F.concat(F.lit("compare:density:"), z, F.lit(":"), zb, F.lit(":conf="), c))
        .when(type_ == F.lit("Q5"), q5)
        .otherwise(F.concat(F.lit("unknown:"), z, F.lit(":"), t))
    )


def normalized_result_key(type_: Column, zone: Column, zone_b: Column, confidence_min: Column, bins: Column) -> Column:
    """Key on normalized values; the Q5 key carries the threshold too."""
    return result_key(
        type_, zone, zone_b,
        shortest_decimal(norm_confidence(confidence_min)),
        norm_bins(bins).cast("string"),
    )


def legacy_result_key(type_: Column, zone: Column, zone_b: Column, confidence_min: Column, bins: Column) -> Column:
    """Key on raw values as older clients built it: absent values read 'None' and
    the Q5 key omits the threshold, so a hit can return another threshold's histogram."""
    conf = F.coalesce(shortest_decimal(confidence_min.cast("double")), F.lit("None"))
    b = F.coalesce(bins.cast("string"), F.lit("None"))
    return result_key(type_, zone, zone_b, conf, b, with_q5_conf=False)
