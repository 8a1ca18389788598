"""Numeric expressions: NaN handling, guarded division, rounding, decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN -> null.  In Spark ``NaN >= x`` is true, so NaN must never reach a filter."""
    return F.when(~F.isnan(c), c)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    This is Spark's ``round``: 2.675 -> 2.68 at 2 digits.
    """
    return F.round(c, digits)


def shortest_decimal(c: Column) -> Column:
    """DOUBLE -> the shortest plain decimal text that reads back to the same value.

    Always keeps a fractional digit: 0.0, 0.45, 1.2, 3.0.  Null stays null.
    Tries 1 to 17 fractional digits and keeps the first that round-trips; a
    smaller value gets the digits of Spark's own text behind its zeros.
    """
    candidates = []
    for digits in range(1, 18):
        text = F.format_string(f"%.{digits}f", c)
        candidates.append(F.when(text.try_cast("double") == c, text))
    parts = F.split(F.abs(c).cast("string"), "E")
    zeros = F.repeat(F.lit("0"), -parts[1].cast("int") - 1)
    digits = F.regexp_replace(F.replace(parts[0], F.lit("."), F.lit("")), "0+$", "")
    return F.coalesce(*candidates, F.concat(F.when(c < 0, "-").otherwise(""), F.lit("0."), zeros, digits))
