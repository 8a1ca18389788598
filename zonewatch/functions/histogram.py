"""Equal-width confidence buckets over [0, 1].

Bucket ``i`` of ``bins`` covers ``[i * w, (i + 1) * w)`` with ``w = 1.0 / bins``
computed in doubles; the last bucket ends at exactly 1.0 and includes it.
Values outside [0, 1] fall in no bucket.  ``width_bucket`` disagrees with these
edges for a few values (0.6 with 5 bins, for instance), so the bucket is found
from ``floor(x * bins)`` and then moved by one when ``x`` lies outside that
bucket's own edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_lower(bucket: Column, bins: Column) -> Column:
    """Lower edge of ``bucket``: ``bucket * (1.0 / bins)``."""
    return bucket.cast("double") * (F.lit(1.0) / bins.cast("double"))


def bucket_upper(bucket: Column, bins: Column) -> Column:
    """Upper edge of ``bucket``; exactly 1.0 for the last bucket."""
    nxt = bucket + F.lit(1)
    return F.when(nxt == bins, F.lit(1.0)).otherwise(bucket_lower(nxt, bins))


def confidence_bucket(x: Column, bins: Column) -> Column:
    """Bucket index of ``x`` for ``bins`` equal buckets, or null outside [0, 1]."""
    guess = F.least(F.floor(x * bins.cast("double")).cast("int"), bins - F.lit(1))
    lo = bucket_lower(guess, bins)
    hi = bucket_upper(guess, bins)
    last = guess == bins - F.lit(1)
    adjusted = (
        F.when(x < lo, guess - F.lit(1))
        .when(~last & (x >= hi), guess + F.lit(1))
        .otherwise(guess)
    )
    return F.when((x >= F.lit(0.0)) & (x <= F.lit(1.0)) & (bins > F.lit(0)), adjusted)
