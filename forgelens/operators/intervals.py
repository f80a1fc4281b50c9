"""Overlapping periods within a key, without pairing every row of a key with every other.

Ordered by start, two periods ``x`` and ``y`` with ``x.start <= y.start`` overlap
only if ``y`` starts inside ``x``. Time is cut into buckets of several widths, each
twice the one before. Each period ``x`` is placed in the one or two buckets it
covers of the narrowest width that is as long as it is, each ``y`` in the bucket of
its start for every width, and the equi-join on ``(key, width, bucket)`` produces
only pairs where ``y`` starts in one of ``x``'s buckets. A period has the same
number of copies whether it lasts a day or two centuries. The exact test then runs
on those candidates. The work follows the number of overlapping pairs (plus the edge
buckets), not the square of the group size, so one person with a very long
employment history stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.scalar import epoch_micros

_MICROS_PER_DAY = 86_400 * 1_000_000
_LONGEST_DAYS = 10_000 * 366  # Spark's calendar ends with the year 9999


def overlapping_pairs(periods: DataFrame, key: str, row_id: str, start: str, end: str,
                      bucket_days: int = 365) -> DataFrame:
    """Pairs ``(key, first_id, second_id)`` of rows of one key whose periods overlap.

    ``first_id < second_id``; periods are half-open, so touching periods do not
    overlap; rows with a NULL bound are ignored. Other columns of ``periods`` are
    returned with ``first_`` and ``second_`` prefixes.
    """
    width = bucket_days * _MICROS_PER_DAY
    base = (
        periods.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
        .withColumn("_s", epoch_micros(start))
        .withColumn("_e", epoch_micros(end))
    )
    extra = [c for c in periods.columns if c not in (key, row_id, start, end)]
    levels = max(1, -(-_LONGEST_DAYS // bucket_days)).bit_length() + 1
    widths = F.array(*[F.lit(width << level) for level in range(levels)])
    length = F.col("_e") - F.col("_s")
    spans = (
        base.filter(length > 0)
        .withColumn("_w", F.element_at(F.filter(widths, lambda w: w >= length), 1))
        .withColumn("_b", F.explode(F.sequence(F.floor(F.col("_s") / F.col("_w")), F.floor((F.col("_e") - 1) / F.col("_w")))))
    )
    starts = base.withColumn("_w", F.explode(widths)).withColumn("_b", F.floor(F.col("_s") / F.col("_w")))
    x = spans.select(
        F.col(key).alias("_k"), "_w", "_b", F.col(row_id).alias("_xid"),
        F.col("_s").alias("_xs"), F.col("_e").alias("_xe"),
        *[F.col(c).alias(f"_x_{c}") for c in extra],
    )
    y = starts.select(
        F.col(key).alias("_k"), "_w", "_b", F.col(row_id).alias("_yid"),
        F.col("_s").alias("_ys"), F.col("_e").alias("_ye"),
        *[F.col(c).alias(f"_y_{c}") for c in extra],
    )
    cand = x.join(y, ["_k", "_w", "_b"], "inner").filter(
        (F.col("_xid") != F.col("_yid"))
        & (F.col("_ys") >= F.col("_xs"))
        & (F.col("_ys") < F.col("_xe"))
        & (F.col("_xs") < F.col("_ye"))
    )
    # Equal starts meet from both sides; keep one orientation per pair.
    lo = F.col("_xid") < F.col("_yid")
    pairs = cand.select(
        F.col("_k").alias(key),
        F.when(lo, F.col("_xid")).otherwise(F.col("_yid")).alias("first_id"),
        F.when(lo, F.col("_yid")).otherwise(F.col("_xid")).alias("second_id"),
        *[F.when(lo, F.col(f"_x_{c}")).otherwise(F.col(f"_y_{c}")).alias(f"first_{c}") for c in extra],
        *[F.when(lo, F.col(f"_y_{c}")).otherwise(F.col(f"_x_{c}")).alias(f"second_{c}") for c in extra],
    )
    return pairs.dropDuplicates([key, "first_id", "second_id"])
