"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A plain window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task. Here the order is
first cut into buckets that are monotone in the order (time ranges, or ranges of an offset chosen from
approximate quantiles). The scan then runs in two levels:

1. within each (key, bucket), a window over the bucket's rows only;
2. across buckets, a carry-in per (key, bucket) computed from one summary row per (key, bucket), which
   is small: at most the number of buckets per key.

Both levels shuffle by (key, bucket), so a hot key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Bucket number of a timestamp for buckets of ``width_seconds`` (monotone in time)."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def quantile_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = 1_000_000) -> Column:
    """Bucket number of ``order_col`` for buckets of about ``rows_per_bucket`` rows each.

    Runs two small jobs over ``df`` (a count and approximate quantiles); the bucket bounds are a bounded
    array of at most ``count / rows_per_bucket`` values, inlined as a literal.
    """
    total = df.count()
    buckets = max(1, math.ceil(total / rows_per_bucket))
    if buckets == 1:
        return F.lit(0).cast("long")
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, fractions, 10_000).alias("b")).first()["b"]
    bounds = sorted(set(b for b in bounds if b is not None))
    bounds_col = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(bounds_col, lambda b: b <= F.col(order_col))).cast("long")


def last_before(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, out: str
                ) -> DataFrame:
    """Add ``out``: per row, the ``value`` of the latest earlier row of the same ``keys`` (by ``order``,
    strictly before) whose ``value`` is not NULL; NULL when there is none.

    ``bucket`` must never decrease along ``order`` within a key.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    part = [*keys, "_bucket"]
    order_struct = F.struct(*order)
    bucket_last = (with_bucket.groupBy(*part)
                   .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct)).alias("_last"),
                        F.max(F.col(value).isNotNull()).alias("_has")))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_last.select(
        *part, F.last(F.when(F.col("_has"), F.col("_last")), ignorenulls=True).over(across).alias("_carry_in"))
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = with_bucket.join(carry, part, "left")
    result = joined.withColumn(out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(within),
                                               F.col("_carry_in")))
    return result.drop("_bucket", "_carry_in")


def greatest_before(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, out: str
                    ) -> DataFrame:
    """Add ``out``: per row, the greatest ``value`` among the earlier rows of the same ``keys`` and those
    equal in ``order``; NULL when there is none. ``bucket`` must never decrease along ``order``."""
    part = [*keys, "_bucket"]
    with_bucket = df.withColumn("_bucket", bucket)
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (with_bucket.groupBy(*part).agg(F.max(value).alias("_greatest"))
             .select(*part, F.max("_greatest").over(across).alias("_carry_in")))
    within = Window.partitionBy(*part).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = with_bucket.join(carry, part, "left")
    return joined.withColumn(out, F.greatest(F.max(value).over(within), "_carry_in")).drop("_bucket", "_carry_in")


def running_sums(df: DataFrame, keys: list[str], bucket: Column, order: list[str], values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows of the same ``keys`` up to the row, NULLs as 0.

    ``bucket`` must never decrease along ``order``; neither keys nor bucket may be NULL."""
    part = [*keys, "_bucket"]
    with_bucket = df.withColumn("_bucket", bucket)
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carry = (with_bucket.groupBy(*part).agg(*(F.sum(v).alias(v) for v in values))
             .select(*part, *(F.sum(v).over(across).alias(f"_carry_{v}") for v in values)))
    total = lambda v: (F.coalesce(F.sum(v).over(within), F.lit(0)) + F.coalesce(f"_carry_{v}", F.lit(0))).alias(v)
    return with_bucket.join(carry, part).select(*(total(c) if c in values else F.col(c) for c in df.columns))
