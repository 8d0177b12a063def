"""Exact median of groups of any size, without one task holding a whole group.

``F.median`` keeps, per group, one buffer entry for every distinct value and
merges the buffers of a group in one task; that is right for small groups
(a pair's repeated measurements) but not for a whole dataset. Here:

1. Values are compressed to cells (group, value, count) by a distributed
   aggregation with map-side combining, so ties cost one row.
2. Each cell gets a monotone bucket id computed from the value's binary
   exponent and its leading mantissa bits: equal values share a bucket,
   larger values never get a smaller bucket, and one bucket spans 1/2**bits
   of a power-of-two range, so it holds a small slice of the values.
3. Counts per (group, bucket) and a running sum over the bucket table give
   every bucket's first rank; only the one or two buckets holding the middle
   ranks are opened, and only their cells are ranked.

The result is exact: the mean of the two middle values for an even count,
the middle value for an odd count, null for a group with no value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.operators.dedupe import nan_to_null

MANTISSA_BITS = 10
# Added to the binary exponent (-1074 .. 1023 for finite doubles) so that
# every non-zero magnitude gets a positive bucket id.
EXPONENT_OFFSET = 1076


def value_bucket(v: Column, bits: int = MANTISSA_BITS) -> Column:
    """Monotone bucket id of a double: 0 for zero, sign-mirrored for negatives."""
    a = F.abs(v)
    e = F.floor(F.log2(a))
    # a * 2**(bits - e) lies in [2**bits, 2**(bits + 1)); outside |e| <= 1000
    # the power would overflow, so those magnitudes keep one bucket per exponent.
    scaled = F.when(F.abs(e) <= 1000, F.floor(a * F.pow(F.lit(2.0), F.lit(bits) - e)) - F.lit(1 << bits)
                    ).otherwise(F.lit(0))
    mag = (e + F.lit(EXPONENT_OFFSET)) * F.lit(1 << bits) + scaled
    top = F.lit((EXPONENT_OFFSET + 1100) * (1 << bits)).cast("long")
    mag = F.when(a == F.lit(float("inf")), top).otherwise(mag.cast("long"))
    return (F.when(v == 0, F.lit(0).cast("long"))
             .when(v > 0, mag)
             .otherwise(-mag))


def exact_median(df: DataFrame, group_cols: list[str], value: str, out: str = "median",
                 bits: int = MANTISSA_BITS) -> DataFrame:
    """(group..., out) for every group with at least one non-null, non-NaN value."""
    v = nan_to_null(value)
    cells = (df.select(*group_cols, v.alias("_v")).where(F.col("_v").isNotNull())
             .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
             .withColumn("_b", value_bucket(F.col("_v"), bits)))
    per_bucket = cells.groupBy(*group_cols, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (per_bucket
                  .withColumn("_start", F.coalesce(F.sum("_bc").over(before), F.lit(0)).cast("long"))
                  .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*group_cols))))
    lo_rank = F.floor((F.col("_n") - 1) / 2).cast("long") + 1
    hi_rank = F.floor(F.col("_n") / 2).cast("long") + 1
    holds = lambda r: (F.col("_start") < r) & (r <= F.col("_start") + F.col("_bc"))
    middle = (per_bucket.where(holds(lo_rank) | holds(hi_rank))
              .select(*group_cols, "_b", "_start", lo_rank.alias("_lo"), hi_rank.alias("_hi")))
    # At most two buckets per group: adaptive execution broadcasts this side
    # when there are few groups.
    opened = cells.join(middle, [*group_cols, "_b"])
    w = Window.partitionBy(*group_cols, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = opened.withColumn("_end", F.sum("_c").over(w) + F.col("_start"))
    first = F.col("_end") - F.col("_c")
    covers = lambda r: (first < F.col(r)) & (F.col(r) <= F.col("_end"))
    return ranked.groupBy(*group_cols).agg(
        ((F.max(F.when(covers("_lo"), F.col("_v"))) + F.max(F.when(covers("_hi"), F.col("_v")))) / 2).alias(out))
