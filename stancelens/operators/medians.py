"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values that one bucket spans.
BUCKET_WIDTH = 1 << 20


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """``keys, median`` of an integer column: the middle value, or the mean of the middle two.

    Values are counted by bucket, and a running sum over a group's buckets tells
    in which of them its middle lies. Only those are ranked value by value. So a
    task sees as many rows as a group has buckets, or as a bucket has different
    values, however many rows the group has. NULL values are left out and NULL
    keys are a group.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col("_value") / F.lit(width)))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_n").alias("_size"))
        .withColumn("_total", F.sum("_size").over(group))
        .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    )
    # Ranks of the middle two, from 1; the same one twice for an odd number.
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = buckets.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low))
    c, m = counts.alias("c"), middle.alias("m")
    same = F.col("c._bucket") == F.col("m._bucket")
    for key in keys:
        same &= F.col(f"c.{key}").eqNullSafe(F.col(f"m.{key}"))
    ranked = c.join(m, same).select(*[F.col(f"c.{k}").alias(k) for k in keys], "c._bucket", "c._value", "c._n", "m._total", "m._before")
    up_to = Window.partitionBy(*keys, "_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_last", F.col("_before") + F.sum("_n").over(up_to))
    at = lambda rank: F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank), F.col("_value")))
    return ranked.groupBy(*keys).agg(((at(low) + at(high)) / F.lit(2.0)).alias("median"))
