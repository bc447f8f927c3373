"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancelens.session import checkpoint_root


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order.

    ``rank_col`` numbers them 1..k; ``order_cols`` must break every tie so the
    result is deterministic. Spark plans this as a partial WindowGroupLimit
    before the shuffle, so even a handful of large groups moves only k rows
    per group and map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def global_row_number(df: DataFrame, order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..N in ``order_cols`` order without gathering them in one task.

    A window without a partition key would move every row into a single
    task. Instead the rows are range-partitioned by the sort, each partition
    is numbered on its own, and each partition's offset comes from the row
    counts of the partitions before it (one small row per partition). The
    sorted rows are checkpointed with their partition id first, so the
    counts and the numbering see the same partitioning. ``order_cols`` must
    break every tie.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = tagged.withColumn(rank_col, F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    return local.join(F.broadcast(offsets), "_pid").select(
        *[c for c in df.columns],
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col(rank_col)).cast("long").alias(rank_col),
    )
