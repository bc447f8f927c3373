"""Keeping one version of each post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_version_per_key(
    df: DataFrame,
    key: str | list[str] = "id_str",
    order: str | list[str] = "fetched_at",
    latest: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the latest (or earliest) ``order`` value.

    Rows tied on ``order`` are copies of one another, so any of them is the
    answer; of several ``order`` columns a later one decides ties of those
    before it. Written as ``row_number() = 1`` over the key: Spark keeps the
    first row of each key in every map task before the shuffle (a partial
    group limit), so a key fetched many times moves one row per task, and
    Catalyst prunes columns the caller never reads down to the Parquet scan
    (an aggregate over a struct of all columns would read them all).
    ``count_col`` adds the number of input rows of each key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    by = [order] if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(*[F.desc_nulls_last(c) if latest else F.asc_nulls_last(c) for c in by])
    out = df.withColumn("_rn", F.row_number().over(w))
    if count_col:
        out = out.withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    out = out.where(F.col("_rn") == F.lit(1))
    return out.select(*df.columns, *([count_col] if count_col else []))
