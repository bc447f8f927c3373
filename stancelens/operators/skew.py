"""Joins that stay balanced when a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent if it has more than one row in so many; there are fewer such keys than this.
FREQUENT = 1000


def attach_by_key(rows: DataFrame, facts: DataFrame, key: str, spread_by: str, frequent: int = FREQUENT) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per ``key``; NULL where it has none.

    Frequent keys are found by a count. Their facts, fewer than ``frequent``
    rows, are broadcast. In the shuffle join for the other keys, rows with a
    frequent key or none are dealt out by ``spread_by`` and match nothing.
    ``rows`` is read twice, so store it first if it is costly.
    """
    values = [c for c in facts.columns if c != key]
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    often = counts.where(F.col("_n") * frequent > total).select(F.col(key).alias("_often"))
    known = often.join(facts, F.col("_often") == F.col(key), "left").select("_often", *[F.col(v).alias(f"_often_{v}") for v in values])
    marked = rows.join(F.broadcast(known), F.col(key) == F.col("_often"), "left")
    rare = F.col("_often").isNull() & F.col(key).isNotNull()
    marked = marked.withColumn("_rare", rare).withColumn("_dealt", F.when(rare, F.xxhash64(key)).otherwise(F.xxhash64(spread_by)))
    others = facts.select(F.xxhash64(key).alias("_at"), F.col(key).alias("_key"), *[F.col(v).alias(f"_rare_{v}") for v in values])
    joined = marked.join(others, (F.col("_dealt") == F.col("_at")) & (F.col(key) == F.col("_key")) & F.col("_rare"), "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_often_{v}", f"_rare_{v}").alias(v) for v in values])
