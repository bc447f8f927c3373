"""Shuffle documents into shards by a keyed permutation of their row numbers.

A Feistel network permutes the numbers below ``width ** 2``, the least square
that holds all rows; a number that falls beyond the last row is permuted again
until it lies inside (cycle walking). So every row's shard and slot follow from
its number by arithmetic, and no shuffled order has to be stored.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.sources.tables import read_table

N_SHARDS = 8
ROUNDS = 6
# Rows that one task numbers.
GROUP_ROWS = 10_000
# At most 2 * sqrt(n) + 1 of the permuted numbers lie beyond row n, so a longer walk has a chance under 1e-50.
WALK = 64


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """A bijection of the integers 0 to n - 1."""
    width = isqrt(max(n, 1) - 1) + 1
    keys = F.array(*[F.lit(seed * ROUNDS + i) for i in range(ROUNDS)])

    def turn(halves: Column, key: Column) -> Column:
        left, right = halves["left"], halves["right"]
        return F.struct(right.alias("left"), F.pmod(left + F.pmod(F.xxhash64(right, key), F.lit(width)), F.lit(width)).alias("right"))

    def once(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(width)).alias("left"), F.pmod(x, F.lit(width)).alias("right"))
        return F.aggregate(keys, start, turn, lambda h: h["left"] * F.lit(width) + h["right"])

    # The first step always permutes; later ones only numbers beyond the last row.
    def walk(x: Column, i: Column) -> Column:
        return F.when((i > 0) & (x < F.lit(n)), x).otherwise(once(x))

    return F.aggregate(F.sequence(F.lit(0), F.lit(WALK)), number.cast("long"), walk)


def number_rows(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """``rows`` with ``_number``, 0 to n - 1, in an order that only ``by`` decides.

    Rows are numbered inside hashed groups of about ``GROUP_ROWS``, and each
    group starts where the groups before it end, so no task sees all rows.
    """
    group = F.pmod(F.xxhash64(*by), F.lit(max(1, n // GROUP_ROWS)))
    rows = rows.withColumn("_group", group)
    starts = rows.groupBy(F.col("_group").alias("_of")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_of", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_group").orderBy(*by)) - 1
    numbered = rows.withColumn("_inside", inside).join(starts, F.col("_group") == F.col("_of"))
    return numbered.withColumn("_number", F.col("_start") + F.col("_inside")).drop("_group", "_of", "_start", "_inside")


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """``docs`` with ``size, text_crc32, shard, slot``.

    Shards hold equally many rows, give or take one, and slots count from 0
    without gaps. The same rows give the same result in any run, however they
    are split into files. Reads ``doc_id, text``; a null text has no bytes;
    repeated rows get slots of their own; an empty table gives an empty result;
    columns of ``docs`` that bear a result's name are replaced.
    """
    n = docs.count()
    rows = docs.select(
        *[F.col(f"`{c}`").alias(f"_in_{i}") for i, c in enumerate(docs.columns)],
        F.col("doc_id").alias("_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    numbered = number_rows(rows, ["_id", "text_crc32", "size"], n).withColumn("_at", permute(F.col("_number"), n, seed))
    results = ["size", "text_crc32", "shard", "slot"]
    kept = [F.col(f"_in_{i}").alias(c) for i, c in enumerate(docs.columns) if c not in results]
    return numbered.select(
        *kept,
        "size",
        "text_crc32",
        F.pmod(F.col("_at"), F.lit(n_shards)).cast("int").alias("shard"),
        F.floor(F.col("_at") / F.lit(n_shards)).cast("long").alias("slot"),
    )


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the row counts of shards decide, so no other shard count is foretold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
