"""Near-duplicate label messages by Jaccard similarity of their cleaned word sets.

Banded MinHash (locality-sensitive hashing):

1. S(t) = sorted distinct tokens of each tweet id (union over its rows).
2. Identical sets are collapsed first (keyed by a 128-bit hash of the sorted
   set), so a text copied under many ids is hashed and compared once.
3. Each distinct set gets one key per band of its MinHash signature; sets
   sharing a key meet through an equi-join. A pair with Jaccard 0.8 meets
   with probability about 0.98 for 18 bands of 7 rows.
4. Messages on one subject share many words, so unlike sets meet too, and
   their number grows with the square of the table. The join drops them by
   their sizes and word maps, before any pair is stored. No pair that is
   alike enough is lost by that.
5. The others are verified with the exact Jaccard, so every reported pair
   is a true pair with its exact value.
6. Pairs are expanded back to tweet ids; ids sharing an identical set are
   pairs with Jaccard 1. Those pairs are part of the answer, so this step
   is as large as the output itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.near_duplicates import tree_keys
from stancelens.plans.cleaning import clean_tokens_from_tables
from stancelens.session import checkpoint_root

SET_KEY_SEED = 1_540_483_477
# Ids of one set that are paired in one place; more are dealt out.
BLOCK_IDS = 1000


def token_sets(clean: DataFrame) -> DataFrame:
    """``tweetid, tokens``: the sorted distinct tokens over all rows of an id."""
    return clean.groupBy("tweetid").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tokens_clean")))).alias("tokens")
    )


def minhash_band_keys(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``h1, h2, size, word_map, key`` for every band of every set's MinHash signature.

    ``word_map`` has 64 bits, and each word of the set sets one of them.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            sizes = words.value_lengths().to_numpy(zero_copy_only=False)
            values = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            if len(sizes) == 0:
                continue
            starts = np.cumsum(sizes) - sizes
            maps = np.bitwise_or.reduceat(np.uint64(1) << (values & np.uint64(63)), starts)
            keys = tree_keys(np.split(values, starts[1:]), bands, rows)
            offsets = pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("h1"), batch.column("h2"), pa.array(sizes, pa.int32()), pa.array(maps.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                names=["h1", "h2", "size", "word_map", "keys"],
            )

    words = F.transform("tokens", lambda t: F.xxhash64(t)).alias("words")
    signed = sets.select("set_id.h1", "set_id.h2", words).mapInArrow(sign, "h1 long, h2 long, size int, word_map long, keys array<long>")
    return signed.checkpoint().select("h1", "h2", "size", "word_map", F.explode("keys").alias("key"))


def may_be_alike(threshold: float) -> Column:
    """Whether the sets ``a`` and ``b`` can reach ``threshold``, by their sizes and word maps.

    Each bit in which the maps differ stands for a word that only one set has.
    """
    differ = F.bit_count(F.col("a.word_map").bitwiseXOR(F.col("b.word_map")))
    sizes_fit = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * F.lit(threshold) - F.lit(1e-6)
    return sizes_fit & (differ * F.lit(1 + threshold) <= (F.col("a.size") + F.col("b.size")) * F.lit(1 - threshold) + F.lit(1e-6))


def candidate_sets(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """``sa, sb``: each two sets that meet in a band and may be alike, once."""
    keys = minhash_band_keys(sets, bands, rows)
    in_order = F.expr("a.h1 < b.h1 OR (a.h1 = b.h1 AND a.h2 < b.h2)")
    met = keys.alias("a").join(keys.alias("b"), (F.col("a.key") == F.col("b.key")) & in_order & may_be_alike(threshold))
    return met.select(F.struct("a.h1", "a.h2").alias("sa"), F.struct("b.h1", "b.h2").alias("sb")).distinct()


def jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_messages(clean: DataFrame, threshold: float = 0.8, bands: int = 18, rows: int = 7) -> DataFrame:
    """``tweetid_a < tweetid_b, jaccard`` for id pairs whose word sets have Jaccard >= threshold.

    Ids stay one row each (``set_id, tweetid``) rather than a list per set,
    so a text shared by very many ids is never one huge row; the ids of such
    a set are dealt out in blocks, so that many tasks share its pairs.
    """
    checkpoint_root(clean.sparkSession)
    # A 128-bit key (two differently seeded 64-bit hashes): at a billion
    # distinct sets the chance that two of them share a key stays negligible.
    set_key = F.struct(F.xxhash64(F.col("tokens")).alias("h1"), F.xxhash64(F.lit(SET_KEY_SEED), F.col("tokens")).alias("h2"))
    per_id = token_sets(clean).where(F.size("tokens") > 0).withColumn("set_id", set_key).checkpoint()
    blocks = F.ceil(F.count("*") / F.lit(BLOCK_IDS)).cast("int")
    sets = per_id.groupBy("set_id").agg(F.first("tokens").alias("tokens"), F.count("*").alias("ids"), blocks.alias("blocks")).checkpoint()
    sa = sets.select(F.col("set_id").alias("sa"), F.col("tokens").alias("ta"))
    sb = sets.select(F.col("set_id").alias("sb"), F.col("tokens").alias("tb"), "blocks")
    verified = (
        candidate_sets(sets, threshold, bands, rows).join(sa, "sa").join(sb, "sb")
        .select("sa", "sb", "blocks", jaccard(F.col("ta"), F.col("tb")).cast("double").alias("jaccard"))
        .where(F.col("jaccard") >= F.lit(threshold))
    )
    # Ids sharing one identical set are pairs with Jaccard 1; they are part of
    # the answer, so the joins below are as large as the output.
    same = sets.where("ids > 1").select(F.col("set_id").alias("sa"), F.col("set_id").alias("sb"), "blocks", F.lit(1.0).alias("jaccard"))
    block = F.pmod(F.xxhash64("tweetid"), F.col("blocks")).cast("int")
    ma = per_id.select(F.col("set_id").alias("sa"), F.col("tweetid").alias("x"))
    mb = per_id.join(sets.select("set_id", "blocks"), "set_id").select(F.col("set_id").alias("sb"), block.alias("block"), F.col("tweetid").alias("y"))
    left = verified.unionByName(same).join(ma, "sa").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = left.join(mb, ["sb", "block"]).where((F.col("sa") != F.col("sb")) | (F.col("x") < F.col("y")))
    return pairs.select(
        F.least("x", "y").alias("tweetid_a"), F.greatest("x", "y").alias("tweetid_b"), "jaccard"
    )


def near_duplicate_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_messages(clean_tokens_from_tables(spark, data_dir))
