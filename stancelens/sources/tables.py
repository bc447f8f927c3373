"""Loading the library's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.session import join_path

# Upper bound on the stop list that is inlined into plans as a literal set.
MAX_INLINE_STOP_WORDS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages: ``sentiment int, message string, tweetid bigint``."""
    return read_table(spark, data_dir, "stance_labels").select(
        F.col("sentiment").cast("int"), F.col("message").cast("string"), F.col("tweetid").cast("long")
    )


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrated post documents, with their fetch time."""
    return read_table(spark, data_dir, "tweets")


def read_stop_words_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words").select(F.col("word").cast("string"))


def stop_word_list(stop_words: DataFrame, limit: int = MAX_INLINE_STOP_WORDS) -> list[str]:
    """The stop list as Python strings, for inlining into plans.

    The list is a small dimension table; its size is checked before it is
    brought to the driver, and a larger list raises ``ValueError``.
    """
    rows = stop_words.where(F.col("word").isNotNull()).select("word").distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"stop list has more than {limit} words")
    return sorted(r[0] for r in rows)


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ZIP archives: path, modification_time, size_bytes, content."""
    return read_table(spark, data_dir, "archives")


def read_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who shared which post: retweetid, sourceid, source_text, user, created_at."""
    return read_table(spark, data_dir, "retweets")
