"""Sinks: Parquet tables, id lists, JSON Lines and text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete output (one with Spark's success marker) is at ``path``."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def store_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet unless a complete table is at ``path``; return the stored rows."""
    spark = df.sparkSession
    if not table_exists(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_in_order(df: DataFrame, order: list[str], path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV; its files in name order hold the rows in ``order``.

    The rows are split into ranges and sorted inside each, so every file is
    written by its own task. NULL becomes an empty field.
    """
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode(mode).option("header", "true").csv(path)


def export_tweet_ids(labels: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write every label row's id as decimal text, one per line, no header.

    ``mode`` is Spark's save mode: by default the job fails when ``path``
    exists; ``append`` adds the lines again.
    """
    ids = labels.select(F.col("tweetid").cast("long").cast("string").alias("tweetid_text"))
    ids.write.mode(mode).text(path)
    return ids


def write_clean_json(tokens: DataFrame, path: str, files: int = 20, mode: str = "errorifexists") -> None:
    """Write ``sentiment, tweetid, tokens_clean`` as a JSON Lines folder of ``files`` files.

    The round-robin repartition sets the file count without changing the rows.
    """
    (
        tokens.select("sentiment", "tweetid", "tokens_clean")
        .repartition(files)
        .write.mode(mode)
        .json(path)
    )
