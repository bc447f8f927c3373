"""Continuous ingestion of landed ZIP archives into the labels and tweets tables.

Archives land as files; the file stream hands each new file to exactly one
micro-batch (the checkpoint records which files were taken), and oldest
first. Each micro-batch runs the same unpack, parse and validate plan as the
batch ingestion and writes its accepted rows and quarantine into a folder
named after the batch id, so a batch re-run after a failure replaces its own
output instead of adding to it. Archives that cannot be opened and damaged
members go to a quarantine table of their own, with the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from stancelens.plans.ingest import ACCEPTED, ingest_labels, ingest_tweets
from stancelens.session import join_path
from stancelens.sources import archives as zips
from stancelens.sources.schemas import TWEET_DOCUMENT

# Columns of Spark's binary file source.
BINARY_FILE = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)


def archive_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """ZIP files under ``landing`` as a stream of archive rows, oldest first.

    ``path`` is the file's path relative to the parent of ``landing``, so an
    archive keeps the name it has in the landing zone.
    """
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(landing)
    )
    base = landing.rstrip("/").rsplit("/", 1)[0] + "/"
    rel = F.regexp_replace(F.col("path"), "^(file:)?" + _quote_regex(base.replace("file:", "")), "")
    return raw.select(
        rel.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in text)


def ingest_archive_stream(spark: SparkSession, landing: str, out: str) -> None:
    """Ingest every archive that landed since the last run, then stop."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ingest_labels(batch, join_path(out, "labels", f"batch={batch_id}"), mode="overwrite")
        ingest_tweets(batch, join_path(out, "tweets", f"batch={batch_id}"), mode="overwrite")
        zips.unreadable_archives(batch).write.mode("overwrite").parquet(join_path(out, "unreadable", f"batch={batch_id}"))
        batch.unpersist()

    q = (
        archive_stream(spark, landing)
        .writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", join_path(out, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def unreadable_archives(spark: SparkSession, out: str) -> DataFrame:
    """``archive, member, error`` of every archive so far that could not be opened, and of every damaged member."""
    return spark.read.parquet(join_path(out, "unreadable")).select("archive", "member", "error")


def ingested_labels(spark: SparkSession, out: str) -> DataFrame:
    """The labels table built so far by the stream."""
    return (
        spark.read.parquet(join_path(out, "labels"))
        .where(F.col("status") == F.lit(ACCEPTED))
        .select("sentiment", "message", "tweetid", "archive")
    )


def ingested_tweets(spark: SparkSession, out: str) -> DataFrame:
    """The tweets table built so far by the stream."""
    return (
        spark.read.parquet(join_path(out, "tweets"))
        .where(F.col("status") == F.lit(ACCEPTED))
        .select(*TWEET_DOCUMENT.fieldNames(), "archive")
    )
