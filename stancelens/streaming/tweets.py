"""Streaming jobs over arriving post documents.

The stream is a folder where post files land in fetch order; every job
checkpoints its progress so a restart neither repeats nor loses rows.

* First-arrival jobs (dedup, enrich) keep, per post id, the earliest fetch.
  A streaming aggregation holds where each id's first copy lies (file and
  row), never the document. Each micro-batch looks the documents of its new
  ids up in the few files that it took, and writes them to a folder of its own.
* The class count needs no particular copy: Spark's built-in streaming
  de-duplication on the id feeds a streaming aggregation in update mode.
  Each micro-batch appends its changed counts, tagged with the batch id, to
  a change table; counts only grow, so the current value of a key is its
  largest count.
* The daily and hashtag counts depend on which copy of a post holds: the
  latest for its day, the first for its hashtags. A streaming aggregation
  keeps that copy's few columns per id, and each micro-batch appends the
  posts it changed. The report counts the copy that holds now, so a post
  whose day changes moves from one day to the other.
* Re-running a batch after a failure rewrites the same batch folder, which
  keeps the change tables exact.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.dates import parse_tweet_date
from stancelens.functions.ids import tweet_id
from stancelens.operators.labels import attach_sentiment, label_per_id
from stancelens.operators.topk import top_k_per_group
from stancelens.session import join_path
from stancelens.sources.schemas import ENRICHED, TWEET_COLUMNS, TWEETS
from stancelens.sources.writers import table_exists

def tweet_stream(spark: SparkSession, landing: str, files_per_batch: int = 16) -> DataFrame:
    """Post files in ``landing`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(TWEETS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Where the first copy of each post id lies: ``id_str, file, row, is_new``.

    The earliest fetch of the first micro-batch that brought the id counts.
    ``is_new`` tells the ids of the current micro-batch from those seen before:
    all rows of a micro-batch carry its time, also when it runs again.
    """
    copies = stream.select(
        "id_str",
        F.struct(
            F.current_timestamp().alias("arrived"),
            "fetched_at",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("copy"),
    )
    first = copies.groupBy("id_str").agg(F.min("copy").alias("first"), F.max("copy.arrived").alias("last"))
    return first.select("id_str", "first.file", "first.row", (F.col("first.arrived") == F.col("last")).alias("is_new"))


def run_first_arrivals(spark: SparkSession, landing: str, out: str, finish: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``finish`` of every new post's document to ``out``/table until the input is drained."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("is_new").select("file", "row").persist()
        # At most as many files as one micro-batch takes; their names come encoded as in a URL.
        files = [unquote(r["file"]) for r in new.select("file").distinct().collect()]
        posts = spark.read.schema(TWEETS).parquet(*files) if files else spark.createDataFrame([], TWEETS)
        if files:
            place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
            posts = posts.select(*TWEET_COLUMNS, *place).join(new, ["file", "row"], "left_semi").select(*TWEET_COLUMNS)
        finish(posts).write.mode("overwrite").parquet(join_path(out, "table", f"batch={batch_id}"))
        new.unpersist()

    q = (
        first_arrivals(tweet_stream(spark, landing))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", join_path(out, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def store_label_lookup(labels: DataFrame, path: str) -> DataFrame:
    """Write the collapsed id -> stance table once, so every micro-batch reads it."""
    spark = labels.sparkSession
    if not table_exists(spark, path):
        label_per_id(labels).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enrich_stream(posts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``sentiment`` (stream-static left join on the exact id) and ``date``."""
    p = posts.withColumn("_tid", tweet_id(F.col("id_str")))
    # Invalid ids are keyed by a hash of their text and can match nothing.
    p = p.withColumn("_k", F.coalesce(F.col("_tid"), F.xxhash64(F.col("id_str"))))
    j = p.join(lookup, (p["_k"] == lookup["tweetid"]) & p["_tid"].isNotNull(), "left")
    return j.select(
        *[p[c] for c in TWEET_COLUMNS],
        lookup["sentiment"].cast("int").alias("sentiment"),
        parse_tweet_date(p["created_at"]).alias("date"),
    )


def dedup_tweets_stream(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Land each post id once (first arrival) in the table at ``out``/table."""
    run_first_arrivals(spark, landing, out, lambda posts: posts)
    return spark.read.schema(TWEETS).parquet(join_path(out, "table")).select(*TWEET_COLUMNS)


def enrich_tweets_stream(spark: SparkSession, landing: str, labels: DataFrame, out: str) -> DataFrame:
    """Keep an enriched table current from arriving posts (first arrival per id)."""
    lookup = store_label_lookup(labels, join_path(out, "label_lookup"))
    run_first_arrivals(spark, landing, out, lambda posts: enrich_stream(posts, lookup))
    return spark.read.schema(ENRICHED).parquet(join_path(out, "table")).select(*ENRICHED.fieldNames())


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(path, f"batch={batch_id}"))

    return write


def run_aggregation(counts: DataFrame, changes: str, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode, appending each batch's changed rows."""
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_changes(changes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_counts(spark: SparkSession, changes: str, keys: list[str]) -> DataFrame:
    """The current count of every key: its largest count over all change batches."""
    return spark.read.parquet(changes).groupBy(*keys).agg(F.max("n").alias("n"))


def _distinct_posts(spark: SparkSession, landing: str, labels: DataFrame, out: str) -> DataFrame:
    lookup = store_label_lookup(labels, join_path(out, "label_lookup"))
    posts = tweet_stream(spark, landing).select(*TWEET_COLUMNS).dropDuplicates(["id_str"])
    return enrich_stream(posts, lookup)


def class_counts_stream(spark: SparkSession, landing: str, labels: DataFrame, out: str) -> DataFrame:
    """Running distinct-post counts per class; returns the current counts."""
    posts = _distinct_posts(spark, landing, labels, out)
    counts = posts.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    run_aggregation(counts, join_path(out, "changes"), join_path(out, "_checkpoint"))
    return current_counts(spark, join_path(out, "changes"), ["sentiment"]).select(
        F.col("sentiment").cast("int"), "n"
    )


def _copy_that_holds(posts: DataFrame, column: str, latest: bool) -> DataFrame:
    """``id_str, fetched_at`` and ``column`` of each post's latest (or first) copy."""
    pick = F.max if latest else F.min
    copies = posts.groupBy("id_str").agg(pick(F.struct("fetched_at", column)).alias("_copy"))
    return copies.select("id_str", "_copy.fetched_at", f"_copy.{column}")


def _current_posts(posts: DataFrame, column: str, latest: bool, labels: DataFrame, out: str) -> DataFrame:
    """Run the stream ``posts`` to its end; ``column`` and ``sentiment`` of every post seen so far."""
    changes = join_path(out, "changes")
    run_aggregation(_copy_that_holds(posts, column, latest), changes, join_path(out, "_checkpoint"))
    return attach_sentiment(_copy_that_holds(posts.sparkSession.read.parquet(changes), column, latest), labels)


def daily_class_counts_stream(spark: SparkSession, landing: str, labels: DataFrame, out: str) -> DataFrame:
    """Daily counts per class kept current, each post on the day its latest copy names."""
    posts = tweet_stream(spark, landing).withColumn("day", parse_tweet_date(F.col("created_at")))
    current = _current_posts(posts, "day", True, labels, out).where(F.col("day").isNotNull())
    return current.groupBy("day", F.col("sentiment").cast("int").alias("sentiment")).agg(F.count(F.lit(1)).alias("n"))


def top_hashtags_stream(spark: SparkSession, landing: str, labels: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Each class's top ``k`` hashtags kept current, from the first copy of every post."""
    posts = tweet_stream(spark, landing).withColumn("hashtags", F.col("entities.hashtags.text"))
    posts = _current_posts(posts, "hashtags", False, labels, out)
    uses = posts.select("sentiment", F.explode("hashtags").alias("hashtag")).where(F.col("hashtag").isNotNull())
    current = uses.groupBy("sentiment", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(current, ["sentiment"], [F.desc("n"), F.asc("hashtag")], k).select(
        F.col("sentiment").cast("int"), "hashtag", "n", F.col("rank").cast("int")
    )
