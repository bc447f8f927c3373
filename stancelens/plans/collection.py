"""A stored collection of labels and posts that grows by deliveries.

Each refresh makes the next version of the collection. It first notes which
archives the version takes, then stores their labels and posts, then the
enriched posts, and last the monthly counts that changed. A version counts once
that last table is complete. A run that was stopped goes on with the version it
had begun and the archives noted for it, so nothing is added twice or left out.

    base/labels                     the labels that the collection began with
    versions/<n>/archives           the archives that version n takes
    versions/<n>/labels, tweets     their accepted and rejected records
    versions/<n>/enriched           all posts, one row per id
    versions/<n>/changes            monthly counts that differ from version n - 1
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.ids import tweet_id
from stancelens.plans.deliveries import delivered_labels, delivered_tweets, store_deliveries
from stancelens.plans.enrich import enrich_tweets
from stancelens.plans.ingest import ACCEPTED
from stancelens.plans.timeseries import monthly_class_series
from stancelens.session import fresh_dir, join_path
from stancelens.sources.schemas import ENRICHED, LABELS, TWEET_COLUMNS
from stancelens.sources.tables import read_archives, read_labels, read_tweets
from stancelens.sources.writers import path_exists, store_once, table_exists

CHANGES = "month date, sentiment int, n_before long, n_after long"


def version_path(store: str, version: int, table: str) -> str:
    return join_path(store, "versions", str(version), table)


def create_collection(tweets: DataFrame, labels: DataFrame, store: str) -> None:
    """Begin a collection at ``store`` with these posts and labels as version 0; a finished one is left as it is."""
    stored_labels = store_once(labels.select(*LABELS.fieldNames()), join_path(store, "base", "labels"))
    enriched = store_once(enrich_tweets(tweets, stored_labels), version_path(store, 0, "enriched"))
    store_once(changed_months(enriched.limit(0), enriched), version_path(store, 0, "changes"))


def latest_version(spark: SparkSession, store: str) -> int:
    """The last complete version of the collection, -1 if there is none."""
    version = -1
    while table_exists(spark, version_path(store, version + 1, "changes")):
        version += 1
    return version


def collected_posts(spark: SparkSession, store: str) -> DataFrame:
    """The enriched posts of the last complete version."""
    return spark.read.schema(ENRICHED).parquet(version_path(store, latest_version(spark, store), "enriched"))


def _labels_up_to(spark: SparkSession, store: str, version: int) -> DataFrame:
    folders = [join_path(version_path(store, n, "labels"), f"status={ACCEPTED}") for n in range(1, version + 1)]
    # A delivery without a single accepted record has no such folder.
    folders = [f for f in folders if path_exists(spark, f)]
    return spark.read.schema(LABELS).parquet(join_path(store, "base", "labels"), *folders)


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """``month, sentiment, n_before, n_after`` where the two tables of enriched posts differ; NULL is a class of its own."""
    count = lambda posts, sign: monthly_class_series(posts).withColumn("after", F.lit(sign))
    both = count(before, False).unionByName(count(after, True))
    total = lambda after: F.sum(F.when(F.col("after") == after, F.col("n")).otherwise(0)).cast("long")
    counts = both.groupBy("month", "sentiment").agg(total(False).alias("n_before"), total(True).alias("n_after"))
    return counts.where("n_before != n_after")


def merge_deliveries(enriched: DataFrame, posts: DataFrame, new_labels: DataFrame, labels: DataFrame) -> DataFrame:
    """``enriched`` with delivered ``posts`` and ``new_labels`` taken in; ``labels`` are all labels, new ones included.

    Only ids that the delivery names are worked out again, from the stored row,
    the new ones and all labels of the id. The others are copied as they are, so
    a small delivery doesn't shuffle the collection. The latest fetch counts;
    ties go to the stored row, then to the largest archive path, then to the
    last line.
    """
    key = lambda rows: rows.withColumn("_key", F.coalesce(tweet_id(F.col("id_str")), F.xxhash64("id_str")))
    touched = key(posts).select("_key").union(new_labels.select("tweetid")).distinct()
    keyed = key(enriched)
    same = keyed.join(touched, "_key", "left_anti").select(*enriched.columns)
    again = keyed.join(touched, "_key", "left_semi").select(
        *TWEET_COLUMNS, F.lit(1).alias("stored"), F.lit("").alias("archive"), F.lit(0).cast("long").alias("line_no")
    )
    versions = again.unionByName(posts.withColumn("stored", F.lit(0)).select(*again.columns))
    their_labels = labels.join(touched, F.col("tweetid") == F.col("_key"), "left_semi")
    return same.unionByName(enrich_tweets(versions, their_labels, ("fetched_at", "stored", "archive", "line_no")))


def refresh_collection(archives: DataFrame, store: str, after_step: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Take all ``archives`` that the collection doesn't know yet; return the monthly counts that this changes.

    An archive is known by its path. Without new archives the result is empty
    and no version is made. ``after_step`` is told the name of each table once
    it is stored.
    """
    spark = archives.sparkSession
    version = latest_version(spark, store) + 1
    if version == 0:
        raise ValueError(f"no collection at {store}")
    place = lambda table: version_path(store, version, table)
    if not table_exists(spark, place("archives")):
        known = [version_path(store, n, "archives") for n in range(1, version)]
        new = archives.select("path", "modification_time")
        if known:
            new = new.join(spark.read.parquet(*known).select("path"), "path", "left_anti")
        if new.isEmpty():
            return spark.createDataFrame([], CHANGES)
        new.write.mode("overwrite").parquet(place("archives"))
    after_step("archives")
    taken = spark.read.parquet(place("archives"))
    folder = join_path(store, "versions", str(version))
    store_deliveries(archives.join(taken.select("path"), "path", "left_semi"), folder)
    after_step("deliveries")
    before = spark.read.schema(ENRICHED).parquet(version_path(store, version - 1, "enriched"))
    posts, labels = delivered_tweets(spark, folder, taken), delivered_labels(spark, folder)
    merged = merge_deliveries(before, posts, labels, _labels_up_to(spark, store, version))
    enriched = store_once(merged, place("enriched"))
    after_step("enriched")
    return store_once(changed_months(before, enriched), place("changes"))


def refresh_collection_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Begin a collection with the stored tables unless ``store`` has one, then take all new archives."""
    store = store or fresh_dir(spark, "collection")
    if latest_version(spark, store) < 0:
        create_collection(read_tweets(spark, data_dir), read_labels(spark, data_dir), store)
    return refresh_collection(read_archives(spark, data_dir), store)
