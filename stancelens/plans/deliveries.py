"""Reports on raw deliveries: ZIP archives that each hold a label CSV and post documents.

``delivery_analysis_run`` takes the whole study from archives to reports, and
``delivery_quality_report`` profiles each archive before anyone uses it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.ids import tweet_id
from stancelens.plans import hashtags, timeseries, tweets, words
from stancelens.plans.cleaning import StopWords, clean_label_messages, read_clean_tokens, stop_words_from_tables
from stancelens.plans.enrich import enrich_tweets, write_enriched
from stancelens.plans.ingest import (
    ACCEPTED,
    ingest_labels,
    ingest_tweets,
    read_side,
    validate_json_lines,
    validate_label_records,
)
from stancelens.session import fresh_dir, join_path
from stancelens.sources.archives import delivery_records, unreadable_archives
from stancelens.sources.schemas import ENRICHED, TWEET_DOCUMENT
from stancelens.sources.tables import read_archives
from stancelens.sources.writers import store_once, table_exists, write_clean_json

# Which of several versions of a post counts: the latest delivery, then the largest path, then the last line.
VERSION_ORDER = ("fetched_at", "archive", "line_no")


def store_deliveries(archives: DataFrame, out: str) -> None:
    """Write the labels, the posts and all that can't be used of ``archives`` below ``out``.

    ``out/labels`` and ``out/tweets`` each hold the accepted rows and the
    quarantine; ``out/unreadable`` lists archives and members that can't be
    opened. Finished tables are left as they are.
    """
    spark = archives.sparkSession
    for name, ingest in (("labels", ingest_labels), ("tweets", ingest_tweets)):
        if not table_exists(spark, join_path(out, name)):
            ingest(archives, join_path(out, name), mode="overwrite")
    store_once(unreadable_archives(archives), join_path(out, "unreadable"))


def delivered_labels(spark: SparkSession, out: str) -> DataFrame:
    """``sentiment, message, tweetid`` that ``store_deliveries`` accepted."""
    return read_side(spark, join_path(out, "labels"), ACCEPTED, ["sentiment", "message", "tweetid"])


def delivered_tweets(spark: SparkSession, out: str, archives: DataFrame) -> DataFrame:
    """Accepted posts with ``archive, line_no`` and ``fetched_at``, the time their archive landed."""
    posts = read_side(spark, join_path(out, "tweets"), ACCEPTED, [*TWEET_DOCUMENT.fieldNames(), "archive", "line_no"])
    landed = archives.select(F.col("path").alias("archive"), F.col("modification_time").alias("fetched_at"))
    return posts.join(landed, "archive")


def report_rows(report: str, rows: DataFrame, item: Column | None = None) -> DataFrame:
    """``report, sentiment, item, n`` of one report's rows."""
    item = F.lit(None) if item is None else item
    return rows.select(F.lit(report).alias("report"), "sentiment", item.cast("string").alias("item"), "n")


def run_delivery_analysis(archives: DataFrame, stop: StopWords, out: str) -> DataFrame:
    """Store every table and report of the study over ``archives`` below ``out``; return all reports as one table.

    ``report`` is 'classes', 'hashtags', 'months', 'days' or 'words'; ``item``
    is the hashtag, word, month or day counted by ``n``. A table or report that
    is complete is not computed again, so a stopped run goes on where it was.
    """
    spark = archives.sparkSession
    store_deliveries(archives, out)
    labels = delivered_labels(spark, out)
    enriched_path = join_path(out, "enriched")
    write_enriched(enrich_tweets(delivered_tweets(spark, out, archives), labels, VERSION_ORDER), enriched_path)
    enriched = spark.read.schema(ENRICHED).parquet(enriched_path)
    tokens_path = join_path(out, "tokens")
    if not table_exists(spark, tokens_path):
        write_clean_json(clean_label_messages(labels, stop), tokens_path, mode="overwrite")
    clean = read_clean_tokens(spark, tokens_path)
    reports = [
        report_rows("classes", tweets.sentiment_class_report(enriched)),
        report_rows("hashtags", hashtags.top_hashtags_by_class(enriched), F.col("hashtag")),
        report_rows("months", timeseries.monthly_class_series(enriched), F.col("month")),
        report_rows("days", timeseries.daily_class_series(enriched), F.col("day")),
        report_rows("words", words.top_words_by_class(words.word_counts_by_class(clean)), F.col("word")),
    ]
    names = ["classes", "hashtags", "months", "days", "words"]
    return reduce(DataFrame.unionByName, [store_once(r, join_path(out, "reports", n)) for n, r in zip(names, reports)])


def delivery_quality_report(archives: DataFrame) -> DataFrame:
    """One row per archive: whether it opens, and its accepted, rejected, repeated and matching records.

    Both members are read in one pass over the archive. Repeats and matches are
    counted by grouping on the records and then on their ids, so a large archive
    is spread over many tasks once it is unpacked.
    """
    records = validate_label_records(delivery_records(archives))
    # Validation of one kind says nothing about the other, so each is asked for its own reason.
    records = records.withColumnsRenamed({"reason": "label_reason"})
    records = validate_json_lines(records).withColumnRenamed("reason", "tweet_reason")
    is_label, is_tweet = F.col("kind") == "label", F.col("kind") == "tweet"
    accepted = F.when(is_label, F.col("label_reason").isNull()).when(is_tweet, F.col("tweet_reason").isNull())
    post_id = F.when(is_label, F.col("tweetid")).when(is_tweet, tweet_id(F.col("_doc.id_str")))
    distinct = records.select(
        "archive", "kind", "readable", accepted.alias("accepted"),
        F.when(accepted, post_id).alias("id"),
        F.when(accepted & is_label, F.struct("sentiment", "message")).alias("label"),
    ).groupBy("archive", "kind", "readable", "accepted", "id", "label").agg(F.count("*").alias("n"))
    count = lambda kind, ok: F.coalesce(F.sum(F.when((F.col("kind") == kind) & (F.col("accepted") == ok), F.col("n"))), F.lit(0))
    has = lambda kind: F.bool_or((F.col("kind") == kind) & F.col("accepted"))
    by_id = distinct.groupBy("archive", "id").agg(
        F.bool_or("readable").alias("readable"),
        count("label", True).alias("label_rows"),
        count("label", False).alias("label_rejects"),
        F.count_if((F.col("kind") == "label") & F.col("accepted")).alias("distinct_labels"),
        count("tweet", True).alias("tweet_rows"),
        count("tweet", False).alias("tweet_rejects"),
        (F.col("id").isNotNull() & has("label") & has("tweet")).cast("int").alias("matched"),
    )
    totals = by_id.groupBy("archive").agg(F.bool_or("readable").alias("readable"), *[
        F.sum(c).alias(c) for c in ("label_rows", "label_rejects", "distinct_labels", "tweet_rows", "tweet_rejects", "matched")
    ])
    figures = {
        "label_rows": F.col("label_rows"),
        "label_rejects": F.col("label_rejects"),
        "label_repeats": F.col("label_rows") - F.col("distinct_labels"),
        "tweet_rows": F.col("tweet_rows"),
        "tweet_rejects": F.col("tweet_rejects"),
        "matched_ids": F.col("matched"),
    }
    return totals.select("archive", "readable", *[F.when(F.col("readable"), v).cast("long").alias(k) for k, v in figures.items()])


# --- jobs over a folder of tables -------------------------------------------------


def delivery_analysis_run_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run (or resume, when ``out`` is given again) the study over all archives."""
    out = out or fresh_dir(spark, "delivery-analysis")
    return run_delivery_analysis(read_archives(spark, data_dir), stop_words_from_tables(spark, data_dir), out)


def delivery_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_quality_report(read_archives(spark, data_dir))
