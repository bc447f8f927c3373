"""Reports on raw deliveries, and a collection that grows by them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stancelens.plans import collection, deliveries, hashtags, tweets, words
from stancelens.plans.cleaning import stop_words_from_tables
from stancelens.plans.enrich import enrich_tweets
from tests.test_ingest import archives_df


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_analysis_without_a_readable_archive(spark, sf001, scratch):
    archives = archives_df(spark).where("path LIKE '%bad.zip'")
    assert deliveries.run_delivery_analysis(archives, stop_words_from_tables(spark, sf001), scratch + "/none").count() == 0


class Stopped(Exception):
    pass


def test_merge_prefers_the_stored_row_and_counts_new_labels(spark):
    # Made-up posts: ids 1 to 3 are stored, id 2 and 3 are delivered again, id 1 gets another label.
    kind = "id_str string, created_at string, lang string, full_text string, user struct<id_str: string, screen_name: string>, entities struct<hashtags: array<struct<text: string>>>, fetched_at timestamp"
    post = lambda i, text, hour: (str(i), "Mon Oct 31 23:30:00 +0000 2016", "en", text, None, None, f"2020-01-01 0{hour}:00:00")
    frame = lambda rows, more="": spark.createDataFrame(rows, (kind + more).replace("timestamp", "string")).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    labels = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "sentiment int, message string, tweetid long")
    stored = enrich_tweets(frame([post(1, "one", 1), post(2, "two", 1), post(3, "three", 1)]), labels)
    delivered = frame(
        [(*post(2, "tie", 1), "b.zip", 9), (*post(3, "old", 0), "b.zip", 1), (*post(4, "x", 2), "a.zip", 8), (*post(4, "y", 2), "b.zip", 1), (*post(4, "z", 2), "b.zip", 2)],
        ", archive string, line_no long",
    )
    new = spark.createDataFrame([(-1, "c", 1), (0, "d", 3)], labels.schema)
    merged = collection.merge_deliveries(stored, delivered, new, labels.unionByName(new)).collect()
    assert sorted((r.id_str, r.full_text, r.sentiment) for r in merged) == [("1", "one", None), ("2", "two", 2), ("3", "three", 0), ("4", "z", None)]
