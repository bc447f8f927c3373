"""Streaming jobs stopped half-way and restarted give the batch answer.

The tweets of one scale folder are landed in two steps (older fetch months
first); each job runs to the end of what has landed, stops, and runs again
with the same checkpoint after the rest lands.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from stancelens.plans.hashtags import top_hashtags_by_class
from stancelens.plans.enrich import enrich_tweets
from stancelens.sources.schemas import TWEET_COLUMNS, TWEETS
from stancelens.sources.tables import read_labels, read_tweets
from stancelens.streaming import archives as SA
from stancelens.streaming import tweets as ST
from tests.test_ingest import archives_df


def land(df, folder):
    df.write.parquet(folder)


def two_step_landing(spark, data_dir, root):
    tweets = read_tweets(spark, data_dir)
    cut = tweets.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    landing = os.path.join(root, "landed posts, 100%")
    early = tweets.where(F.col("fetched_at") <= F.lit(cut))
    late = tweets.where(F.col("fetched_at") > F.lit(cut))
    return landing, (lambda: land(early, os.path.join(landing, "step=1"))), (lambda: land(late, os.path.join(landing, "step=2")))


def first_arrival_rows(tweets_pdf):
    ordered = tweets_pdf.sort_values(["fetched_at"], kind="stable")
    return ordered.drop_duplicates("id_str", keep="first")


def test_dedup_stream_restart(spark, sf001, scratch):
    landing, first, second = two_step_landing(spark, sf001, scratch)
    out = os.path.join(scratch, "dedup")
    first()
    ST.dedup_tweets_stream(spark, landing, out)
    second()
    got = ST.dedup_tweets_stream(spark, landing, out).select(*TWEET_COLUMNS)
    rows = got.collect()
    ids = [r.id_str for r in rows]
    assert len(ids) == len(set(ids))
    want = first_arrival_rows(read_tweets(spark, sf001).select("id_str", "fetched_at").toPandas())
    assert {(r.id_str, r.fetched_at) for r in rows} == {
        (i, t.to_pydatetime()) for i, t in zip(want["id_str"], want["fetched_at"])
    }


def test_count_streams_restart(spark, sf001, scratch):
    landing, first, second = two_step_landing(spark, sf001, scratch)
    labels = read_labels(spark, sf001)
    outs = {k: os.path.join(scratch, k) for k in ("class", "daily", "tags")}
    first()
    ST.class_counts_stream(spark, landing, labels, outs["class"])
    ST.daily_class_counts_stream(spark, landing, labels, outs["daily"])
    ST.top_hashtags_stream(spark, landing, labels, outs["tags"])
    second()
    classes = ST.class_counts_stream(spark, landing, labels, outs["class"])
    daily = ST.daily_class_counts_stream(spark, landing, labels, outs["daily"])
    tags = ST.top_hashtags_stream(spark, landing, labels, outs["tags"])

    enriched = enrich_tweets(read_tweets(spark, sf001), labels)
    want_classes = Counter(r.sentiment for r in enriched.select("sentiment").collect())
    assert {r.sentiment: r.n for r in classes.collect()} == dict(want_classes)
    want_daily = Counter((r.date, r.sentiment) for r in enriched.where("date IS NOT NULL").select("date", "sentiment").collect())
    assert {(r.day, r.sentiment): r.n for r in daily.collect()} == dict(want_daily)
    want_tags = {(r.sentiment, r.rank): (r.hashtag, r.n) for r in top_hashtags_by_class(enriched).collect()}
    assert {(r.sentiment, r.rank): (r.hashtag, r.n) for r in tags.collect()} == want_tags


def test_later_copy_moves_a_post_to_its_day_and_first_copy_gives_its_hashtags(spark, scratch):
    # Made-up posts: the second fetch fills in a day for "1" and moves "2" to another day.
    day = "Sat Mar {} 10:00:00 +0000 2016"

    def posts(*rows):
        made = [(i, d and day.format(d), None, None, None, ([(tag,)],), dt.datetime(2020, 1, t)) for i, d, tag, t in rows]
        return spark.createDataFrame(made, TWEETS)

    landing = os.path.join(scratch, "landing")
    labels = spark.createDataFrame([(1, "a", 1), (1, "b", 2)], "sentiment int, message string, tweetid long")

    def run():
        days = ST.daily_class_counts_stream(spark, landing, labels, os.path.join(scratch, "days"))
        tags = ST.top_hashtags_stream(spark, landing, labels, os.path.join(scratch, "tags"))
        return {(str(r.day), r.sentiment, r.n) for r in days.collect()}, {(r.hashtag, r.n) for r in tags.collect()}

    land(posts(("1", None, "ice", 1), ("2", 26, "sea", 1)), os.path.join(landing, "step=1"))
    assert run() == ({("2016-03-26", 1, 1)}, {("ice", 1), ("sea", 1)})
    land(posts(("1", 26, "new", 2), ("2", 27, "sea", 2)), os.path.join(landing, "step=2"))
    assert run() == ({("2016-03-26", 1, 1), ("2016-03-27", 1, 1)}, {("ice", 1), ("sea", 1)})


def test_enrich_stream_keeps_first_arrival_with_label(spark, sf001, scratch):
    landing, first, second = two_step_landing(spark, sf001, scratch)
    labels = read_labels(spark, sf001)
    out = os.path.join(scratch, "enrich")
    first()
    ST.enrich_tweets_stream(spark, landing, labels, out)
    second()
    got = ST.enrich_tweets_stream(spark, landing, labels, out)
    batch = enrich_tweets(read_tweets(spark, sf001), labels)
    assert got.count() == batch.count() == got.select("id_str").distinct().count()
    a = {(r.id_str, r.sentiment, r.date) for r in got.select("id_str", "sentiment", "date").collect()}
    b = {(r.id_str, r.sentiment, r.date) for r in batch.select("id_str", "sentiment", "date").collect()}
    assert a == b


def test_archive_stream_restart(spark, scratch):
    landing = os.path.join(scratch, "zips", "landing")
    rows = archives_df(spark).collect()
    out = os.path.join(scratch, "ingested")
    for i, r in enumerate(rows):
        path = os.path.join(landing, f"dt=2020-01-0{i + 1}", f"a{i}.zip")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(bytes(r.content))
        ts = dt.datetime(2020, 1, i + 1).timestamp()
        os.utime(path, (ts, ts))
        SA.ingest_archive_stream(spark, landing, out)
        SA.ingest_archive_stream(spark, landing, out)  # a rerun with nothing new adds nothing
    labels = SA.ingested_labels(spark, out)
    got = Counter((r.sentiment, r.message, r.tweetid) for r in labels.collect())
    assert sum(got.values()) == 4 and got[(1, "plain, with comma", 101)] == 2
    tweets = SA.ingested_tweets(spark, out)
    assert sorted(r.id_str for r in tweets.collect()) == ["201", "202", "205"]
    assert all(r.archive.endswith("dt=2020-01-01/a0.zip") for r in labels.collect())
