"""Profiles of accounts by how they post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.functions.dates import ID_EPOCH_MS
from stancelens.functions.ids import tweet_id
from stancelens.operators.dedup import one_version_per_key
from stancelens.operators.medians import exact_medians
from stancelens.plans.enrich import LATEST_POSTS_SQL, TWEET_ID_SQL_EXPR
from stancelens.session import checkpoint_root
from stancelens.sources.tables import read_tweets

HOUR_MS = 3_600_000


def posting_gaps(posts: DataFrame) -> DataFrame:
    """``author_id, gap``: milliseconds between successive posts of each author (``author_id, ms, hour``).

    Posts are put in order within each clock hour; the first post of an hour
    follows the last one of the author's hour before. So even an author with a
    large part of all posts is spread over many tasks.
    """
    in_hour = Window.partitionBy("author_id", "hour").orderBy("ms")
    within = posts.select("author_id", (F.col("ms") - F.lag("ms").over(in_hour)).alias("gap")).where("gap IS NOT NULL")
    hours = posts.groupBy("author_id", "hour").agg(F.min("ms").alias("first"), F.max("ms").alias("last"))
    by_hour = Window.partitionBy("author_id").orderBy("hour")
    between = hours.select("author_id", (F.col("first") - F.lag("last").over(by_hour)).alias("gap")).where("gap IS NOT NULL")
    return within.unionByName(between)


def account_automation_signals(tweets: DataFrame) -> DataFrame:
    """Per author of two or more posts: active days, busiest hour, median gap, and shares of retweets and repeated texts.

    Short regular gaps, many posts in one hour and repeated texts are signs of
    an automated account. Each post counts once, with its latest fetch.
    """
    checkpoint_root(tweets.sparkSession)
    latest = one_version_per_key(tweets.select("id_str", "fetched_at", "user", "full_text"))
    posts = (
        latest.select(F.col("user.id_str").alias("author_id"), (F.shiftright(tweet_id("id_str"), 22) + ID_EPOCH_MS).alias("ms"), "full_text")
        .where("author_id IS NOT NULL AND ms IS NOT NULL")
        .withColumn("hour", F.floor(F.col("ms") / HOUR_MS))
        .checkpoint()
    )
    texts = posts.groupBy("author_id", "full_text").agg(F.count("*").alias("n"))
    share = lambda of: (F.sum(F.when(of, F.col("n")).otherwise(0)) / F.sum("n")).cast("double")
    by_text = texts.groupBy("author_id").agg(
        F.sum("n").alias("tweets"),
        share(F.startswith("full_text", F.lit("RT @"))).alias("retweet_share"),
        share(F.col("n") > 1).alias("repeat_share"),
    )
    by_hour = posts.groupBy("author_id", "hour").agg(F.count("*").alias("n")).groupBy("author_id").agg(
        F.count_distinct(F.floor(F.col("hour") / 24)).alias("active_days"), F.max("n").alias("peak_hour")
    )
    gaps = exact_medians(posting_gaps(posts.select("author_id", "ms", "hour")), ["author_id"], "gap")
    return by_text.where("tweets >= 2").join(by_hour, "author_id").join(gaps, "author_id").select(
        "author_id", "tweets", "active_days", "peak_hour", (F.col("median") / 1000).alias("median_gap_s"), "retweet_share", "repeat_share"
    )


def account_automation_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_automation_signals(read_tweets(spark, data_dir))


# --- reference SQL (DuckDB) for tests ---------------------------------------------

ACCOUNT_AUTOMATION_SIGNALS_SQL = f"""
WITH p AS (
  SELECT "user".id_str AS author_id, (({TWEET_ID_SQL_EXPR}) >> 22) + {ID_EPOCH_MS} AS ms, full_text FROM ({LATEST_POSTS_SQL})
  WHERE "user".id_str IS NOT NULL AND ({TWEET_ID_SQL_EXPR}) IS NOT NULL),
g AS (SELECT *, ms - lag(ms) OVER (PARTITION BY author_id ORDER BY ms) AS gap,
  count(*) OVER (PARTITION BY author_id, full_text) AS same, count(*) OVER (PARTITION BY author_id, ms // {HOUR_MS}) AS in_hour FROM p)
SELECT author_id, count(*) AS tweets, count(DISTINCT ms // {24 * HOUR_MS}) AS active_days, max(in_hour) AS peak_hour,
  CAST(median(gap) AS DOUBLE) / 1000 AS median_gap_s,
  CAST(count(*) FILTER (WHERE starts_with(full_text, 'RT @')) AS DOUBLE) / count(*) AS retweet_share,
  CAST(count(*) FILTER (WHERE same > 1) AS DOUBLE) / count(*) AS repeat_share
FROM g GROUP BY author_id HAVING count(*) >= 2
"""
