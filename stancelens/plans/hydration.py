"""Which posts to fetch next: those that labels or retweets name and the collection lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.ids import tweet_id
from stancelens.operators.topk import global_row_number
from stancelens.plans.enrich import TWEET_ID_SQL_EXPR
from stancelens.session import fresh_dir
from stancelens.sources.tables import read_labels, read_retweets, read_tweets


def plan_next_hydration(labels: DataFrame, retweets: DataFrame, tweets: DataFrame) -> DataFrame:
    """``position, tweetid, labelled, retweets`` of every missing post, the most retweeted first.

    Both tables are reduced to one row per id before they meet. Repeated rows
    change nothing, and ids of 0 or less are no posts.
    """
    labelled = labels.select("tweetid", F.lit(True).alias("labelled")).distinct()
    shared = retweets.select("retweetid", F.col("sourceid").alias("tweetid")).distinct().groupBy("tweetid").agg(F.count("*").alias("retweets"))
    present = tweets.select(tweet_id("id_str").alias("tweetid")).where("tweetid IS NOT NULL").distinct()
    missing = labelled.join(shared, "tweetid", "full").where("tweetid > 0").join(present, "tweetid", "left_anti")
    missing = missing.na.fill(False, ["labelled"]).na.fill(0, ["retweets"])
    return global_row_number(missing, [F.desc("retweets"), F.asc("tweetid")], "position").select("position", "tweetid", "labelled", "retweets")


def write_fetch_list(plan: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ids as text, one per line; the files in name order hold them in order of position."""
    ordered = plan.repartitionByRange("position").sortWithinPartitions("position")
    ordered.select(F.col("tweetid").cast("string")).write.mode(mode).text(path)


def plan_next_hydration_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """List the missing posts, and write their ids for the tool that fetches posts."""
    plan = plan_next_hydration(read_labels(spark, data_dir), read_retweets(spark, data_dir), read_tweets(spark, data_dir))
    write_fetch_list(plan, path or fresh_dir(spark, "fetch-list"))
    return plan


# --- reference SQL (DuckDB) for tests ---------------------------------------------

PLAN_NEXT_HYDRATION_SQL = f"""
WITH r AS (SELECT sourceid AS tweetid, count(DISTINCT retweetid) AS retweets FROM retweets GROUP BY sourceid),
i AS (SELECT tweetid FROM stance_labels UNION SELECT tweetid FROM r),
m AS (SELECT i.tweetid, i.tweetid IN (SELECT tweetid FROM stance_labels) AS labelled, coalesce(r.retweets, 0) AS retweets
  FROM i LEFT JOIN r USING (tweetid)
  WHERE i.tweetid > 0 AND i.tweetid NOT IN (SELECT {TWEET_ID_SQL_EXPR} FROM tweets WHERE ({TWEET_ID_SQL_EXPR}) IS NOT NULL))
SELECT row_number() OVER (ORDER BY retweets DESC, tweetid) AS position, tweetid, labelled, retweets FROM m
"""
