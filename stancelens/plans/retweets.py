"""How posts are passed on: how fast, how far, and between which stance classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.functions.dates import parse_tweet_date
from stancelens.functions.labels import CLASSES
from stancelens.operators.labels import label_per_id
from stancelens.operators.medians import exact_medians
from stancelens.operators.skew import attach_by_key
from stancelens.plans.enrich import LABEL_PER_ID_SQL, TWEET_DATE_SQL_EXPR, enriched_from_tables
from stancelens.plans.tweets import AUTHOR_CLASS_PROFILE_SQL, author_class_profile
from stancelens.session import checkpoint_root
from stancelens.sources.tables import read_labels, read_retweets

HOUR_MS, DAY_MS = 3_600_000, 86_400_000


def distinct_retweets(retweets: DataFrame) -> DataFrame:
    """One row per retweet; rows with the same ``retweetid`` are copies."""
    return retweets.dropDuplicates(["retweetid"])


def source_classes(labels: DataFrame) -> DataFrame:
    """``sourceid, sentiment`` of every labelled post."""
    return label_per_id(labels).select(F.col("tweetid").alias("sourceid"), F.col("sentiment").cast("int"))


def spread_speed_by_class(retweets: DataFrame, labels: DataFrame) -> DataFrame:
    """Per class of the source post: its sources and retweets, and how soon these followed.

    Ids hold their creation time, so a retweet's delay is the difference of two
    shifted ids. Retweets that seem older than their source are left out.
    """
    checkpoint_root(retweets.sparkSession)
    delay = F.shiftright("retweetid", 22) - F.shiftright("sourceid", 22)
    rows = distinct_retweets(retweets.select("retweetid", "sourceid")).withColumn("delay", delay).where("delay >= 0").checkpoint()
    rows = attach_by_key(rows, source_classes(labels), "sourceid", spread_by="retweetid").checkpoint()
    share = lambda limit: (F.count_if(F.col("delay") <= limit) / F.count("*")).cast("double")
    counts = rows.groupBy("sentiment").agg(
        F.count_distinct("sourceid").alias("sources"),
        F.count("*").alias("retweets"),
        share(HOUR_MS).alias("first_hour_share"),
        share(DAY_MS).alias("first_day_share"),
    )
    medians = exact_medians(rows, ["sentiment"], "delay").select(F.col("sentiment").alias("_of"), "median")
    return counts.join(medians, F.col("sentiment").eqNullSafe(F.col("_of"))).select(
        "sentiment", "sources", "retweets", (F.col("median") / 1000).alias("median_delay_s"), "first_hour_share", "first_day_share"
    )


def cross_stance_retweets(retweets: DataFrame, labels: DataFrame, enriched: DataFrame) -> DataFrame:
    """How often each class is retweeted by accounts that mostly post in each class.

    ``lift`` above 1 means that this side shares the class more than its part of
    all retweets explains. Retweets are summed up per source and account first;
    popular sources and busy accounts are joined apart from the others.
    """
    checkpoint_root(retweets.sparkSession)
    rows = distinct_retweets(retweets.select("retweetid", "sourceid", "user"))
    pairs = rows.groupBy("sourceid", F.col("user.id_str").alias("account")).agg(F.count("*").alias("n")).checkpoint()
    sources = source_classes(labels).withColumnRenamed("sentiment", "source_sentiment")
    sharers = author_class_profile(enriched).where("author_id IS NOT NULL").selectExpr("author_id AS account", "dominant AS sharer_sentiment")
    known = attach_by_key(pairs, sources, "sourceid", spread_by="account").where(F.col("source_sentiment").isin(*CLASSES)).checkpoint()
    both = attach_by_key(known, sharers, "account", spread_by="sourceid").where(F.col("sharer_sentiment").isin(*CLASSES))
    cells = both.groupBy("source_sentiment", "sharer_sentiment").agg(F.sum("n").alias("retweets"), F.count_distinct("account").alias("accounts"))
    # At most one row per pair of classes from here on.
    total = lambda *of: F.sum("retweets").over(Window.partitionBy(*of))
    share = F.col("retweets") / total("source_sentiment")
    return cells.select(
        "source_sentiment", "sharer_sentiment", "retweets", "accounts",
        share.cast("double").alias("share"), (share / (total("sharer_sentiment") / total())).cast("double").alias("lift"),
    )


def retweet_cascade_sizes(retweets: DataFrame, labels: DataFrame) -> DataFrame:
    """Per retweeted text: its class, retweets and accounts, and from when to when it was passed on.

    A text can have several source posts; it has a class if all their labels agree.
    """
    rows = distinct_retweets(retweets).withColumn("date", parse_tweet_date("created_at"))
    sizes = rows.groupBy("source_text").agg(
        F.count("*").alias("retweets"),
        F.count_distinct("user.id_str").alias("accounts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    ranges = labels.groupBy(F.col("tweetid").alias("sourceid")).agg(F.min("sentiment").alias("low"), F.max("sentiment").alias("high"))
    sources = rows.select("source_text", "sourceid").distinct().join(ranges, "sourceid")
    classes = sources.groupBy("source_text").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return sizes.join(classes, "source_text", "left").select(
        "source_text",
        F.when(F.col("low") == F.col("high"), F.col("low")).cast("int").alias("sentiment"),
        "retweets", "accounts", "first_date", "last_date",
        (F.date_diff("last_date", "first_date") + 1).alias("days"),
    )


# --- jobs over a folder of tables -------------------------------------------------


def spread_speed_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_speed_by_class(read_retweets(spark, data_dir), read_labels(spark, data_dir))


def cross_stance_retweets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_stance_retweets(read_retweets(spark, data_dir), read_labels(spark, data_dir), enriched_from_tables(spark, data_dir))


def retweet_cascade_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweet_cascade_sizes(read_retweets(spark, data_dir), read_labels(spark, data_dir))


# --- reference SQL (DuckDB) for tests ---------------------------------------------

DISTINCT_RETWEETS_SQL = "SELECT DISTINCT ON (retweetid) * FROM retweets"

SPREAD_SPEED_BY_CLASS_SQL = f"""
SELECT CAST(l.sentiment AS INTEGER) AS sentiment, count(DISTINCT sourceid) AS sources, count(*) AS retweets,
  CAST(median(delay) AS DOUBLE) / 1000 AS median_delay_s,
  CAST(count(*) FILTER (WHERE delay <= 3600000) AS DOUBLE) / count(*) AS first_hour_share,
  CAST(count(*) FILTER (WHERE delay <= 86400000) AS DOUBLE) / count(*) AS first_day_share
FROM (SELECT *, (retweetid >> 22) - (sourceid >> 22) AS delay FROM ({DISTINCT_RETWEETS_SQL})) r
LEFT JOIN ({LABEL_PER_ID_SQL}) l ON l.tweetid = r.sourceid
WHERE delay >= 0 GROUP BY l.sentiment
"""

CROSS_STANCE_RETWEETS_SQL = f"""
WITH k AS (
  SELECT CAST(l.sentiment AS INTEGER) AS source_sentiment, a.dominant AS sharer_sentiment, r."user".id_str AS account
  FROM ({DISTINCT_RETWEETS_SQL}) r JOIN ({LABEL_PER_ID_SQL}) l ON l.tweetid = r.sourceid
  JOIN ({AUTHOR_CLASS_PROFILE_SQL}) a ON a.author_id = r."user".id_str
  WHERE l.sentiment IN (-1, 0, 1, 2) AND a.dominant IN (-1, 0, 1, 2)),
c AS (SELECT source_sentiment, sharer_sentiment, count(*) AS retweets, count(DISTINCT account) AS accounts FROM k GROUP BY ALL)
SELECT *, CAST(retweets AS DOUBLE) / sum(retweets) OVER (PARTITION BY source_sentiment) AS share,
  (CAST(retweets AS DOUBLE) / sum(retweets) OVER (PARTITION BY source_sentiment))
    / (CAST(sum(retweets) OVER (PARTITION BY sharer_sentiment) AS DOUBLE) / sum(retweets) OVER ()) AS lift
FROM c
"""

RETWEET_CASCADE_SIZES_SQL = f"""
WITH r AS (SELECT *, {TWEET_DATE_SQL_EXPR} AS date FROM ({DISTINCT_RETWEETS_SQL})),
c AS (SELECT source_text, min(sentiment) AS low, max(sentiment) AS high
  FROM r JOIN stance_labels l ON l.tweetid = r.sourceid GROUP BY source_text)
SELECT source_text, CAST(any_value(CASE WHEN low = high THEN low END) AS INTEGER) AS sentiment, count(*) AS retweets,
  count(DISTINCT "user".id_str) AS accounts, min(date) AS first_date, max(date) AS last_date,
  CAST(date_diff('day', min(date), max(date)) + 1 AS INTEGER) AS days
FROM r LEFT JOIN c USING (source_text) GROUP BY source_text
"""
