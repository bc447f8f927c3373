"""Reports on hydrated posts: languages, classes, authors, retweets, rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.functions.dates import month_start, tweet_hour
from stancelens.functions.ids import tweet_id
from stancelens.functions.labels import CLASS_SUFFIX, CLASSES, opinion_label
from stancelens.functions.text import retweet_source
from stancelens.operators.topk import top_k_per_group
from stancelens.plans.enrich import ENRICHED_TWEETS_SQL, LATEST_POSTS_SQL, enriched_from_tables
from stancelens.plans.hashtags import OPINION_SQL_EXPR, latest_posts
from stancelens.sources.tables import read_tweets


def language_counts(posts: DataFrame) -> DataFrame:
    """Posts per language code (NULL a group of its own)."""
    return posts.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))


def english_tweet_texts(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Text and author of every post whose language is exactly ``lang``."""
    return posts.where(F.col("lang") == F.lit(lang)).select(
        "id_str", "full_text", F.col("user.id_str").alias("author_id")
    )


def first_english_tweets(posts: DataFrame, n: int = 3, lang: str = "en") -> DataFrame:
    """The first ``n`` posts in ``lang`` by exact integer id (a per-partition top-n)."""
    rows = english_tweet_texts(posts, lang).withColumn("_tid", tweet_id(F.col("id_str")))
    order = [F.asc_nulls_last("_tid"), F.asc("id_str")]
    first = rows.orderBy(*order).limit(int(n))
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id_str", "full_text", "author_id"
    )


def sentiment_class_report(enriched: DataFrame) -> DataFrame:
    """Posts per class with the class label, ranked by count (ties by code, NULL last)."""
    counts = enriched.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    # One row per class code: ranking them in a single partition is bounded.
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last("sentiment"))
    return counts.select(
        "sentiment", opinion_label(F.col("sentiment")).alias("opinion"), "n",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def language_by_class(enriched: DataFrame) -> DataFrame:
    """Posts per (language, class)."""
    return enriched.groupBy("lang", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def top_authors_by_class(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active authors per class, with their latest screen name.

    Counting per (class, author) combines partially, so an author holding a
    large share of all posts costs one row per map task; the latest screen
    name is carried by ``max_by`` in the same aggregation.
    """
    counts = enriched.groupBy("sentiment", F.col("user.id_str").alias("author_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.col("user.screen_name"), F.col("fetched_at")).alias("screen_name"),
    )
    top = top_k_per_group(counts, ["sentiment"], [F.desc("n"), F.asc("author_id")], k)
    return top.select("sentiment", "author_id", "screen_name", "n", F.col("rank").cast("int"))


def author_class_profile(enriched: DataFrame) -> DataFrame:
    """Per author: posts in total and per class, and the dominant class."""
    s = F.col("sentiment")
    counts = enriched.groupBy(F.col("user.id_str").alias("author_id")).agg(
        F.count(F.lit(1)).alias("tweets"),
        *[F.count_if(s == F.lit(c)).alias(f"n_{CLASS_SUFFIX[c]}") for c in CLASSES],
        F.count_if(s.isNull()).alias("n_null"),
    )
    # Dominant class: largest count, ties to the smaller code, NULL when all are 0.
    best = F.greatest(*[F.col(f"n_{CLASS_SUFFIX[c]}") for c in CLASSES])
    dominant = F.lit(None).cast("int")
    for c in reversed(CLASSES):
        dominant = F.when(F.col(f"n_{CLASS_SUFFIX[c]}") == best, F.lit(c)).otherwise(dominant)
    return counts.withColumn("dominant", F.when(best > 0, dominant).cast("int"))


def approx_distinct_authors_by_class(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per class (HyperLogLog++, relative error ``rsd``)."""
    return enriched.groupBy("sentiment").agg(
        F.approx_count_distinct(F.col("user.id_str"), rsd).alias("authors")
    )


def retweet_source_accounts(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Per class, the ``k`` accounts most retweeted ('RT @handle:' prefix)."""
    src = enriched.select("sentiment", retweet_source(F.col("full_text")).alias("source")).where(
        F.col("source").isNotNull()
    )
    counts = src.groupBy("sentiment", "source").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["sentiment"], [F.desc("n"), F.asc("source")], k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def weekday_hour_profile(enriched: DataFrame) -> DataFrame:
    """Posts per (class, ISO weekday, hour written in the creation time)."""
    dated = enriched.where(F.col("date").isNotNull())
    return dated.groupBy(
        "sentiment",
        ((F.dayofweek(F.col("date")) + 5) % 7 + 1).cast("int").alias("weekday"),
        tweet_hour(F.col("created_at")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n"))


# --- jobs over a folder of tables -------------------------------------------------


def language_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_counts(latest_posts(read_tweets(spark, data_dir)))


def english_tweet_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return english_tweet_texts(latest_posts(read_tweets(spark, data_dir)))


def first_english_tweets_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return first_english_tweets(latest_posts(read_tweets(spark, data_dir)), n)


def sentiment_class_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_class_report(enriched_from_tables(spark, data_dir))


def language_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_by_class(enriched_from_tables(spark, data_dir))


def top_authors_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_authors_by_class(enriched_from_tables(spark, data_dir))


def author_class_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_class_profile(enriched_from_tables(spark, data_dir))


def approx_distinct_authors_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_authors_by_class(enriched_from_tables(spark, data_dir))


def retweet_source_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweet_source_accounts(enriched_from_tables(spark, data_dir))


def weekday_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_profile(enriched_from_tables(spark, data_dir))


# --- reference SQL (DuckDB) for tests ---------------------------------------------


LANGUAGE_COUNTS_SQL = f"SELECT lang, count(*) AS n FROM ({LATEST_POSTS_SQL}) GROUP BY lang"

ENGLISH_TWEET_TEXTS_SQL = f"""
SELECT id_str, full_text, "user".id_str AS author_id FROM ({LATEST_POSTS_SQL}) WHERE lang = 'en'
"""

FIRST_ENGLISH_TWEETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(id_str AS BIGINT), id_str) AS INTEGER) AS rank,
  id_str, full_text, author_id
FROM ({ENGLISH_TWEET_TEXTS_SQL}) ORDER BY rank LIMIT 3
"""

SENTIMENT_CLASS_REPORT_SQL = f"""
SELECT sentiment, {OPINION_SQL_EXPR} AS opinion, n,
  CAST(row_number() OVER (ORDER BY n DESC, sentiment NULLS LAST) AS INTEGER) AS rank
FROM (SELECT sentiment, count(*) AS n FROM ({ENRICHED_TWEETS_SQL}) GROUP BY sentiment)
"""

LANGUAGE_BY_CLASS_SQL = f"SELECT lang, sentiment, count(*) AS n FROM ({ENRICHED_TWEETS_SQL}) GROUP BY ALL"

TOP_AUTHORS_BY_CLASS_SQL = f"""
SELECT sentiment, author_id, screen_name, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, author_id) AS rank FROM (
    SELECT sentiment, "user".id_str AS author_id, arg_max("user".screen_name, fetched_at) AS screen_name,
      count(*) AS n
    FROM ({ENRICHED_TWEETS_SQL}) GROUP BY ALL))
WHERE rank <= 10
"""

AUTHOR_CLASS_PROFILE_SQL = f"""
SELECT *, CASE WHEN greatest(n_m1, n_0, n_1, n_2) = 0 THEN NULL
  WHEN n_m1 = greatest(n_m1, n_0, n_1, n_2) THEN -1
  WHEN n_0 = greatest(n_m1, n_0, n_1, n_2) THEN 0
  WHEN n_1 = greatest(n_m1, n_0, n_1, n_2) THEN 1 ELSE 2 END AS dominant
FROM (
  SELECT "user".id_str AS author_id, count(*) AS tweets,
    count(*) FILTER (WHERE sentiment = -1) AS n_m1, count(*) FILTER (WHERE sentiment = 0) AS n_0,
    count(*) FILTER (WHERE sentiment = 1) AS n_1, count(*) FILTER (WHERE sentiment = 2) AS n_2,
    count(*) FILTER (WHERE sentiment IS NULL) AS n_null
  FROM ({ENRICHED_TWEETS_SQL}) GROUP BY 1)
"""

RETWEET_SOURCE_ACCOUNTS_SQL = f"""
SELECT sentiment, source, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, source) AS rank FROM (
    SELECT sentiment, lower(regexp_extract(full_text, '^RT @([A-Za-z0-9_]+):', 1)) AS source, count(*) AS n
    FROM ({ENRICHED_TWEETS_SQL}) WHERE regexp_matches(full_text, '^RT @[A-Za-z0-9_]+:') GROUP BY ALL))
WHERE rank <= 10
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT sentiment, CAST(isodow(date) AS INTEGER) AS weekday,
  CAST(substr(created_at, 12, 2) AS INTEGER) AS hour, count(*) AS n
FROM ({ENRICHED_TWEETS_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""


def author_stance_drift(enriched: DataFrame, min_posts: int = 10) -> DataFrame:
    """Per author and month: the class shares of their posts and the change since their previous month.

    Over labelled posts (classes -1, 0, 1, 2) with a calendar day, for authors
    with at least ``min_posts`` such posts. ``prev_month`` is the author's
    previous month with posts; ``delta_1`` and ``delta_m1`` are the changes of
    the believer and denier shares since then (NULL in an author's first
    month). The per-author window covers one row per month, so even an
    author with a tenth of all posts is a few dozen rows there.
    """
    s = F.col("sentiment")
    posts = enriched.where(s.isin(*CLASSES) & F.col("date").isNotNull()).select(
        F.col("user.id_str").alias("author_id"), month_start(F.col("date")).alias("month"), "sentiment"
    )
    monthly = posts.groupBy("author_id", "month").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(s == F.lit(c)).alias(f"_n{CLASS_SUFFIX[c]}") for c in CLASSES],
    )
    monthly = monthly.withColumn("_total", F.sum("posts").over(Window.partitionBy("author_id")))
    monthly = monthly.where(F.col("_total") >= F.lit(min_posts))
    shares = [(F.col(f"_n{CLASS_SUFFIX[c]}") / F.col("posts")).cast("double").alias(f"share_{CLASS_SUFFIX[c]}") for c in CLASSES]
    w = Window.partitionBy("author_id").orderBy("month")
    out = monthly.select("author_id", "month", "posts", *shares)
    return out.select(
        "*",
        F.lag("month").over(w).alias("prev_month"),
        (F.col("share_1") - F.lag("share_1").over(w)).alias("delta_1"),
        (F.col("share_m1") - F.lag("share_m1").over(w)).alias("delta_m1"),
    )


def author_stance_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_stance_drift(enriched_from_tables(spark, data_dir))


AUTHOR_STANCE_DRIFT_SQL = f"""
WITH p AS (
  SELECT "user".id_str AS author_id, CAST(date_trunc('month', date) AS DATE) AS month, sentiment
  FROM ({ENRICHED_TWEETS_SQL}) WHERE sentiment IN (-1, 0, 1, 2) AND date IS NOT NULL),
m AS (
  SELECT author_id, month, count(*) AS posts,
    count(*) FILTER (WHERE sentiment = -1) AS a, count(*) FILTER (WHERE sentiment = 0) AS b,
    count(*) FILTER (WHERE sentiment = 1) AS c, count(*) FILTER (WHERE sentiment = 2) AS d
  FROM p GROUP BY ALL),
k AS (SELECT author_id FROM p GROUP BY author_id HAVING count(*) >= 10),
s AS (
  SELECT author_id, month, posts, CAST(a AS DOUBLE) / posts AS share_m1, CAST(b AS DOUBLE) / posts AS share_0,
    CAST(c AS DOUBLE) / posts AS share_1, CAST(d AS DOUBLE) / posts AS share_2
  FROM m WHERE author_id IN (SELECT author_id FROM k))
SELECT *, lag(month) OVER w AS prev_month, share_1 - lag(share_1) OVER w AS delta_1,
  share_m1 - lag(share_m1) OVER w AS delta_m1
FROM s WINDOW w AS (PARTITION BY author_id ORDER BY month)
"""
