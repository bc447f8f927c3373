"""Remove the posts and retweets of given accounts from the stored collection."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.ids import tweet_id
from stancelens.session import join_path
from stancelens.sources.writers import table_exists, write_clean_json

COUNTS = ("tweet_rows", "label_rows", "retweets_of_posts", "retweets_made")


class Collection(NamedTuple):
    """The stored tables that hold posts or what was derived from them."""

    tweets: DataFrame
    labels: DataFrame
    retweets: DataFrame
    enriched: DataFrame
    clean_tokens: DataFrame


def posts_of_accounts(tweets: DataFrame, accounts: DataFrame) -> DataFrame:
    """``account_id, id_str, tweetid`` of each post that has a row by one of the ``accounts``."""
    rows = tweets.select(F.col("user.id_str").alias("account_id"), "id_str").join(accounts, "account_id", "left_semi")
    return rows.distinct().withColumn("tweetid", tweet_id("id_str"))


def removal_receipt(stored: Collection, accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """How many rows of each kind go, per account; 0 where there are none.

    Rows are counted per id before they meet the posts, so a post with very many retweets is one row in the join.
    """
    numbered = posts.where("tweetid IS NOT NULL").select("account_id", "tweetid").distinct()
    per_post = {
        "tweet_rows": posts.join(stored.tweets.groupBy("id_str").agg(F.count("*").alias("n")), "id_str"),
        "label_rows": numbered.join(stored.labels.groupBy("tweetid").agg(F.count("*").alias("n")), "tweetid"),
        "retweets_of_posts": numbered.join(stored.retweets.groupBy(F.col("sourceid").alias("tweetid")).agg(F.count("*").alias("n")), "tweetid"),
        "retweets_made": stored.retweets.groupBy(F.col("user.id_str").alias("account_id")).agg(F.count("*").alias("n")).join(accounts, "account_id"),
    }
    parts = [accounts.select("account_id", F.lit("").alias("kind"), F.lit(0).cast("long").alias("n"))]
    parts += [rows.select("account_id", F.lit(kind).alias("kind"), "n") for kind, rows in per_post.items()]
    totals = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind) for kind in COUNTS]
    return reduce(DataFrame.unionByName, parts).groupBy("account_id").agg(*totals)


def forget_accounts(spark: SparkSession, stored: Collection, accounts: DataFrame, out: str) -> DataFrame:
    """Write the collection without the ``accounts`` below ``out``, and return the receipt.

    ``accounts`` has a column ``account_id``; nulls and repeats in it don't
    count. All rows of a post go if one of them is by a listed account, with
    its labels, its retweets, its enriched row and its cleaned tokens; so do all
    retweets that a listed account made. Other rows stay as they are.

    ``out`` belongs to one list of accounts. Finished tables are not written
    again, so after a stop the same call completes the removal. The given tables
    are only read; replace them by the new ones once the receipt is there.
    """

    def keep(name: str, rows: DataFrame) -> DataFrame:
        path = join_path(out, name)
        if not table_exists(spark, path):
            rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    accounts = keep("accounts", accounts.select(F.col("account_id").cast("string")).where("account_id IS NOT NULL").distinct())
    posts = keep("posts", posts_of_accounts(stored.tweets, accounts))
    texts, ids = posts.select("id_str").distinct(), posts.select("tweetid").where("tweetid IS NOT NULL").distinct()
    keep("tweets", stored.tweets.join(texts, "id_str", "left_anti").select(*stored.tweets.columns))
    keep("stance_labels", stored.labels.join(ids, "tweetid", "left_anti").select(*stored.labels.columns))
    others = stored.retweets.join(ids, F.col("sourceid") == ids["tweetid"], "left_anti")
    keep("retweets", others.join(accounts, F.col("user.id_str") == accounts["account_id"], "left_anti"))
    keep("enrich_tweets", stored.enriched.join(texts, "id_str", "left_anti").select(*stored.enriched.columns))
    tokens = join_path(out, "clean_label_messages")
    if not table_exists(spark, tokens):
        write_clean_json(stored.clean_tokens.join(ids, "tweetid", "left_anti").select(*stored.clean_tokens.columns), tokens, mode="overwrite")
    return keep("receipt", removal_receipt(stored, accounts, posts))
