"""Graph reports: retweet influence (PageRank) and hashtag communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.text import retweet_source
from stancelens.operators.graph import connected_components, pagerank
from stancelens.operators.topk import global_row_number
from stancelens.plans.hashtags import hashtag_cooccurrence_pairs, latest_posts
from stancelens.sources.tables import read_tweets


def retweet_edges(posts: DataFrame) -> DataFrame:
    """``src, dst, weight``: retweeter -> retweeted account, lower-cased, no self-loops."""
    e = posts.select(
        F.lower(F.col("user.screen_name")).alias("src"), retweet_source(F.col("full_text")).alias("dst")
    ).where(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
    return e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def retweet_influence_rank(posts: DataFrame) -> DataFrame:
    """Accounts ranked by PageRank (damping 0.85) in the weighted retweet graph."""
    scores = pagerank(retweet_edges(posts))
    ranked = scores.select(F.col("node").alias("account"), F.col("score").cast("double"))
    ranked = global_row_number(ranked, [F.desc("score"), F.asc("account")])
    return ranked.select("account", "score", F.col("rank").cast("int"))


def hashtag_communities(pairs: DataFrame, min_tweets: int = 3) -> DataFrame:
    """Hashtags linked by frequent co-use, grouped into connected components."""
    edges = pairs.where(F.col("tweets") >= F.lit(min_tweets)).select("tag_a", "tag_b")
    comp = connected_components(edges, "tag_a", "tag_b")
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(size, "component").select(F.col("node").alias("hashtag"), "component", "size")


def retweet_influence_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweet_influence_rank(latest_posts(read_tweets(spark, data_dir)))


def hashtag_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_communities(hashtag_cooccurrence_pairs(latest_posts(read_tweets(spark, data_dir))))
