"""Collapsing label rows to one stance per post id and attaching it to posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.functions.ids import tweet_id


def label_per_id(labels: DataFrame) -> DataFrame:
    """``tweetid, sentiment``: one row per labelled id.

    The stance is the single non-NULL value of the id's label rows; no value,
    or disagreeing values, give NULL. Repeats that agree count once. A
    min/max aggregation combines partially before its shuffle.
    """
    return (
        labels.groupBy("tweetid")
        .agg(F.min("sentiment").alias("_lo"), F.max("sentiment").alias("_hi"))
        .select("tweetid", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("sentiment"))
    )


def attach_sentiment(tweets: DataFrame, labels: DataFrame, id_col: str = "id_str") -> DataFrame:
    """Left-join each post row to its collapsed stance; the row count is kept.

    Labels grow with the posts, so the join is a shuffle join on the 64-bit
    id (Spark's adaptive execution may still switch to a broadcast at run
    time when one side turns out small). Its key is the id, or for a text
    that is not a valid id a hash of the text that matches nothing (the
    join also requires a valid id), so such rows spread over partitions
    instead of all landing on the one partition of a NULL key.
    """
    t = tweets.withColumn("_tid", tweet_id(F.col(id_col)))
    t = t.withColumn("_k", F.coalesce(F.col("_tid"), F.xxhash64(F.col(id_col))))
    lab = label_per_id(labels).withColumnRenamed("tweetid", "_lid")
    cond = (t["_k"] == lab["_lid"]) & t["_tid"].isNotNull()
    return t.join(lab, cond, "left").drop("_tid", "_k", "_lid")
