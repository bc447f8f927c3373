"""Hashtag reports: occurrences, per-class counts and rankings, trends, co-use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.functions.dates import month_start, parse_tweet_date
from stancelens.functions.ids import tweet_id
from stancelens.functions.labels import CLASSES, opinion_label
from stancelens.operators.dedup import one_version_per_key
from stancelens.operators.topk import top_k_per_group
from stancelens.plans.enrich import (
    ENRICHED_TWEETS_SQL,
    LATEST_POSTS_SQL,
    TWEET_DATE_SQL_EXPR,
    enriched_from_tables,
)
from stancelens.sources.schemas import TWEET_COLUMNS
from stancelens.sources.tables import read_tweets


def latest_posts(tweets: DataFrame) -> DataFrame:
    """One row per ``id_str`` (its latest fetch), all post columns."""
    return one_version_per_key(tweets.select(*TWEET_COLUMNS), "id_str", "fetched_at", latest=True)


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """``id_str, position, hashtag``: one row per element of ``entities.hashtags``.

    NULL entities, NULL and empty arrays give no rows (``posexplode``, not
    the outer variant); a NULL element text gives a NULL hashtag.
    """
    return posts.select(
        "id_str", F.posexplode(F.col("entities.hashtags")).alias("position", "_tag")
    ).select("id_str", F.col("position").cast("int"), F.col("_tag.text").alias("hashtag"))


def class_hashtags(enriched: DataFrame) -> DataFrame:
    """``sentiment, hashtag``: one row per non-NULL hashtag use of an enriched post."""
    return (
        enriched.select("sentiment", F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
        .where(F.col("hashtag").isNotNull())
    )


def hashtag_counts_by_class(enriched: DataFrame) -> DataFrame:
    """Occurrences of every hashtag per stance class (NULL a class of its own).

    Only the class and the hashtag texts leave the scan; the grouped count
    combines partially on each map task, which absorbs hot hashtags.
    """
    return class_hashtags(enriched).groupBy("sentiment", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def top_hashtags_by_class(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per class, ties by hashtag, with the class label."""
    counts = hashtag_counts_by_class(enriched)
    top = top_k_per_group(counts, ["sentiment"], [F.desc("n"), F.asc("hashtag")], k)
    return top.select(
        "sentiment", opinion_label(F.col("sentiment")).alias("opinion"), "hashtag", "n", F.col("rank").cast("int")
    )


def hashtag_cloud_weights(top_hashtags: DataFrame) -> DataFrame:
    """Each top hashtag's count divided by its class's largest count."""
    w = Window.partitionBy("sentiment")
    return top_hashtags.select(
        "sentiment", "hashtag", "n", (F.col("n") / F.max("n").over(w)).cast("double").alias("weight")
    )


def tweets_with_hashtags(enriched: DataFrame) -> DataFrame:
    """Enriched posts with a non-empty hashtag array, with its texts in order."""
    return enriched.where(F.size(F.col("entities.hashtags")) > 0).select(
        "id_str", "sentiment", F.col("entities.hashtags.text").alias("hashtags")
    )


def hashtag_class_share(counts: DataFrame, min_total: int = 20) -> DataFrame:
    """For hashtags used at least ``min_total`` times in the four classes, each class's share."""
    c = counts.where(F.col("sentiment").isin(*CLASSES))
    w = Window.partitionBy("hashtag")
    return (
        c.withColumn("total", F.sum("n").over(w))
        .where(F.col("total") >= F.lit(min_total))
        .select("hashtag", "sentiment", "n", "total", (F.col("n") / F.col("total")).cast("double").alias("share"))
    )


def hashtag_case_variants(occurrences: DataFrame) -> DataFrame:
    """Spellings of hashtags that differ only in letter case, with their counts."""
    per_spelling = (
        occurrences.where(F.col("hashtag").isNotNull())
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", F.lower(F.col("hashtag")))
    )
    w = Window.partitionBy("folded")
    return (
        per_spelling.withColumn("spellings", F.count(F.lit(1)).over(w))
        .where(F.col("spellings") >= 2)
        .select("folded", "hashtag", "n", "spellings")
    )


def dated_hashtag_uses(posts: DataFrame) -> DataFrame:
    """``id_str, date, hashtag`` for every non-NULL hashtag use of a post."""
    return (
        posts.select(
            "id_str",
            parse_tweet_date(F.col("created_at")).alias("date"),
            F.explode(F.col("entities.hashtags.text")).alias("hashtag"),
        ).where(F.col("hashtag").isNotNull())
    )


def hashtag_monthly_trend(posts: DataFrame) -> DataFrame:
    """Per (month, hashtag): uses and distinct posts using it."""
    uses = dated_hashtag_uses(posts).where(F.col("date").isNotNull())
    return uses.groupBy(month_start(F.col("date")).alias("month"), "hashtag").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id_str").alias("tweets")
    )


def rising_hashtags(trend: DataFrame, min_n: int = 10, k: int = 5) -> DataFrame:
    """Per month, the ``k`` hashtags with the largest growth over the month before.

    The previous month's count comes from a self-join on (hashtag, month - 1),
    so a gap of a month counts as 0 rather than reaching further back.
    """
    cur = trend.select("month", "hashtag", "n").where(F.col("n") >= F.lit(min_n))
    prev = trend.select(
        F.add_months(F.col("month"), 1).alias("_next"), F.col("hashtag").alias("_h"), F.col("n").alias("prev")
    )
    j = cur.join(prev, (cur["hashtag"] == prev["_h"]) & (cur["month"] == prev["_next"]), "left")
    scored = j.select(
        "month",
        "hashtag",
        "n",
        F.coalesce(F.col("prev"), F.lit(0)).cast("long").alias("prev"),
    ).withColumn("growth", (F.col("n") / (F.col("prev") + F.lit(1))).cast("double"))
    return top_k_per_group(scored, ["month"], [F.desc("growth"), F.desc("n"), F.asc("hashtag")], k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def hashtag_first_seen(posts: DataFrame) -> DataFrame:
    """Per hashtag: first dated day, the smallest id on that day, total uses.

    One aggregation: the smallest (date, id) pair gives both the first day
    and the first id; when no use has a date, the smallest id overall. Invalid
    ids come last within their day.
    """
    uses = dated_hashtag_uses(posts).withColumn("_tid", tweet_id(F.col("id_str")))
    agg = uses.groupBy("hashtag").agg(
        F.min(F.when(F.col("date").isNotNull(), F.struct("date", F.col("_tid").isNull().alias("_no_id"), "_tid"))).alias("_first"),
        F.min("_tid").alias("_any_id"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "hashtag",
        F.col("_first.date").alias("first_date"),
        F.when(F.col("_first").isNotNull(), F.col("_first._tid")).otherwise(F.col("_any_id")).alias("first_id"),
        "n",
    )


def hashtag_cooccurrence_pairs(posts: DataFrame) -> DataFrame:
    """Per unordered pair of different hashtags, the distinct posts holding both.

    Each post's distinct tag set is sorted once and the pairs are generated
    inside the post with two nested array transforms, so the work is per
    post (quadratic only in that post's own tag count) and never a join.
    """
    tags = posts.select(
        "id_str",
        F.array_sort(F.array_distinct(F.filter(F.col("entities.hashtags.text"), lambda t: t.isNotNull()))).alias(
            "tags"
        ),
    ).where(F.size("tags") >= 2)
    pairs = tags.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("tags"),
                    lambda a, i: F.transform(
                        F.slice(F.col("tags"), i + 2, F.size(F.col("tags"))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("tweets")
    )


# --- jobs over a folder of tables -------------------------------------------------


def hashtag_occurrences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_occurrences(latest_posts(read_tweets(spark, data_dir)))


def hashtag_counts_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_counts_by_class(enriched_from_tables(spark, data_dir))


def top_hashtags_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_hashtags_by_class(enriched_from_tables(spark, data_dir))


def hashtag_cloud_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_cloud_weights(top_hashtags_by_class(enriched_from_tables(spark, data_dir)))


def tweets_with_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweets_with_hashtags(enriched_from_tables(spark, data_dir))


def hashtag_class_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_class_share(hashtag_counts_by_class(enriched_from_tables(spark, data_dir)))


def hashtag_case_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_case_variants(hashtag_occurrences(latest_posts(read_tweets(spark, data_dir))))


def hashtag_monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_monthly_trend(latest_posts(read_tweets(spark, data_dir)))


def rising_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rising_hashtags(hashtag_monthly_trend(latest_posts(read_tweets(spark, data_dir))))


def hashtag_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_first_seen(latest_posts(read_tweets(spark, data_dir)))


def hashtag_cooccurrence_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_cooccurrence_pairs(latest_posts(read_tweets(spark, data_dir)))


# --- reference SQL (DuckDB) for tests ---------------------------------------------


# Opinion label of a class code (SQL expression over column sentiment).
OPINION_SQL_EXPR = """CASE sentiment
  WHEN -1 THEN 'Ne croit pas au réchauffement climatique'
  WHEN 0 THEN 'Sans opinion'
  WHEN 1 THEN 'Croit au réchauffement climatique'
  WHEN 2 THEN 'Relaie des faits d''acutalité à propos du réchauffement climatique' END"""

HASHTAG_OCCURRENCES_SQL = f"""
SELECT id_str, CAST(generate_subscripts(entities.hashtags, 1) - 1 AS INTEGER) AS position,
  unnest(entities.hashtags).text AS hashtag
FROM ({LATEST_POSTS_SQL}) WHERE entities.hashtags IS NOT NULL
"""

HASHTAG_COUNTS_BY_CLASS_SQL = f"""
SELECT sentiment, hashtag, count(*) AS n FROM (
  SELECT sentiment, unnest(entities.hashtags).text AS hashtag FROM ({ENRICHED_TWEETS_SQL}))
WHERE hashtag IS NOT NULL GROUP BY ALL
"""

TOP_HASHTAGS_BY_CLASS_SQL = f"""
SELECT sentiment, {OPINION_SQL_EXPR} AS opinion, hashtag, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, hashtag) AS rank
  FROM ({HASHTAG_COUNTS_BY_CLASS_SQL})) WHERE rank <= 10
"""

HASHTAG_CLOUD_WEIGHTS_SQL = f"""
SELECT sentiment, hashtag, n, CAST(n AS DOUBLE) / max(n) OVER (PARTITION BY sentiment) AS weight
FROM ({TOP_HASHTAGS_BY_CLASS_SQL})
"""

TWEETS_WITH_HASHTAGS_SQL = f"""
SELECT id_str, sentiment, list_transform(entities.hashtags, lambda h: h.text) AS hashtags
FROM ({ENRICHED_TWEETS_SQL}) WHERE len(entities.hashtags) > 0
"""

HASHTAG_CLASS_SHARE_SQL = f"""
SELECT hashtag, sentiment, n, total, CAST(n AS DOUBLE) / total AS share FROM (
  SELECT *, sum(n) OVER (PARTITION BY hashtag) AS total
  FROM ({HASHTAG_COUNTS_BY_CLASS_SQL}) WHERE sentiment IN (-1, 0, 1, 2))
WHERE total >= 20
"""

HASHTAG_CASE_VARIANTS_SQL = f"""
SELECT folded, hashtag, n, spellings FROM (
  SELECT lower(hashtag) AS folded, hashtag, count(*) AS n,
    count(*) OVER (PARTITION BY lower(hashtag)) AS spellings
  FROM ({HASHTAG_OCCURRENCES_SQL}) WHERE hashtag IS NOT NULL GROUP BY hashtag)
WHERE spellings >= 2
"""

DATED_USES_SQL = f"""
SELECT id_str, {TWEET_DATE_SQL_EXPR} AS date, unnest(entities.hashtags).text AS hashtag
FROM ({LATEST_POSTS_SQL})
"""

HASHTAG_MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, hashtag, count(*) AS n,
  count(DISTINCT id_str) AS tweets
FROM ({DATED_USES_SQL}) WHERE hashtag IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

RISING_HASHTAGS_SQL = f"""
WITH t AS ({HASHTAG_MONTHLY_TREND_SQL}),
s AS (
  SELECT c.month, c.hashtag, c.n, CAST(coalesce(p.n, 0) AS BIGINT) AS prev,
    CAST(c.n AS DOUBLE) / (coalesce(p.n, 0) + 1) AS growth
  FROM t c LEFT JOIN t p ON p.hashtag = c.hashtag AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
  WHERE c.n >= 10)
SELECT month, hashtag, n, prev, growth, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY growth DESC, n DESC, hashtag) AS rank FROM s)
WHERE rank <= 5
"""

HASHTAG_FIRST_SEEN_SQL = f"""
WITH u AS (SELECT id_str, date, hashtag, TRY_CAST(id_str AS BIGINT) AS tid
           FROM ({DATED_USES_SQL}) WHERE hashtag IS NOT NULL),
f AS (SELECT hashtag, min(date) AS first_date, count(*) AS n FROM u GROUP BY hashtag)
SELECT f.hashtag, f.first_date,
  (SELECT min(tid) FROM u WHERE u.hashtag = f.hashtag
     AND (f.first_date IS NULL OR u.date = f.first_date)) AS first_id,
  f.n
FROM f
"""

HASHTAG_COOCCURRENCE_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT id_str, unnest(entities.hashtags).text AS tag FROM ({LATEST_POSTS_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets
FROM t a JOIN t b ON a.id_str = b.id_str AND a.tag < b.tag
WHERE a.tag IS NOT NULL AND b.tag IS NOT NULL GROUP BY ALL
"""


def approx_top_hashtags(enriched: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Each class's ``k`` most used hashtags, estimated in one pass and bounded memory.

    Spark's frequent-items sketch keeps at most ``tracked`` hashtags per class
    and task. A count is off by at most about 3.5 / ``tracked`` of the class's uses.
    """
    uses = class_hashtags(enriched).where(F.col("hashtag").isNotNull())
    tops = uses.groupBy("sentiment").agg(F.expr(f"approx_top_k(hashtag, {int(k)}, {int(tracked)})").alias("_top"))
    counts = tops.select("sentiment", F.inline("_top").alias("hashtag", "n"))
    return top_k_per_group(counts, ["sentiment"], [F.desc("n"), F.asc("hashtag")], k).select(
        F.col("sentiment").cast("int"), "hashtag", "n", F.col("rank").cast("int")
    )


def approx_top_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_hashtags(enriched_from_tables(spark, data_dir))


def hashtag_stance_lift(enriched: DataFrame, min_total: int = 20) -> DataFrame:
    """How a hashtag shifts the stance mix: its class shares against all hashtag uses.

    Over uses of labelled posts (classes -1, 0, 1, 2): for a hashtag with at
    least ``min_total`` uses, share = uses in the class / the hashtag's uses,
    base = the class's uses of any hashtag / all uses, lift = share / base.
    A lift above 1 means posts carrying the hashtag lean to that class. The
    per-hashtag total is a window over at most four rows; the class totals
    and their sum are a four-row table joined on the class.
    """
    counts = hashtag_counts_by_class(enriched).where(F.col("sentiment").isin(*CLASSES))
    class_totals = counts.groupBy("sentiment").agg(F.sum("n").alias("_class_n"))
    # The grand total over the (at most four) class rows.
    class_totals = class_totals.withColumn("_grand", F.sum("_class_n").over(Window.partitionBy()))
    per_tag = counts.withColumn("total", F.sum("n").over(Window.partitionBy("hashtag")))
    kept = per_tag.where(F.col("total") >= F.lit(min_total)).join(class_totals, "sentiment")
    share = F.col("n") / F.col("total")
    return kept.select(
        "hashtag",
        F.col("sentiment").cast("int"),
        "n",
        F.col("total").cast("long"),
        share.cast("double").alias("share"),
        (share / (F.col("_class_n") / F.col("_grand"))).cast("double").alias("lift"),
    )


def hashtag_stance_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_stance_lift(enriched_from_tables(spark, data_dir))


HASHTAG_STANCE_LIFT_SQL = f"""
WITH c AS (SELECT * FROM ({HASHTAG_COUNTS_BY_CLASS_SQL}) WHERE sentiment IN (-1, 0, 1, 2)),
ct AS (SELECT sentiment, sum(n) AS cn FROM c GROUP BY sentiment),
g AS (SELECT sum(n) AS gn FROM c),
t AS (SELECT hashtag, sum(n) AS total FROM c GROUP BY hashtag)
SELECT c.hashtag, CAST(c.sentiment AS INTEGER) AS sentiment, c.n, CAST(t.total AS BIGINT) AS total,
  CAST(c.n AS DOUBLE) / t.total AS share,
  (CAST(c.n AS DOUBLE) / t.total) / (CAST(ct.cn AS DOUBLE) / g.gn) AS lift
FROM c JOIN t USING (hashtag) JOIN ct USING (sentiment), g
WHERE t.total >= 20
"""
