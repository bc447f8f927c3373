"""What moved the debate: hashtags that stand out on days of unusual volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.operators.topk import top_k_per_group
from stancelens.plans.enrich import ENRICHED_TWEETS_SQL, enrich_tweets_job
from stancelens.plans.timeseries import CLASS_VOLUME_SPIKE_DAYS_SQL, DAILY_CLASS_SERIES_SQL, class_volume_spike_days, daily_class_series


def _exact(count: Column) -> Column:
    """A count whose products with other counts can't overflow."""
    return count.cast("decimal(18,0)")


def spike_day_hashtags(enriched: DataFrame, k: int = 10) -> DataFrame:
    """For each day and class of unusual volume, the ``k`` hashtags used most beyond what other days suggest.

    ``expected`` is the number of the day's posts that would carry the hashtag
    at its rate on all other days, and ``excess`` is what the day has beyond
    that. A post counts once for each different hashtag. Days are few, so only
    hashtag counts per day are shuffled, partially summed where posts are read.
    """
    daily = daily_class_series(enriched)
    of_class = Window.partitionBy("sentiment")
    spikes = class_volume_spike_days(daily).select("day", "sentiment")
    days = daily.withColumn("total", F.sum("n").over(of_class)).join(spikes, ["day", "sentiment"])

    tags = enriched.where("date IS NOT NULL").select(
        F.col("date").alias("day"), "sentiment", F.explode(F.array_distinct("entities.hashtags.text")).alias("hashtag")
    )
    uses = tags.where("hashtag IS NOT NULL").groupBy("sentiment", "hashtag", "day").agg(F.count("*").alias("tweets"))
    uses = uses.withColumn("everywhere", F.sum("tweets").over(Window.partitionBy("sentiment", "hashtag")))

    # Within a day all excesses have the same denominator, so their numerators order them exactly.
    numerator = _exact(F.col("tweets")) * _exact(F.col("total")) - _exact(F.col("n")) * _exact(F.col("everywhere"))
    gain = F.when(F.col("total") > F.col("n"), numerator).otherwise(_exact(F.col("tweets")))
    expected = F.coalesce(F.try_divide(F.col("n").cast("double") * (F.col("everywhere") - F.col("tweets")), F.col("total") - F.col("n")), F.lit(0.0))
    found = uses.join(days, ["day", "sentiment"]).withColumn("gain", gain).where("gain > 0").withColumn("expected", expected)
    top = top_k_per_group(found, ["day", "sentiment"], [F.desc("gain"), F.asc("hashtag")], k)
    return top.select("day", "sentiment", "rank", "hashtag", "tweets", "expected", (F.col("tweets") - F.col("expected")).alias("excess"))


def spike_day_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spike_day_hashtags(enrich_tweets_job(spark, data_dir))


SPIKE_DAY_HASHTAGS_SQL = f"""
WITH tags AS (
  SELECT date AS day, sentiment, unnest(list_distinct(list_transform(entities.hashtags, lambda h: h.text))) AS hashtag
  FROM ({ENRICHED_TWEETS_SQL}) WHERE date IS NOT NULL),
uses AS (
  SELECT *, sum(tweets) OVER (PARTITION BY sentiment, hashtag) AS everywhere
  FROM (SELECT day, sentiment, hashtag, count(*) AS tweets FROM tags WHERE hashtag IS NOT NULL GROUP BY ALL)),
days AS (SELECT *, sum(n) OVER (PARTITION BY sentiment) AS total FROM ({DAILY_CLASS_SERIES_SQL})),
found AS (
  SELECT day, sentiment, hashtag, tweets,
    coalesce(CAST(days.n AS DOUBLE) * (everywhere - tweets) / nullif(total - days.n, 0), 0) AS expected,
    CASE WHEN total > days.n THEN tweets * total - days.n * everywhere ELSE tweets END AS gain
  FROM uses JOIN days USING (day, sentiment)
  SEMI JOIN ({CLASS_VOLUME_SPIKE_DAYS_SQL}) AS spikes USING (day, sentiment))
SELECT day, sentiment, CAST(row_number() OVER (PARTITION BY day, sentiment ORDER BY gain DESC, hashtag) AS INTEGER) AS rank,
  hashtag, tweets, expected, tweets - expected AS excess
FROM found WHERE gain > 0 QUALIFY rank <= 10
"""
