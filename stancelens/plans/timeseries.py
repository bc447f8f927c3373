"""Time series of post volume per stance class: monthly, daily, wide, smoothed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.functions.dates import month_start
from stancelens.functions.labels import CLASS_SUFFIX, CLASSES
from stancelens.operators.topk import global_row_number
from stancelens.plans.enrich import ENRICHED_TWEETS_SQL, enrich_tweets_job, enriched_from_tables
from stancelens.session import fresh_dir, join_path
from stancelens.sources.writers import write_in_order


def monthly_class_series(enriched: DataFrame) -> DataFrame:
    """Posts per (month, class) in long form; NULL class a group of its own."""
    dated = enriched.where(F.col("date").isNotNull())
    return dated.groupBy(month_start(F.col("date")).alias("month"), "sentiment").agg(
        F.count(F.lit(1)).alias("n")
    )


def daily_class_series(enriched: DataFrame) -> DataFrame:
    """Posts per (day, class) in long form."""
    dated = enriched.where(F.col("date").isNotNull())
    return dated.groupBy(F.col("date").alias("day"), "sentiment").agg(F.count(F.lit(1)).alias("n"))


def pivot_series(series: DataFrame, period: str) -> DataFrame:
    """One row per period with a column per class (``n_m1, n_0, n_1, n_2``).

    The class list is given, so the pivot needs no extra pass to find the
    values; a class missing from a period gives NULL, not 0.
    """
    wide = (
        series.where(F.col("sentiment").isin(*CLASSES))
        .groupBy(period)
        .pivot("sentiment", list(CLASSES))
        .agg(F.sum("n"))
    )
    return wide.select(period, *[F.col(str(c)).cast("long").alias(f"n_{CLASS_SUFFIX[c]}") for c in CLASSES])


def class_share_by_month(monthly: DataFrame) -> DataFrame:
    """Each class's share of its month's posts over the four classes."""
    m = monthly.where(F.col("sentiment").isin(*CLASSES))
    w = Window.partitionBy("month")
    return m.withColumn("month_total", F.sum("n").over(w)).withColumn(
        "share", (F.col("n") / F.col("month_total")).cast("double")
    )


def filled_daily_counts(daily: DataFrame) -> DataFrame:
    """``day, sentiment, n`` for every calendar day and class, 0 where there are none.

    The calendar runs from the first to the last day with a post of the four
    classes. Its bounds are one small aggregate; the calendar itself is built
    by Spark (``sequence`` + ``explode``) and left-joined to the counts.
    """
    d = daily.where(F.col("sentiment").isin(*CLASSES))
    bounds = d.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("day")
    ).select("day", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("sentiment"))
    return (
        calendar.join(d, ["day", "sentiment"], "left")
        .select("day", "sentiment", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def daily_class_moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Seven-day trailing mean of daily counts per class over a filled calendar.

    Days before the calendar start count as 0, so the sum is always divided
    by ``days``. The window is per class and ordered by day; with the filled
    calendar a row frame of ``days`` rows is exactly ``days`` calendar days.
    """
    filled = filled_daily_counts(daily)
    w = Window.partitionBy("sentiment").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.withColumn("avg7", (F.sum("n").over(w) / F.lit(float(days))).cast("double"))


def class_volume_spike_days(daily: DataFrame, z: float = 3.0) -> DataFrame:
    """Days on which a class's count exceeds its mean by more than ``z`` deviations.

    Mean and population deviation are over all calendar days (0 on empty
    days); classes with no deviation give no rows.
    """
    filled = filled_daily_counts(daily)
    stats = filled.groupBy("sentiment").agg(
        F.avg("n").alias("mean"), F.stddev_pop("n").alias("sd")
    )
    j = filled.join(F.broadcast(stats), "sentiment")
    return j.where((F.col("sd") > 0) & (F.col("n") > F.col("mean") + F.lit(z) * F.col("sd"))).select(
        "day",
        "sentiment",
        "n",
        F.col("mean").cast("double"),
        F.col("sd").cast("double"),
        ((F.col("n") - F.col("mean")) / F.col("sd")).cast("double").alias("z"),
    )


def stance_shift_around_spikes(daily: DataFrame, days: int = 7) -> DataFrame:
    """Each class's share of the posts in the days before and after every day of unusual volume.

    Spike days join the daily counts as rows without posts, one per class, so a
    frame over day numbers sums up the days on either side of them, whether or
    not those days have posts, lie near another spike or beyond the series.
    """
    counts = daily.where(F.col("sentiment").isin(*CLASSES)).select("day", "sentiment", "n", F.lit(False).alias("spike"))
    spikes = class_volume_spike_days(daily).select("day").distinct().select(
        "day", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("sentiment"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("spike")
    )
    by_day = Window.partitionBy("sentiment").orderBy(F.unix_date("day"))
    around = lambda first, last: F.coalesce(F.sum("n").over(by_day.rangeBetween(first, last)), F.lit(0))
    sums = counts.unionByName(spikes).withColumns({"n_before": around(-days, -1), "n_after": around(1, days)}).where("spike")
    share = lambda n: F.try_divide(F.col(n), F.sum(n).over(Window.partitionBy("day"))).cast("double")
    shares = sums.withColumns({"share_before": share("n_before"), "share_after": share("n_after")})
    return shares.select(
        "day", "sentiment", "n_before", "n_after", "share_before", "share_after", F.try_divide("share_after", "share_before").alias("change")
    )


def ordered_series(series: DataFrame, period: str) -> DataFrame:
    """``position, period, sentiment, n``: a series numbered from 1 in time order, NULL class last in its period."""
    rows = series.select(F.col(period).alias("period"), "sentiment", "n")
    numbered = global_row_number(rows, [F.asc("period"), F.asc_nulls_last("sentiment")], "position")
    return numbered.select(F.col("position").cast("int"), "period", "sentiment", "n")


def export_class_series(enriched: DataFrame, path: str) -> DataFrame:
    """Write the monthly and daily series as CSV in time order, to ``path/month`` and ``path/day``; return both.

    ``series`` tells them apart. A series' files in name order hold its rows in
    order of position.
    """
    monthly, daily = monthly_class_series(enriched), daily_class_series(enriched)
    series = {"month": ordered_series(monthly, "month"), "day": ordered_series(daily, "day")}
    for name, rows in series.items():
        write_in_order(rows, ["position"], join_path(path, name))
    parts = [rows.select(F.lit(name).alias("series"), "position", "period", "sentiment", "n") for name, rows in series.items()]
    return parts[0].unionByName(parts[1])


# --- jobs over a folder of tables -------------------------------------------------


def stance_shift_around_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stance_shift_around_spikes(daily_class_series_job(spark, data_dir))


def export_class_series_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write both series from the stored enriched posts, which are made first."""
    return export_class_series(enrich_tweets_job(spark, data_dir), path or fresh_dir(spark, "class-series"))


def monthly_class_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_class_series(enriched_from_tables(spark, data_dir))


def daily_class_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_class_series(enriched_from_tables(spark, data_dir))


def monthly_class_series_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_series(monthly_class_series_job(spark, data_dir), "month")


def daily_class_series_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_series(daily_class_series_job(spark, data_dir), "day")


def class_share_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_share_by_month(monthly_class_series_job(spark, data_dir))


def daily_class_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_class_moving_average(daily_class_series_job(spark, data_dir))


def class_volume_spike_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_volume_spike_days(daily_class_series_job(spark, data_dir))


# --- reference SQL (DuckDB) for tests ---------------------------------------------


MONTHLY_CLASS_SERIES_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, sentiment, count(*) AS n
FROM ({ENRICHED_TWEETS_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""

DAILY_CLASS_SERIES_SQL = f"""
SELECT date AS day, sentiment, count(*) AS n FROM ({ENRICHED_TWEETS_SQL}) WHERE date IS NOT NULL GROUP BY ALL
"""


def _wide_sql(series_sql: str, period: str) -> str:
    return f"""
SELECT {period},
  CAST(sum(n) FILTER (WHERE sentiment = -1) AS BIGINT) AS n_m1,
  CAST(sum(n) FILTER (WHERE sentiment = 0) AS BIGINT) AS n_0,
  CAST(sum(n) FILTER (WHERE sentiment = 1) AS BIGINT) AS n_1,
  CAST(sum(n) FILTER (WHERE sentiment = 2) AS BIGINT) AS n_2
FROM ({series_sql}) WHERE sentiment IN (-1, 0, 1, 2) GROUP BY {period}
"""


MONTHLY_CLASS_SERIES_WIDE_SQL = _wide_sql(MONTHLY_CLASS_SERIES_SQL, "month")
DAILY_CLASS_SERIES_WIDE_SQL = _wide_sql(DAILY_CLASS_SERIES_SQL, "day")

CLASS_SHARE_BY_MONTH_SQL = f"""
SELECT month, sentiment, n, CAST(sum(n) OVER (PARTITION BY month) AS BIGINT) AS month_total,
  CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY month) AS share
FROM ({MONTHLY_CLASS_SERIES_SQL}) WHERE sentiment IN (-1, 0, 1, 2)
"""

FILLED_DAILY_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_CLASS_SERIES_SQL}) WHERE sentiment IN (-1, 0, 1, 2)),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
cls AS (SELECT unnest([-1, 0, 1, 2]) AS sentiment)
SELECT cal.day, cls.sentiment, CAST(coalesce(d.n, 0) AS BIGINT) AS n
FROM cal CROSS JOIN cls LEFT JOIN d ON d.day = cal.day AND d.sentiment = cls.sentiment
"""

DAILY_CLASS_MOVING_AVERAGE_SQL = f"""
SELECT day, sentiment, n,
  CAST(sum(n) OVER (PARTITION BY sentiment ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7
    AS avg7
FROM ({FILLED_DAILY_SQL})
"""

CLASS_VOLUME_SPIKE_DAYS_SQL = f"""
SELECT day, sentiment, n, mean, sd, (n - mean) / sd AS z FROM (
  SELECT *, avg(n) OVER (PARTITION BY sentiment) AS mean, stddev_pop(n) OVER (PARTITION BY sentiment) AS sd
  FROM ({FILLED_DAILY_SQL}))
WHERE sd > 0 AND n > mean + 3 * sd
"""

STANCE_SHIFT_AROUND_SPIKES_SQL = f"""
WITH d AS ({DAILY_CLASS_SERIES_SQL}),
s AS (SELECT day, unnest([-1, 0, 1, 2]) AS sentiment FROM (SELECT DISTINCT day FROM ({CLASS_VOLUME_SPIKE_DAYS_SQL}))),
w AS (SELECT s.day, s.sentiment,
    CAST(coalesce(sum(d.n) FILTER (WHERE d.day < s.day), 0) AS BIGINT) AS n_before,
    CAST(coalesce(sum(d.n) FILTER (WHERE d.day > s.day), 0) AS BIGINT) AS n_after
  FROM s LEFT JOIN d ON d.sentiment = s.sentiment AND abs(d.day - s.day) <= 7 GROUP BY ALL),
p AS (SELECT *, CAST(n_before AS DOUBLE) / nullif(sum(n_before) OVER (PARTITION BY day), 0) AS share_before,
  CAST(n_after AS DOUBLE) / nullif(sum(n_after) OVER (PARTITION BY day), 0) AS share_after FROM w)
SELECT *, share_after / nullif(share_before, 0) AS change FROM p
"""

EXPORT_CLASS_SERIES_SQL = f"""
SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY period, sentiment NULLS LAST) AS INTEGER) AS position,
  period, sentiment, n
FROM (SELECT 'month' AS series, month AS period, sentiment, n FROM ({MONTHLY_CLASS_SERIES_SQL})
  UNION ALL SELECT 'day', day, sentiment, n FROM ({DAILY_CLASS_SERIES_SQL}))
"""


def language_stance_series(enriched: DataFrame, min_posts: int = 1) -> DataFrame:
    """Per language and month, each stance class's share of the labelled, dated posts.

    ``posts`` counts the language's labelled posts of the month; a class with
    no post that month has no row. One grouped count, partially combined
    before the shuffle, and a window over the (language, month) cell, which
    holds at most four rows.
    """
    posts = enriched.where(F.col("sentiment").isin(*CLASSES) & F.col("date").isNotNull())
    counts = posts.groupBy("lang", month_start(F.col("date")).alias("month"), "sentiment").agg(
        F.count(F.lit(1)).alias("n")
    )
    cell = Window.partitionBy("lang", "month")
    with_total = counts.withColumn("posts", F.sum("n").over(cell))
    return with_total.where(F.col("posts") >= F.lit(min_posts)).select(
        "lang", "month", F.col("sentiment").cast("int"), "n", F.col("posts").cast("long"),
        (F.col("n") / F.col("posts")).cast("double").alias("share"),
    )


def language_stance_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_stance_series(enriched_from_tables(spark, data_dir))


LANGUAGE_STANCE_SERIES_SQL = f"""
SELECT lang, month, CAST(sentiment AS INTEGER) AS sentiment, n, CAST(posts AS BIGINT) AS posts,
  CAST(n AS DOUBLE) / posts AS share
FROM (
  SELECT *, sum(n) OVER (PARTITION BY lang, month) AS posts FROM (
    SELECT lang, CAST(date_trunc('month', date) AS DATE) AS month, sentiment, count(*) AS n
    FROM ({ENRICHED_TWEETS_SQL}) WHERE sentiment IN (-1, 0, 1, 2) AND date IS NOT NULL GROUP BY ALL))
"""
