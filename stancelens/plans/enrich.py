"""Post versions, label joins and the enriched post table.

The enriched table holds one row per post id (its latest fetch) with the
post's stance label and calendar day; the class, hashtag, author and time
series reports all start from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.dates import id_creation_day, month_start, parse_tweet_date
from stancelens.functions.ids import tweet_id
from stancelens.operators.dedup import one_version_per_key
from stancelens.operators.labels import attach_sentiment, label_per_id
from stancelens.session import fresh_dir
from stancelens.sources.schemas import ENRICHED, TWEET_COLUMNS
from stancelens.sources.tables import read_labels, read_tweets
from stancelens.sources.writers import table_exists


def latest_tweet_versions(tweets: DataFrame) -> DataFrame:
    """One row per ``id_str``: the latest fetch, plus ``fetches`` = rows of that id."""
    return one_version_per_key(tweets.select(*TWEET_COLUMNS), "id_str", "fetched_at", True, "fetches")


def enrich_tweets(tweets: DataFrame, labels: DataFrame, order: Sequence[str] = ("fetched_at",)) -> DataFrame:
    """Latest version of every post with its ``sentiment`` and ``date``.

    The posts are hash-partitioned once on a key that is the 64-bit id, or
    for an id_str that is not a valid id a hash of the text (so such posts
    spread over partitions instead of piling up on a NULL key). Keeping the
    latest version groups on (key, id_str) inside that partitioning, and the
    label aggregate is partitioned on the id, so the join on the key (for
    valid ids only) needs no further shuffle of the posts and the table is
    scanned once. The version with the largest ``order`` columns counts.
    """
    t = tweets.select(*dict.fromkeys([*TWEET_COLUMNS, *order])).withColumn("_tid", tweet_id(F.col("id_str")))
    t = t.withColumn("_k", F.coalesce(F.col("_tid"), F.xxhash64(F.col("id_str")))).repartition("_k")
    latest = one_version_per_key(t, ["_k", "id_str"], list(order), latest=True)
    lab = label_per_id(labels)
    joined = latest.join(lab, (latest["_k"] == lab["tweetid"]) & latest["_tid"].isNotNull(), "left")
    return joined.select(
        *[latest[c] for c in TWEET_COLUMNS],
        lab["sentiment"].cast("int").alias("sentiment"),
        parse_tweet_date(latest["created_at"]).alias("date"),
    )


def tweet_sentiment_join(tweets: DataFrame, labels: DataFrame) -> DataFrame:
    """Every post row (repeats kept) with its collapsed stance label."""
    return attach_sentiment(tweets.select("id_str", "fetched_at"), labels).select(
        "id_str", "fetched_at", F.col("sentiment").cast("int")
    )


def tweet_dates(tweets: DataFrame) -> DataFrame:
    """Calendar day of each distinct (id_str, created_at) pair."""
    return (
        tweets.select("id_str", "created_at")
        .distinct()
        .withColumn("date", parse_tweet_date(F.col("created_at")))
    )


def tweet_id_validation(tweets: DataFrame) -> DataFrame:
    """Each distinct ``id_str`` with its exact 64-bit value and a validity flag."""
    return (
        tweets.select("id_str")
        .distinct()
        .withColumn("tweetid", tweet_id(F.col("id_str")))
        .withColumn("valid", F.col("tweetid").isNotNull())
    )


def label_coverage(tweets: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: how label ids and hydrated ids match, and the match rate.

    Both sides are first reduced to distinct ids (the label side with a
    conflict flag), then joined once with a full outer join; every figure is
    a (distinct) count over the joined rows.
    """
    lab = labels.groupBy("tweetid").agg(
        (F.min("sentiment") != F.max("sentiment")).alias("conflict")
    )
    hyd = tweets.select("id_str").distinct().withColumn("_tid", tweet_id(F.col("id_str")))
    # Invalid ids are keyed by a hash of their text (and can match nothing),
    # so they do not gather on the partition of a NULL key.
    hyd = hyd.withColumn("_k", F.coalesce(F.col("_tid"), F.xxhash64(F.col("id_str"))))
    j = hyd.join(lab, (hyd["_k"] == lab["tweetid"]) & hyd["_tid"].isNotNull(), "full")
    has_tweet = F.col("id_str").isNotNull()
    return j.agg(
        F.count_distinct("tweetid").alias("labelled_ids"),
        F.count_distinct("id_str").alias("hydrated_ids"),
        F.count_distinct(F.when(has_tweet, F.col("tweetid"))).alias("matched_ids"),
        F.count_if(~has_tweet).alias("unhydrated_ids"),
        F.count_if(F.col("tweetid").isNull()).alias("unlabelled_ids"),
        F.count_distinct(
            F.when(has_tweet & F.coalesce(F.col("conflict"), F.lit(False)), F.col("tweetid"))
        ).alias("conflicting_ids"),
    ).withColumn("match_rate", F.try_divide("matched_ids", "labelled_ids").cast("double"))


def flag_listed_tweets(tweets: DataFrame, id_list: DataFrame, list_col: str = "tweetid") -> DataFrame:
    """Each distinct ``id_str`` with ``flagged`` = its exact id is in ``id_list``.

    The list is reduced to distinct ids and left-joined, so repeats in the
    list never repeat rows; an id_str that is not a valid integer is never
    flagged.
    """
    ids = id_list.select(F.col(list_col).cast("long").alias("_lid")).where(F.col("_lid").isNotNull()).distinct()
    hyd = tweets.select("id_str").distinct().withColumn("_tid", tweet_id(F.col("id_str")))
    hyd = hyd.withColumn("_k", F.coalesce(F.col("_tid"), F.xxhash64(F.col("id_str"))))
    return hyd.join(ids, (hyd["_k"] == ids["_lid"]) & hyd["_tid"].isNotNull(), "left").select(
        "id_str", F.col("_lid").isNotNull().alias("flagged")
    )


def hydration_rate_by_month(labels: DataFrame, tweets: DataFrame) -> DataFrame:
    """Per creation month of the id: labelled ids, hydrated ones, and their ratio."""
    lab = labels.select("tweetid").distinct()
    hyd = tweets.select(tweet_id(F.col("id_str")).alias("_tid")).where(F.col("_tid").isNotNull()).distinct()
    joined = lab.join(hyd, lab["tweetid"] == hyd["_tid"], "left")
    return (
        joined.groupBy(month_start(id_creation_day(F.col("tweetid"))).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("labelled_ids"),
            F.count("_tid").alias("hydrated_ids"),
        )
        .withColumn("rate", (F.col("hydrated_ids") / F.col("labelled_ids")).cast("double"))
    )


def upsert_enriched(state: DataFrame, batch: DataFrame, key: str = "id_str") -> DataFrame:
    """Merge ``batch`` into the enriched ``state`` by id, filling only NULLs.

    For an id in the state, every column keeps the state's value unless it is
    NULL, in which case it takes the batch's; ids only in the batch come in
    whole. The batch is first reduced to one row per id (latest fetch), so
    the merge never duplicates an id and applying it again changes nothing.
    """
    cols = [f.name for f in ENRICHED.fields]
    b = one_version_per_key(batch.select(*cols), key, "fetched_at", latest=True)
    s = state.select(*cols)
    s_, b_ = s.alias("s"), b.alias("b")
    joined = s_.join(b_, F.col(f"s.{key}") == F.col(f"b.{key}"), "full")
    out = [F.coalesce(F.col(f"s.{key}"), F.col(f"b.{key}")).alias(key)]
    for c in cols:
        if c == key:
            continue
        in_state = F.col(f"s.{key}").isNotNull()
        out.append(F.when(in_state, F.coalesce(F.col(f"s.{c}"), F.col(f"b.{c}"))).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*out).select(*cols)


def upsert_enriched_table(spark: SparkSession, state_path: str, batch: DataFrame, out_path: str) -> DataFrame:
    """Merge ``batch`` into the enriched table stored at ``state_path``, store it at ``out_path``.

    Parquet files are immutable, so the merged table is written as a new
    version; the stored state is never rewritten in place, which keeps it
    readable while the merge runs. A merge already finished at ``out_path``
    is not redone, so a rerun after a stop resumes without duplicates.
    """
    if not table_exists(spark, out_path):
        state = spark.read.schema(ENRICHED).parquet(state_path)
        upsert_enriched(state, batch).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(ENRICHED).parquet(out_path)


# --- jobs over a folder of tables -------------------------------------------------


def enriched_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched posts computed from ``tweets`` and ``stance_labels``."""
    return enrich_tweets(read_tweets(spark, data_dir), read_labels(spark, data_dir))


def write_enriched(enriched: DataFrame, path: str) -> str:
    """Store the enriched table as Parquet at ``path``.

    A complete table already at ``path`` is left as it is, so a rerun (or a
    resumed run) does not rewrite finished work; the content is a pure
    function of the inputs, so both give the same table.
    """
    spark = enriched.sparkSession
    if not table_exists(spark, path):
        enriched.write.mode("overwrite").parquet(path)
    return path


def enrich_tweets_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Compute and store the enriched table; return the stored rows."""
    path = path or fresh_dir(spark, "enriched")
    write_enriched(enriched_from_tables(spark, data_dir), path)
    return spark.read.schema(ENRICHED).parquet(path)


def latest_tweet_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_tweet_versions(read_tweets(spark, data_dir))


def tweet_sentiment_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweet_sentiment_join(read_tweets(spark, data_dir), read_labels(spark, data_dir))


def tweet_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweet_dates(read_tweets(spark, data_dir))


def tweet_id_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweet_id_validation(read_tweets(spark, data_dir))


def label_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_coverage(read_tweets(spark, data_dir), read_labels(spark, data_dir))


def hydration_rate_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hydration_rate_by_month(read_labels(spark, data_dir), read_tweets(spark, data_dir))


# --- reference SQL (DuckDB) for tests ---------------------------------------------

# Latest fetch of every post id.
LATEST_POSTS_SQL = """
SELECT id_str, created_at, lang, full_text, "user", entities, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY fetched_at DESC) AS _rn FROM tweets)
WHERE _rn = 1
"""

# One collapsed stance per labelled id.
LABEL_PER_ID_SQL = """
SELECT tweetid, CASE WHEN min(sentiment) = max(sentiment) THEN min(sentiment) END AS sentiment
FROM stance_labels GROUP BY tweetid
"""

# Exact 64-bit value of a text id (SQL expression over column id_str).
TWEET_ID_SQL_EXPR = (
    "CASE WHEN regexp_full_match(id_str, '[0-9]{1,19}') THEN TRY_CAST(id_str AS BIGINT) END"
)

# Calendar day written in created_at (SQL expression over column created_at).
TWEET_DATE_SQL_EXPR = (
    "CASE WHEN regexp_full_match(created_at, "
    "'[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}') "
    "THEN CAST(try_strptime(substr(created_at, 5, 7) || substr(created_at, 27, 4), '%b %d %Y') AS DATE) END"
)

# The enriched posts.
ENRICHED_TWEETS_SQL = f"""
SELECT p.id_str, p.created_at, p.lang, p.full_text, p."user", p.entities, p.fetched_at,
  CAST(l.sentiment AS INTEGER) AS sentiment,
  {TWEET_DATE_SQL_EXPR.replace("created_at", "p.created_at")} AS date
FROM ({LATEST_POSTS_SQL}) p
LEFT JOIN ({LABEL_PER_ID_SQL}) l ON l.tweetid = {TWEET_ID_SQL_EXPR.replace("id_str", "p.id_str")}
"""

TWEET_SENTIMENT_JOIN_SQL = f"""
SELECT t.id_str, t.fetched_at, CAST(l.sentiment AS INTEGER) AS sentiment
FROM tweets t LEFT JOIN ({LABEL_PER_ID_SQL}) l
  ON l.tweetid = {TWEET_ID_SQL_EXPR.replace("id_str", "t.id_str")}
"""

TWEET_DATES_SQL = f"""
SELECT id_str, created_at, {TWEET_DATE_SQL_EXPR} AS date
FROM (SELECT DISTINCT id_str, created_at FROM tweets)
"""

TWEET_ID_VALIDATION_SQL = f"""
SELECT id_str, {TWEET_ID_SQL_EXPR} AS tweetid, ({TWEET_ID_SQL_EXPR}) IS NOT NULL AS valid
FROM (SELECT DISTINCT id_str FROM tweets)
"""

LATEST_TWEET_VERSIONS_SQL = """
SELECT id_str, created_at, lang, full_text, "user", entities, fetched_at, fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY fetched_at DESC) AS _rn,
    count(*) OVER (PARTITION BY id_str) AS fetches FROM tweets)
WHERE _rn = 1
"""

LABEL_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT tweetid FROM stance_labels),
c AS (SELECT tweetid FROM stance_labels GROUP BY tweetid HAVING count(DISTINCT sentiment) >= 2),
h AS (SELECT DISTINCT id_str, {TWEET_ID_SQL_EXPR} AS tid FROM tweets)
SELECT
  (SELECT count(*) FROM l) AS labelled_ids,
  (SELECT count(*) FROM h) AS hydrated_ids,
  (SELECT count(*) FROM l WHERE tweetid IN (SELECT tid FROM h WHERE tid IS NOT NULL)) AS matched_ids,
  (SELECT count(*) FROM l WHERE tweetid NOT IN (SELECT tid FROM h WHERE tid IS NOT NULL)) AS unhydrated_ids,
  (SELECT count(*) FROM h WHERE tid IS NULL OR tid NOT IN (SELECT tweetid FROM l)) AS unlabelled_ids,
  (SELECT count(*) FROM c WHERE tweetid IN (SELECT tid FROM h WHERE tid IS NOT NULL)) AS conflicting_ids,
  CAST((SELECT count(*) FROM l WHERE tweetid IN (SELECT tid FROM h WHERE tid IS NOT NULL)) AS DOUBLE)
    / (SELECT count(*) FROM l) AS match_rate
"""

HYDRATION_RATE_BY_MONTH_SQL = f"""
WITH l AS (SELECT DISTINCT tweetid FROM stance_labels),
h AS (SELECT DISTINCT {TWEET_ID_SQL_EXPR} AS tid FROM tweets)
SELECT CAST(date_trunc('month', make_timestamp(((tweetid >> 22) + 1288834974657) * 1000)) AS DATE) AS month,
  count(*) AS labelled_ids, count(h.tid) AS hydrated_ids,
  CAST(count(h.tid) AS DOUBLE) / count(*) AS rate
FROM l LEFT JOIN h ON h.tid = l.tweetid GROUP BY 1
"""
