"""Reports on the label table: class counts, conflicts, quality, spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.functions.labels import CLASSES
from stancelens.functions.text import first_token_is_rt, is_blank, mentions, tokenize
from stancelens.plans.cleaning import DISTINCT_COMPLETE_ROWS_SQL, TOKENS_SQL_EXPR, distinct_complete_rows
from stancelens.session import fresh_dir
from stancelens.sources.tables import read_labels
from stancelens.sources.writers import export_tweet_ids


def label_class_counts(labels: DataFrame) -> DataFrame:
    """Distinct complete label rows per class."""
    return distinct_complete_rows(labels).groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))


def class_label_rows(labels: DataFrame, code: int = 1) -> DataFrame:
    """The distinct complete label rows of one class (integer comparison)."""
    return distinct_complete_rows(labels.where(F.col("sentiment") == F.lit(int(code))))


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Ids whose label rows hold two or more distinct non-NULL classes.

    ``collect_set`` per id is bounded by the number of classes.
    """
    per_id = labels.groupBy("tweetid").agg(
        F.array_sort(F.collect_set("sentiment")).alias("sentiments"),
        F.count(F.lit(1)).alias("label_rows"),
    )
    return per_id.where(F.size("sentiments") >= 2).select(
        "tweetid", F.col("sentiments").cast("array<int>"), "label_rows"
    )


def label_quality_report(labels: DataFrame) -> DataFrame:
    """One row: repeats, missing values, blank texts, bad codes and conflicting ids.

    Rows are grouped on all columns (multiplicity), then per id (where the
    conflict flag is decided), then summed to one row; each level combines
    partially before its shuffle.
    """
    m = F.col("_m")
    groups = labels.groupBy("tweetid", "sentiment", "message").agg(F.count(F.lit(1)).alias("_m"))

    def count_where(cond):
        return F.sum(F.when(cond, m).otherwise(F.lit(0)))

    per_id = groups.groupBy("tweetid").agg(
        F.sum(m).alias("rows"),
        F.sum(m - 1).alias("repeat_rows"),
        count_where(F.col("sentiment").isNull()).alias("null_sentiment"),
        count_where(F.col("message").isNull()).alias("null_message"),
        count_where(F.coalesce(is_blank(F.col("message")), F.lit(False))).alias("blank_message"),
        count_where(F.col("sentiment").isNotNull() & ~F.col("sentiment").isin(*CLASSES)).alias("bad_sentiment"),
        (F.min("sentiment") != F.max("sentiment")).alias("_conflict"),
    )
    sums = [
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
        for c in ["rows", "repeat_rows", "null_sentiment", "null_message", "blank_message", "bad_sentiment"]
    ]
    return per_id.agg(*sums, F.count_if(F.coalesce(F.col("_conflict"), F.lit(False))).alias("conflicting_ids"))


def duplicate_message_groups(labels: DataFrame) -> DataFrame:
    """Message texts held by two or more distinct ids, with id, class and row counts.

    Rows are first reduced to distinct (message, tweetid, sentiment) with a
    multiplicity, so a text repeated by millions of rows becomes one row per
    id before the per-text grouping.
    """
    per = (
        labels.where(F.col("message").isNotNull())
        .groupBy("message", "tweetid", "sentiment")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    g = per.groupBy("message").agg(
        F.count_distinct("tweetid").alias("ids"),
        F.count_distinct("sentiment").alias("classes"),
        F.sum("_m").cast("long").alias("rows"),
    )
    return g.where(F.col("ids") >= 2)


def label_agreement_by_text(labels: DataFrame) -> DataFrame:
    """Per class: how often ids that share a message text also share its label.

    An id's agreement is the share of the text's other ids with the same class.
    Ids are first summed up per text and class, at most one row per class, so a
    text shared by very many ids is no burden.
    """
    usable = distinct_complete_rows(labels).where(~is_blank(F.col("message")))
    usable = usable.join(conflicting_labels(labels).select("tweetid"), "tweetid", "left_anti")
    per_text = usable.groupBy("message", "sentiment").agg(F.count("*").alias("n"))
    shared = per_text.withColumn("ids_of_text", F.sum("n").over(Window.partitionBy("message"))).where("ids_of_text >= 2")
    agreement = F.col("n") * (F.col("n") - 1) / (F.col("ids_of_text") - 1)
    return shared.groupBy(F.col("sentiment").cast("int").alias("sentiment")).agg(
        F.count("*").alias("texts"),
        F.count_if(F.col("n") == F.col("ids_of_text")).alias("unanimous_texts"),
        F.sum("n").alias("ids"),
        (F.sum(agreement) / F.sum("n")).cast("double").alias("agreement"),
    )


def label_spot_check(labels: DataFrame, seed: int = 42, n: int = 1) -> DataFrame:
    """The ``n`` rows with the smallest MD5 of seed and id: a repeatable pick.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a final merge
    of n rows per partition, never a full sort.
    """
    h = F.md5(F.concat(F.lit(str(int(seed))), F.col("tweetid").cast("string")))
    ranked = labels.select("sentiment", "message", "tweetid", h.alias("_h")).orderBy(
        F.asc("_h"), F.asc_nulls_first("sentiment"), F.asc_nulls_first("message")
    ).limit(int(n))
    w = Window.orderBy(F.asc("_h"), F.asc_nulls_first("sentiment"), F.asc_nulls_first("message"))
    return ranked.select(F.row_number().over(w).cast("int").alias("pick"), "sentiment", "message", "tweetid")


def label_summary_stats(labels: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each label column as one row each.

    One aggregation computes all figures; integers keep exact min and max
    (no floating point), messages compare in code point order.
    """
    a = labels.agg(
        F.count("sentiment").alias("n_s"),
        F.avg("sentiment").alias("mean_s"),
        F.stddev_samp("sentiment").alias("sd_s"),
        F.min("sentiment").alias("min_s"),
        F.max("sentiment").alias("max_s"),
        F.count("message").alias("n_m"),
        F.min("message").alias("min_m"),
        F.max("message").alias("max_m"),
        F.count("tweetid").alias("n_t"),
        F.min("tweetid").alias("min_t"),
        F.max("tweetid").alias("max_t"),
    )
    none = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("sentiment").alias("column_name"), F.col("n_s").alias("n"), F.col("mean_s").cast("double").alias("mean"),
                 F.col("sd_s").cast("double").alias("stddev"), F.col("min_s").cast("string").alias("min_value"),
                 F.col("max_s").cast("string").alias("max_value")),
        F.struct(F.lit("message").alias("column_name"), F.col("n_m").alias("n"), none.alias("mean"),
                 none.alias("stddev"), F.col("min_m").alias("min_value"), F.col("max_m").alias("max_value")),
        F.struct(F.lit("tweetid").alias("column_name"), F.col("n_t").alias("n"), none.alias("mean"),
                 none.alias("stddev"), F.col("min_t").cast("string").alias("min_value"),
                 F.col("max_t").cast("string").alias("max_value")),
    )
    return a.select(F.inline(rows))


def keyword_message_count(labels: DataFrame, keyword: str = "climate") -> DataFrame:
    """Label rows (repeats included) whose message contains ``keyword``, case-sensitive."""
    return labels.agg(
        F.count_if(F.coalesce(F.col("message").contains(keyword), F.lit(False))).alias("n")
    ).select(F.lit(keyword).alias("keyword"), "n")


def retweet_share_by_class(labels: DataFrame) -> DataFrame:
    """Per class of distinct complete rows: rows, retweets and their share."""
    rows = distinct_complete_rows(labels)
    return (
        rows.groupBy("sentiment")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(first_token_is_rt(tokenize(F.col("message")))).alias("retweets"),
        )
        .withColumn("share", (F.col("retweets") / F.col("rows")).cast("double"))
    )


def mention_counts_by_class(labels: DataFrame) -> DataFrame:
    """Mentions of each lower-cased handle per class, repeats in a message counted."""
    rows = distinct_complete_rows(labels)
    return (
        rows.select("sentiment", F.explode(mentions(F.col("message"))).alias("handle"))
        .groupBy("sentiment", "handle")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# --- jobs over a folder of tables -------------------------------------------------


def label_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_class_counts(read_labels(spark, data_dir))


def class_label_rows_job(spark: SparkSession, data_dir: str, code: int = 1) -> DataFrame:
    return class_label_rows(read_labels(spark, data_dir), code)


def conflicting_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_labels(read_labels(spark, data_dir))


def label_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_quality_report(read_labels(spark, data_dir))


def duplicate_message_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_message_groups(read_labels(spark, data_dir))


def label_agreement_by_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_agreement_by_text(read_labels(spark, data_dir))


def label_spot_check_job(spark: SparkSession, data_dir: str, seed: int = 42, n: int = 1) -> DataFrame:
    return label_spot_check(read_labels(spark, data_dir), seed, n)


def label_summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_summary_stats(read_labels(spark, data_dir))


def keyword_message_count_job(spark: SparkSession, data_dir: str, keyword: str = "climate") -> DataFrame:
    return keyword_message_count(read_labels(spark, data_dir), keyword)


def retweet_share_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweet_share_by_class(read_labels(spark, data_dir))


def mention_counts_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_counts_by_class(read_labels(spark, data_dir))


def export_tweet_ids_job(spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write every label row's id as a text line; return the lines as written."""
    path = path or fresh_dir(spark, "tweet-ids")
    export_tweet_ids(read_labels(spark, data_dir), path, mode)
    return spark.read.text(path).select(F.col("value").alias("tweetid_text"))


# --- reference SQL (DuckDB) for tests ---------------------------------------------

LABEL_CLASS_COUNTS_SQL = f"SELECT sentiment, count(*) AS n FROM ({DISTINCT_COMPLETE_ROWS_SQL}) GROUP BY sentiment"

CLASS_LABEL_ROWS_SQL = f"SELECT * FROM ({DISTINCT_COMPLETE_ROWS_SQL}) WHERE sentiment = 1"

CONFLICTING_LABELS_SQL = """
SELECT tweetid, CAST(list_sort(list_distinct(list(sentiment))) AS INTEGER[]) AS sentiments, count(*) AS label_rows
FROM stance_labels GROUP BY tweetid HAVING count(DISTINCT sentiment) >= 2
"""

LABEL_QUALITY_REPORT_SQL = r"""
SELECT count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT sentiment, message, tweetid FROM stance_labels)) AS repeat_rows,
  count(*) FILTER (WHERE sentiment IS NULL) AS null_sentiment,
  count(*) FILTER (WHERE message IS NULL) AS null_message,
  count(*) FILTER (WHERE regexp_full_match(message, '[\t-\r\x{1c}-\x{1f} \x{85}\p{Z}]*')) AS blank_message,
  count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment NOT IN (-1, 0, 1, 2)) AS bad_sentiment,
  (SELECT count(*) FROM (SELECT tweetid FROM stance_labels GROUP BY tweetid
                         HAVING count(DISTINCT sentiment) >= 2)) AS conflicting_ids
FROM stance_labels
"""

DUPLICATE_MESSAGE_GROUPS_SQL = """
SELECT message, count(DISTINCT tweetid) AS ids, count(DISTINCT sentiment) AS classes, count(*) AS rows
FROM stance_labels WHERE message IS NOT NULL GROUP BY message HAVING count(DISTINCT tweetid) >= 2
"""

LABEL_AGREEMENT_BY_TEXT_SQL = rf"""
WITH r AS (SELECT * FROM ({DISTINCT_COMPLETE_ROWS_SQL})
  WHERE NOT regexp_full_match(message, '[\t-\r\x{{1c}}-\x{{1f}} \x{{85}}\p{{Z}}]*') AND tweetid NOT IN (SELECT tweetid FROM ({CONFLICTING_LABELS_SQL}))),
i AS (SELECT *, count(*) OVER (PARTITION BY message) AS m, count(*) OVER (PARTITION BY message, sentiment) AS same FROM r)
SELECT CAST(sentiment AS INTEGER) AS sentiment, count(DISTINCT message) AS texts,
  count(DISTINCT message) FILTER (WHERE same = m) AS unanimous_texts, count(*) AS ids, avg((same - 1) / (m - 1)) AS agreement
FROM i WHERE m >= 2 GROUP BY sentiment
"""

LABEL_SPOT_CHECK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('42' || CAST(tweetid AS VARCHAR)), sentiment NULLS FIRST,
  message NULLS FIRST) AS INTEGER) AS pick, sentiment, message, tweetid
FROM stance_labels ORDER BY pick LIMIT 1
"""

LABEL_SUMMARY_STATS_SQL = """
SELECT 'sentiment' AS column_name, count(sentiment) AS n, avg(sentiment) AS mean, stddev_samp(sentiment) AS stddev,
  CAST(min(sentiment) AS VARCHAR) AS min_value, CAST(max(sentiment) AS VARCHAR) AS max_value FROM stance_labels
UNION ALL
SELECT 'message', count(message), NULL, NULL, min(message), max(message) FROM stance_labels
UNION ALL
SELECT 'tweetid', count(tweetid), NULL, NULL, CAST(min(tweetid) AS VARCHAR), CAST(max(tweetid) AS VARCHAR)
FROM stance_labels
"""

KEYWORD_MESSAGE_COUNT_SQL = """
SELECT 'climate' AS keyword, count(*) FILTER (WHERE contains(message, 'climate')) AS n FROM stance_labels
"""

RETWEET_SHARE_BY_CLASS_SQL = f"""
SELECT sentiment, count(*) AS rows,
  count(*) FILTER (WHERE coalesce(({TOKENS_SQL_EXPR})[1] = 'rt', false)) AS retweets,
  CAST(count(*) FILTER (WHERE coalesce(({TOKENS_SQL_EXPR})[1] = 'rt', false)) AS DOUBLE) / count(*) AS share
FROM ({DISTINCT_COMPLETE_ROWS_SQL}) GROUP BY sentiment
"""

MENTION_COUNTS_BY_CLASS_SQL = f"""
SELECT sentiment, lower(h) AS handle, count(*) AS n FROM (
  SELECT sentiment, unnest(regexp_extract_all(message, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1)) AS h
  FROM ({DISTINCT_COMPLETE_ROWS_SQL}))
GROUP BY ALL
"""

EXPORT_TWEET_IDS_SQL = "SELECT CAST(tweetid AS VARCHAR) AS tweetid_text FROM stance_labels"
