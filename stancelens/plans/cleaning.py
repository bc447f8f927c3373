"""Cleaning label messages into tokens, and the reports on the token table.

Stages, in order: drop exact repeat rows, drop rows with a NULL column,
tokenise, drop retweets (first token exactly 'rt', judged before stop-word
removal), remove stop words, remove empty and entity tokens, drop rows left
without tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.functions.text import (
    first_token_is_not_rt,
    remove_stop_words,
    strip_entity_tokens,
    tokenize,
)
from stancelens.session import fresh_dir
from stancelens.sources.schemas import CLEAN_TOKENS
from stancelens.sources.tables import (
    MAX_INLINE_STOP_WORDS,
    read_labels,
    read_stop_words_table,
    stop_word_list,
)
from stancelens.sources.writers import write_clean_json


def distinct_label_rows(labels: DataFrame) -> DataFrame:
    """Label rows with exact repeats removed (NULL equals NULL)."""
    return labels.select("sentiment", "message", "tweetid").distinct()


def complete_label_rows(labels: DataFrame) -> DataFrame:
    """Label rows with a value in every column; repeats kept."""
    return labels.select("sentiment", "message", "tweetid").na.drop("any")


def distinct_complete_rows(labels: DataFrame) -> DataFrame:
    """Distinct label rows without a NULL column (the first cleaning stage)."""
    return complete_label_rows(labels).distinct()


def message_tokens(labels: DataFrame) -> DataFrame:
    """``sentiment, tweetid, tokens`` for every label row, repeats kept."""
    return labels.select("sentiment", "tweetid", tokenize(F.col("message")).alias("tokens"))


class StopWords:
    """A stop list, inlined into plans as a literal hash set.

    Raises ``ValueError`` for a list of more than ``limit`` words, which no
    language has and which would not fit into a plan.
    """

    def __init__(self, table: DataFrame, limit: int = MAX_INLINE_STOP_WORDS):
        self.words: list[str] = stop_word_list(table, limit)


def remove_stop_words_from(df: DataFrame, tokens: str, stop: StopWords, out: str) -> DataFrame:
    """Add column ``out`` = ``tokens`` without stop words (order and repeats kept)."""
    return df.withColumn(out, remove_stop_words(F.col(tokens), stop.words))


def message_tokens_no_stop_words(labels: DataFrame, stop: StopWords) -> DataFrame:
    """``message_tokens`` with stop words removed; empty tokens stay."""
    return remove_stop_words_from(message_tokens(labels), "tokens", stop, "_t").select(
        "sentiment", "tweetid", F.col("_t").alias("tokens")
    )


def entity_free_tokens(labels: DataFrame, stop: StopWords) -> DataFrame:
    """Tokens without stop words, empty tokens, mentions, hashtags and links.

    One row per label row with a message, repeats kept; the result may be empty.
    """
    rows = message_tokens(labels.where(F.col("message").isNotNull()))
    rows = remove_stop_words_from(rows, "tokens", stop, "_t")
    return rows.select("sentiment", "tweetid", strip_entity_tokens(F.col("_t")).alias("tokens"))


def non_retweet_labels(labels: DataFrame) -> DataFrame:
    """Distinct complete label rows whose first token exists and is not 'rt'."""
    rows = distinct_complete_rows(labels)
    return rows.where(first_token_is_not_rt(tokenize(F.col("message"))))


def clean_label_messages(labels: DataFrame, stop: StopWords) -> DataFrame:
    """``sentiment, tweetid, tokens_clean``: one row per kept label row.

    The retweet test is applied before stop-word removal, on the raw tokens;
    the entity filter then runs on the stop-word-free tokens. Every stage is a
    native expression, so the whole chain is a single scan after the
    de-duplicating shuffle.
    """
    rows = distinct_complete_rows(labels).withColumn("_tok", tokenize(F.col("message")))
    rows = rows.where(first_token_is_not_rt(F.col("_tok")))
    rows = remove_stop_words_from(rows, "_tok", stop, "_nostop")
    rows = rows.withColumn("tokens_clean", strip_entity_tokens(F.col("_nostop")))
    return rows.where(F.size(F.col("tokens_clean")) > 0).select("sentiment", "tweetid", "tokens_clean")


def cleaning_funnel(labels: DataFrame, stop: StopWords) -> DataFrame:
    """One row: rows left after each cleaning stage.

    A single grouping on all columns yields both the input count (sum of
    multiplicities) and the distinct rows; the later stages are conditional
    counts over those distinct rows.
    """
    groups = labels.groupBy("sentiment", "message", "tweetid").agg(F.count(F.lit(1)).alias("_m"))
    complete = F.col("sentiment").isNotNull() & F.col("message").isNotNull() & F.col("tweetid").isNotNull()
    g = groups.withColumn("_complete", complete).withColumn("_tok", tokenize(F.col("message")))
    g = g.withColumn("_not_rt", F.col("_complete") & first_token_is_not_rt(F.col("_tok")))
    g = remove_stop_words_from(g, "_tok", stop, "_nostop")
    g = g.withColumn("_clean", F.col("_not_rt") & (F.size(strip_entity_tokens(F.col("_nostop"))) > 0))
    return g.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("rows_in"),
        F.count_if(F.col("_complete")).alias("rows_complete"),
        F.count_if(F.col("_not_rt")).alias("rows_not_retweet"),
        F.count_if(F.col("_clean")).alias("rows_clean"),
    )


def token_length_stats_by_class(clean: DataFrame) -> DataFrame:
    """Per class: messages, total tokens, mean, smallest and largest token count."""
    n = F.size(F.col("tokens_clean"))
    return clean.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(n).cast("long").alias("tokens"),
        (F.sum(n) / F.count(F.lit(1))).cast("double").alias("mean_tokens"),
        F.min(n).cast("int").alias("min_tokens"),
        F.max(n).cast("int").alias("max_tokens"),
    )


def approx_token_count_quantiles(clean: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per class and q, a token count whose rank lies within 1% of q.

    ``percentile_approx`` keeps a bounded-size sketch per class and returns an
    observed value with relative rank error 1 / ``accuracy``.
    """
    n = F.size(F.col("tokens_clean"))
    per_class = clean.groupBy("sentiment").agg(
        F.percentile_approx(n, list(qs), accuracy).alias("_qs")
    )
    return per_class.select(
        "sentiment",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_qs").alias("tokens"))).alias("_z"),
    ).select("sentiment", F.col("_z.q").cast("double").alias("q"), F.col("_z.tokens").cast("int").alias("tokens"))


def stratified_label_sample(clean: DataFrame, fractions: dict | None = None, seed: int = 7) -> DataFrame:
    """Keep each row independently with its class's probability.

    The keep decision is a hash of the seed and the row's own values mapped to
    [0, 1), so it is the same on any cluster and any partitioning; nothing is
    collected and no shuffle is needed.
    """
    fractions = fractions or {-1: 0.1, 0: 0.1, 1: 0.1, 2: 0.1}
    frac = F.lit(None).cast("double")
    for code, f in fractions.items():
        frac = F.when(F.col("sentiment") == F.lit(code), F.lit(float(f))).otherwise(frac)
    h = F.xxhash64(F.lit(seed), F.col("sentiment"), F.col("tweetid"), F.col("tokens_clean"))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return clean.where(u < frac)


# --- jobs over a folder of tables -------------------------------------------------


def stop_words_from_tables(spark: SparkSession, data_dir: str) -> StopWords:
    return StopWords(read_stop_words_table(spark, data_dir))


def clean_tokens_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned token table computed from ``stance_labels`` and ``stop_words``."""
    return clean_label_messages(read_labels(spark, data_dir), stop_words_from_tables(spark, data_dir))


def save_clean_tokens(clean: DataFrame, path: str, files: int = 20, mode: str = "errorifexists") -> DataFrame:
    """Write the token table as JSON Lines and read it back with its schema."""
    write_clean_json(clean, path, files, mode)
    return read_clean_tokens(clean.sparkSession, path)


def read_clean_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved JSON Lines token table with its fixed schema.

    Only the part files are read (success markers and other side files are
    not rows); 18-digit ids parse exactly as ``bigint``.
    """
    return spark.read.schema(CLEAN_TOKENS).option("pathGlobFilter", "part-*").json(path)


def clean_label_messages_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean all label messages, save them as 20 JSON Lines files, return the saved rows."""
    path = path or fresh_dir(spark, "clean-tokens")
    return save_clean_tokens(clean_tokens_from_tables(spark, data_dir), path)


def distinct_label_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_label_rows(read_labels(spark, data_dir))


def complete_label_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_label_rows(read_labels(spark, data_dir))


def message_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_tokens(read_labels(spark, data_dir))


def message_tokens_no_stop_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_tokens_no_stop_words(read_labels(spark, data_dir), stop_words_from_tables(spark, data_dir))


def entity_free_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_free_tokens(read_labels(spark, data_dir), stop_words_from_tables(spark, data_dir))


def non_retweet_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_retweet_labels(read_labels(spark, data_dir))


def cleaning_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_funnel(read_labels(spark, data_dir), stop_words_from_tables(spark, data_dir))


def token_length_stats_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_length_stats_by_class(clean_tokens_from_tables(spark, data_dir))


def approx_token_count_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_token_count_quantiles(clean_tokens_from_tables(spark, data_dir))


def stratified_label_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_label_sample(clean_tokens_from_tables(spark, data_dir))


# --- reference SQL (DuckDB) for tests ---------------------------------------------

# Tokens of a message (SQL expression over column message).
TOKENS_SQL_EXPR = r"""CASE WHEN message IS NULL THEN NULL
  WHEN length(message) > 0 AND regexp_full_match(message, '[ \t\n\x0B\f\r]+') THEN CAST([] AS VARCHAR[])
  ELSE string_split_regex(regexp_replace(lower(message), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END"""

# Mention, hashtag or link anywhere in a token, in RE2 syntax.
ENTITY_RE2 = r'@[0-z]|#[A-Za-z0-9_]|(https?://|www\.)[^\t-\r\x{1c}-\x{1f} \x{85}\p{Z}<>"]'

STOP_LIST_SQL = "(SELECT list(word) AS sw FROM stop_words)"

MESSAGE_TOKENS_SQL = f"SELECT sentiment, tweetid, {TOKENS_SQL_EXPR} AS tokens FROM stance_labels"

MESSAGE_TOKENS_NO_STOP_WORDS_SQL = f"""
SELECT sentiment, tweetid, list_filter(tokens, lambda t: NOT list_contains(sw, lower(t))) AS tokens
FROM ({MESSAGE_TOKENS_SQL}), {STOP_LIST_SQL}
"""

ENTITY_FREE_TOKENS_SQL = f"""
SELECT sentiment, tweetid,
  list_filter(list_filter(tokens, lambda t: NOT list_contains(sw, lower(t))),
              lambda t: t <> '' AND NOT regexp_matches(t, '{ENTITY_RE2}')) AS tokens
FROM (SELECT sentiment, tweetid, {TOKENS_SQL_EXPR} AS tokens FROM stance_labels WHERE message IS NOT NULL),
  {STOP_LIST_SQL}
"""

DISTINCT_LABEL_ROWS_SQL = "SELECT DISTINCT sentiment, message, tweetid FROM stance_labels"

COMPLETE_LABEL_ROWS_SQL = """
SELECT sentiment, message, tweetid FROM stance_labels
WHERE sentiment IS NOT NULL AND message IS NOT NULL AND tweetid IS NOT NULL
"""

DISTINCT_COMPLETE_ROWS_SQL = f"SELECT DISTINCT * FROM ({COMPLETE_LABEL_ROWS_SQL})"

NON_RETWEET_LABELS_SQL = f"""
SELECT sentiment, message, tweetid FROM ({DISTINCT_COMPLETE_ROWS_SQL})
WHERE coalesce(({TOKENS_SQL_EXPR})[1] <> 'rt', false)
"""

CLEAN_LABEL_MESSAGES_SQL = f"""
SELECT sentiment, tweetid, tokens_clean FROM (
  SELECT sentiment, tweetid,
    list_filter(list_filter(tok, lambda t: NOT list_contains(sw, lower(t))),
                lambda t: t <> '' AND NOT regexp_matches(t, '{ENTITY_RE2}')) AS tokens_clean
  FROM (SELECT sentiment, tweetid, {TOKENS_SQL_EXPR} AS tok FROM ({DISTINCT_COMPLETE_ROWS_SQL})), {STOP_LIST_SQL}
  WHERE coalesce(tok[1] <> 'rt', false))
WHERE len(tokens_clean) > 0
"""

CLEANING_FUNNEL_SQL = f"""
SELECT (SELECT count(*) FROM stance_labels) AS rows_in,
  (SELECT count(*) FROM ({DISTINCT_COMPLETE_ROWS_SQL})) AS rows_complete,
  (SELECT count(*) FROM ({NON_RETWEET_LABELS_SQL})) AS rows_not_retweet,
  (SELECT count(*) FROM ({CLEAN_LABEL_MESSAGES_SQL})) AS rows_clean
"""

TOKEN_LENGTH_STATS_BY_CLASS_SQL = f"""
SELECT sentiment, count(*) AS messages, CAST(sum(len(tokens_clean)) AS BIGINT) AS tokens,
  CAST(sum(len(tokens_clean)) AS DOUBLE) / count(*) AS mean_tokens,
  CAST(min(len(tokens_clean)) AS INTEGER) AS min_tokens, CAST(max(len(tokens_clean)) AS INTEGER) AS max_tokens
FROM ({CLEAN_LABEL_MESSAGES_SQL}) GROUP BY sentiment
"""
