"""The whole analysis as one resumable job: enriched table, then every report.

Each output is stored under ``<out>/<name>``. An output whose folder already
holds Spark's success marker is finished and is not written again, so a
rerun after a stop only produces what is missing; since every output is a
pure function of the input tables, the stored set equals one uninterrupted
run. The enriched table is stored first and the post reports read it back,
so a stop after it never recomputes the enrichment.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.plans import hashtags, timeseries, tweets, words
from stancelens.plans.cleaning import clean_label_messages, read_clean_tokens, stop_words_from_tables
from stancelens.plans.enrich import enrich_tweets, write_enriched
from stancelens.session import fresh_dir, join_path
from stancelens.sources.schemas import ENRICHED
from stancelens.sources.tables import read_labels, read_tweets
from stancelens.sources.writers import table_exists, write_clean_json

# Reports over the stored enriched table, in the order they are written.
POST_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sentiment_class_report": tweets.sentiment_class_report,
    "top_hashtags_by_class": hashtags.top_hashtags_by_class,
    "monthly_class_series": timeseries.monthly_class_series,
    "daily_class_series": timeseries.daily_class_series,
    "monthly_class_series_wide": lambda e: timeseries.pivot_series(timeseries.monthly_class_series(e), "month"),
    "daily_class_series_wide": lambda e: timeseries.pivot_series(timeseries.daily_class_series(e), "day"),
}

OUTPUTS = ["enrich_tweets", *POST_REPORTS, "clean_label_messages", "top_words_by_class", "word_chart_table"]


def _store(df: DataFrame, path: str) -> None:
    if not table_exists(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)


def run_full_analysis(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Store every output under ``out`` (skipping finished ones); return ``output, rows``."""
    enriched_path = join_path(out, "enrich_tweets")
    write_enriched(enrich_tweets(read_tweets(spark, data_dir), read_labels(spark, data_dir)), enriched_path)
    enriched = spark.read.schema(ENRICHED).parquet(enriched_path)
    for name, report in POST_REPORTS.items():
        _store(report(enriched), join_path(out, name))

    clean_path = join_path(out, "clean_label_messages")
    if not table_exists(spark, clean_path):
        stop = stop_words_from_tables(spark, data_dir)
        write_clean_json(clean_label_messages(read_labels(spark, data_dir), stop), clean_path, mode="overwrite")
    clean = read_clean_tokens(spark, clean_path)
    top_path = join_path(out, "top_words_by_class")
    _store(words.top_words_by_class(words.word_counts_by_class(clean)), top_path)
    _store(words.word_chart_table(spark.read.parquet(top_path)), join_path(out, "word_chart_table"))
    return stored_row_counts(spark, out)


def stored_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """``output, rows``: the number of rows stored for each output under ``out``."""

    def rows_of(name: str) -> DataFrame:
        path = join_path(out, name)
        df = read_clean_tokens(spark, path) if name == "clean_label_messages" else spark.read.parquet(path)
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")

    return reduce(DataFrame.unionByName, [rows_of(n) for n in OUTPUTS])


def full_analysis_run_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run (or resume, when ``out`` is given again) the whole analysis."""
    return run_full_analysis(spark, data_dir, out or fresh_dir(spark, "analysis"))
