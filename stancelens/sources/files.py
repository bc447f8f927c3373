"""Readers for label CSV files and post JSON Lines files that are not inside archives.

Both are Spark's own file sources, so a folder of many files is read by many
tasks; the typing and validation are the same expressions archive ingestion
uses, so a record is accepted or quarantined the same way either path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.plans.ingest import validate_json_lines, validate_label_records
from stancelens.sources.schemas import TWEET_DOCUMENT


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, value``: the first line of every text file at ``path``; empty files have none."""
    # Spark names files as URLs do; "+" stands for itself there, unlike in forms.
    file = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path).select(
        file.alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("place"),
    )
    return lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("value"))


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Validated label records of headed CSV files: raw fields, typed fields and ``reason``.

    Columns are bound by the header of each file, so files may differ in their
    columns and order. Quoted fields may hold commas, doubled
    quotes and line breaks (multi-line records), and the text ``NA`` stays
    text. Accepted rows are those with ``reason`` NULL.
    """
    # One read per different header; the driver gets these and the names of their files.
    headers = first_lines(spark, path).groupBy("value").agg(F.collect_list("file").alias("files")).collect()
    if not headers:
        return validate_label_records(spark.createDataFrame([], "archive string, raw_sentiment string, message string, raw_tweetid string"))
    return validate_label_records(reduce(DataFrame.unionByName, [_same_header_records(spark, files) for _, files in headers]))


def _same_header_records(spark: SparkSession, files: list[str]) -> DataFrame:
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(files)
    )
    fields = {c.strip(): c for c in raw.columns}

    def field(name: str):
        return F.coalesce(F.col(f"`{fields[name]}`"), F.lit("")) if name in fields else F.lit("")

    return raw.select(
        F.input_file_name().alias("archive"),
        field("sentiment").alias("raw_sentiment"),
        field("message").alias("message"),
        field("tweetid").alias("raw_tweetid"),
    )


def read_tweets_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Post documents of JSON Lines files with the fixed nested schema, plus ``reason``.

    Every non-empty line is kept with its file; lines that are not one
    complete JSON object, or lack a decimal ``id_str``, get a reason and no
    document. Accepted rows are those with ``reason`` NULL.
    """
    lines = spark.read.text(path).where(F.length("value") > 0)
    lines = lines.select(F.input_file_name().alias("archive"), F.col("value").alias("line"))
    v = validate_json_lines(lines)
    return v.select(
        *[F.col("_doc." + f.name).alias(f.name) for f in TWEET_DOCUMENT.fields], "archive", "line", "reason"
    )
