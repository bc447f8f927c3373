"""Fixed schemas of the library's tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER = StructType([StructField("id_str", StringType()), StructField("screen_name", StringType())])
HASHTAG = StructType([StructField("text", StringType())])
ENTITIES = StructType([StructField("hashtags", ArrayType(HASHTAG))])

# A post document as delivered in JSON Lines (no fetch time).
TWEET_DOCUMENT = StructType(
    [
        StructField("id_str", StringType()),
        StructField("created_at", StringType()),
        StructField("lang", StringType()),
        StructField("full_text", StringType()),
        StructField("user", USER),
        StructField("entities", ENTITIES),
    ]
)

# The hydrated post table: documents plus the time they were fetched.
TWEETS = StructType([*TWEET_DOCUMENT.fields, StructField("fetched_at", TimestampType())])

TWEET_COLUMNS = [f.name for f in TWEETS.fields]

# Enriched posts: one row per id with stance and calendar day.
ENRICHED = StructType(
    [*TWEETS.fields, StructField("sentiment", IntegerType()), StructField("date", DateType())]
)

LABELS = StructType(
    [
        StructField("sentiment", IntegerType()),
        StructField("message", StringType()),
        StructField("tweetid", LongType()),
    ]
)

CLEAN_TOKENS = StructType(
    [
        StructField("sentiment", IntegerType()),
        StructField("tweetid", LongType()),
        StructField("tokens_clean", ArrayType(StringType())),
    ]
)

ARCHIVES = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("content", BinaryType()),
    ]
)

ARCHIVE_MEMBERS = StructType(
    [
        StructField("archive", StringType()),
        StructField("member", StringType()),
        StructField("content", BinaryType()),
        StructField("error", StringType()),
    ]
)
