"""Archive unpacking and CSV / JSON Lines ingestion with quarantine."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
import zipfile

import pytest
from pyspark.sql import functions as F
from stancelens.sources.tables import read_archives

# Made-up label CSV: columns out of the usual order, quoted commas, doubled
# quotes, a line break inside a field, an 'NA' code, an empty id and an id in
# exponent form.
LABEL_CSV = (
    'tweetid,sentiment,message\r\n'
    '101,1,"plain, with comma"\r\n'
    '102,-1,"she said ""hoax"""\r\n'
    '103,2,"two\nlines"\r\n'
    '104,NA,NA\r\n'
    ',0,no id\r\n'
    '7.9e+17,1,exponent id\r\n'
    '99999999999999999999,1,too large\r\n'
    '105,3,bad code\r\n'
    '101,1,"plain, with comma"\r\n'
)

# Made-up post lines: escaped and raw non-ASCII text, a cut-off line, a line
# without id_str, a numeric id_str and an extra field.
TWEET_LINES = [
    json.dumps({"id_str": "201", "created_at": "Mon Oct 31 23:30:00 +0000 2016", "lang": "fr",
                "full_text": "café ☃", "user": {"id_str": "9", "screen_name": "a"},
                "entities": {"hashtags": [{"text": "Ice"}, {"text": "Ice"}]}, "retweet_count": 3}),
    '{"id_str": "202", "full_text": "café ☃", "user": {"id_str": "8", "screen_name": "b"}}',
    '{"id_str": "203", "full_text": "cut',
    '{"full_text": "no id"}',
    '{"id_str": 204, "full_text": "numeric id"}',
    "",
    '[1, 2]',
    # A repeated key, whose last value counts; text after the object; single quotes.
    '{"id_str": "205", "lang": "fr", "lang": "en", "user": {"id_str": "1", "id_str": "7"}, "x": {"y": 1, "y": 2}}',
    '{"id_str": "206"}, {"id_str": "207"}',
    "{'id_str': '208'}",
]


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def archives_df(spark):
    good = make_zip({
        "twitter_sentiment_data.csv": LABEL_CSV.encode(),
        "data_coll.jsonl": ("\n".join(TWEET_LINES) + "\n").encode(),
        "__MACOSX/._data_coll.jsonl": b"junk",
    })
    truncated = good[: len(good) // 2]
    t = dt.datetime(2020, 1, 1)
    rows = [
        ("landing/dt=2020-01-01/good.zip", t, len(good), good),
        ("landing/dt=2020-01-02/bad.zip", t, len(truncated), truncated),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, size_bytes long, content binary")


def test_plain_files_read_like_archive_members(spark, scratch):
    from stancelens.sources.files import read_labels_csv, read_tweets_jsonl

    import os

    os.makedirs(scratch + "/csv")
    with open(scratch + "/csv/labels.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(LABEL_CSV)
    labels = read_labels_csv(spark, scratch + "/csv")
    ok = sorted((r.sentiment, r.message, r.tweetid) for r in labels.where("reason IS NULL").collect())
    assert ok == sorted([
        (1, "plain, with comma", 101), (1, "plain, with comma", 101),
        (-1, 'she said "hoax"', 102), (2, "two\nlines", 103),
    ])
    assert labels.where("reason IS NOT NULL").count() == 5
    with open(scratch + "/csv/more.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("note,sentiment,tweetid,message\nx,0,301,other order\n")
    both = read_labels_csv(spark, scratch + "/csv").where("reason IS NULL")
    assert both.count() == 5 and both.where("tweetid = 301 AND message = 'other order' AND sentiment = 0").count() == 1
    os.makedirs(scratch + "/jsonl")
    with open(scratch + "/jsonl/posts.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(TWEET_LINES) + "\n")
    posts = read_tweets_jsonl(spark, scratch + "/jsonl")
    assert sorted(r.id_str for r in posts.where("reason IS NULL").collect()) == ["201", "202", "205"]
    assert posts.where("reason IS NOT NULL").count() == 6


def _python_members(spark, data_dir):
    for r in read_archives(spark, data_dir).collect():
        try:
            with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as z:
                yield r.path, {i.filename: z.read(i) for i in z.infolist()}
        except Exception:
            continue
