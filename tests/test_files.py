"""Label CSV files are bound by header name."""

from __future__ import annotations

import os

from stancelens.sources.files import read_labels_csv


def write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_columns_in_any_order(spark, scratch):
    write(scratch, "a.csv", "tweetid,message,sentiment\n12,\"ice, sea\",1\n")
    r = read_labels_csv(spark, scratch).first()
    assert (r.sentiment, r.message, r.tweetid, r.reason) == (1, "ice, sea", 12, None)


def test_each_file_is_bound_by_its_own_header(spark, scratch):
    write(scratch, "a.csv", "sentiment,message,tweetid\n1,ice,2\n")
    write(scratch, "b +c%20.csv", "tweetid,message,sentiment\n3,sea,-1\n")
    write(scratch, "d.csv", "sentiment,message,tweetid\n0,wind,4\n")
    write(scratch, "empty.csv", "")
    rows = read_labels_csv(spark, scratch).collect()
    assert sorted((r.sentiment, r.message, r.tweetid, r.reason) for r in rows) == [(-1, "sea", 3, None), (0, "wind", 4, None), (1, "ice", 2, None)]
