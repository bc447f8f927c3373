"""Removing accounts takes their posts out of every stored table and nothing else."""

from __future__ import annotations

import pytest

from stancelens.plans import removal
from stancelens.plans.cleaning import read_clean_tokens


@pytest.fixture()
def stored(spark):
    # Made-up posts: 1 by a (fetched twice), 2 by b and a, 3 by c, one without a valid id by a, one without an author.
    tweets = [("1", "a", 1), ("1", "a", 1), ("2", "b", 1), ("2", "a", 2), ("3", "c", 1), ("x", "a", 1), ("4", None, 1)]
    retweets = [(10, 1, "c"), (11, 1, "a"), (11, 1, "a"), (12, 3, "a"), (13, 3, None), (14, 3, "c")]
    labels = [(1, 1), (1, 2), (3, 1), (9, 0)]
    frame = spark.createDataFrame
    posts = frame(tweets, "id_str string, name string, fetched_at int").selectExpr("id_str", "named_struct('id_str', name) AS user", "fetched_at")
    return removal.Collection(
        posts,
        frame(labels, "tweetid long, sentiment int"),
        frame(retweets, "retweetid long, sourceid long, name string").selectExpr("retweetid", "sourceid", "named_struct('id_str', name) AS user"),
        posts.dropDuplicates(["id_str"]),
        frame([(i, s, ["word"]) for i, s in labels], "tweetid long, sentiment int, tokens_clean array<string>"),
    )


def read_back(spark, out):
    tables = [spark.read.parquet(f"{out}/{name}") for name in ("tweets", "stance_labels", "retweets", "enrich_tweets")]
    return removal.Collection(*tables, read_clean_tokens(spark, f"{out}/clean_label_messages"))


def test_posts_of_listed_accounts_go_everywhere(spark, stored, scratch):
    accounts = spark.createDataFrame([("a",), ("a",), ("unknown",), (None,)], "account_id string")
    receipt = removal.forget_accounts(spark, stored, accounts, scratch + "/first")
    assert {tuple(r) for r in receipt.collect()} == {("a", 5, 2, 3, 3), ("unknown", 0, 0, 0, 0)}
    left = read_back(spark, scratch + "/first")
    assert sorted(r.id_str for r in left.tweets.collect()) == sorted(r.id_str for r in left.enriched.collect()) == ["3", "4"]
    assert sorted(r.retweetid for r in left.retweets.collect()) == [13, 14]
    assert sorted(r.tweetid for r in left.labels.collect()) == sorted(r.tweetid for r in left.clean_tokens.collect()) == [3, 9]
    again = removal.forget_accounts(spark, left, accounts, scratch + "/second")
    assert {tuple(r) for r in again.collect()} == {("a", 0, 0, 0, 0), ("unknown", 0, 0, 0, 0)}


def test_a_stopped_removal_is_completed(spark, stored, scratch, monkeypatch):
    accounts = spark.createDataFrame([("a",)], "account_id string")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(removal, "write_clean_json", stop)
        with pytest.raises(RuntimeError):
            removal.forget_accounts(spark, stored, accounts, scratch + "/out")
    receipt = removal.forget_accounts(spark, stored, accounts, scratch + "/out")
    assert [tuple(r) for r in receipt.collect()] == [("a", 5, 2, 3, 3)]
    assert read_back(spark, scratch + "/out").clean_tokens.count() == 2
