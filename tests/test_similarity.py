"""Near-duplicate pairs against an all-pairs Jaccard computation."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from stancelens.plans.cleaning import clean_tokens_from_tables
from stancelens.plans.similarity import candidate_sets, near_duplicate_messages, token_sets


def all_true_pairs(sets, threshold=0.8):
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        inter = len(sa & sb)
        j = inter / (len(sa) + len(sb) - inter)
        if j >= threshold:
            out[(a, b)] = j
    return out


def check(clean):
    sets = {r.tweetid: frozenset(r.tokens) for r in token_sets(clean).collect() if r.tweetid is not None}
    sets = {k: v for k, v in sets.items() if v}
    true = all_true_pairs(sets)
    rows = near_duplicate_messages(clean).collect()
    got = {(r.tweetid_a, r.tweetid_b): r.jaccard for r in rows}
    assert len(got) == len(rows), "a pair appears twice"
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert pair in true, f"{pair} is not a true pair"
        assert abs(j - true[pair]) < 1e-12
    if true:
        assert sum(1 for p in true if p in got) >= 0.9 * len(true)


def test_made_up_messages(spark):
    # Made-up messages: exact copies under new ids, one word more, and unrelated text.
    rows = [
        (1, 10, ["sea", "ice", "melts", "fast", "arctic"]),
        (1, 11, ["sea", "ice", "melts", "fast", "arctic"]),
        (0, 12, ["sea", "ice", "melts", "fast", "arctic", "now"]),
        (2, 13, ["carbon", "tax", "vote"]),
        (2, 13, ["tax"]),
        (-1, 14, ["hoax", "cold", "winter"]),
        (1, 15, []),
        (1, 16, ["sea", "ice", "melts", "fast", "arctic"]),
    ]
    clean = spark.createDataFrame(rows, "sentiment int, tweetid long, tokens_clean array<string>")
    check(clean)
    got = {(r.tweetid_a, r.tweetid_b) for r in near_duplicate_messages(clean).collect()}
    assert (10, 11) in got and (10, 12) in got and (11, 16) in got and (13, 14) not in got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tables(spark, which, request):
    data_dir = request.getfixturevalue(which)
    check(clean_tokens_from_tables(spark, data_dir))


def test_unlike_sets_that_share_words_are_never_stored_as_pairs(spark):
    # Made-up messages on one subject: eight common words and three of their own, so half the words of any two are alike.
    common = [f"common{i}" for i in range(8)]
    rows = [([*common, f"a{i}", f"b{i}", f"c{i}"],) for i in range(600)] + [([*common, "a1", "b1", "c1", "new"],)]
    sets = spark.createDataFrame(rows, "tokens array<string>").withColumn("set_id", F.struct(F.xxhash64("tokens").alias("h1"), F.hash("tokens").cast("long").alias("h2")))
    assert 1 <= candidate_sets(sets, 0.8, 18, 7).count() <= 0.01 * len(rows) * (len(rows) - 1) / 2


def test_all_pairs_of_a_text_with_very_many_copies(spark):
    # Made-up ids: one text under 2,500 of them and a near copy under two.
    rows = [(1, i, ["sea", "ice", "melts", "fast", "arctic", *(["now"] if i < 2 else [])]) for i in range(2502)]
    found = near_duplicate_messages(spark.createDataFrame(rows, "sentiment int, tweetid long, tokens_clean array<string>"))
    counts = {round(r.jaccard, 6): (r.n, r.pairs) for r in found.groupBy("jaccard").agg(F.count("*").alias("n"), F.count_distinct("tweetid_a", "tweetid_b").alias("pairs")).collect()}
    assert counts == {1.0: (2500 * 2499 // 2 + 1,) * 2, round(5 / 6, 6): (5000, 5000)}
