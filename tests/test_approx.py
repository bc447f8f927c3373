"""Estimating, sampling and serialising reports against exact Python computations."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from stancelens.plans import cleaning, labels, tweets, words
from stancelens.plans.cleaning import clean_tokens_from_tables
from stancelens.plans.enrich import enriched_from_tables
from stancelens.sources.tables import read_labels


def test_approx_distinct_authors_within_error(spark, sf001):
    enriched = enriched_from_tables(spark, sf001)
    exact = {}
    for r in enriched.select("sentiment", F.col("user.id_str").alias("a")).distinct().collect():
        if r.a is not None:
            exact[r.sentiment] = exact.get(r.sentiment, 0) + 1
    for r in tweets.approx_distinct_authors_by_class(enriched).collect():
        assert abs(r.authors - exact.get(r.sentiment, 0)) <= max(2, 0.05 * exact.get(r.sentiment, 0))


def test_token_count_quantiles_rank_error(spark, sf001):
    clean = clean_tokens_from_tables(spark, sf001)
    lengths = {}
    for r in clean.select("sentiment", F.size("tokens_clean").alias("n")).collect():
        lengths.setdefault(r.sentiment, []).append(r.n)
    for r in cleaning.approx_token_count_quantiles(clean).collect():
        xs = lengths[r.sentiment]
        at_most = sum(1 for x in xs if x <= r.tokens) / len(xs)
        below = sum(1 for x in xs if x < r.tokens) / len(xs)
        assert r.tokens in xs
        assert at_most >= r.q - 0.01 and below <= r.q + 0.01


def test_stratified_sample_is_repeatable_subset_with_fractions(spark, sf001):
    clean = clean_tokens_from_tables(spark, sf001)
    fractions = {-1: 0.5, 0: 0.2, 1: 0.1, 2: 0.3}
    a = cleaning.stratified_label_sample(clean, fractions, seed=3)
    b = cleaning.stratified_label_sample(clean.repartition(5), fractions, seed=3)
    def key(r):
        return (r.sentiment, r.tweetid, tuple(r.tokens_clean))

    ra, rb = Counter(map(key, a.collect())), Counter(map(key, b.collect()))
    assert ra == rb
    everything = Counter(map(key, clean.collect()))
    assert not (ra - everything)
    per_class = Counter(s for s, _, _ in everything.elements())
    kept = Counter(s for s, _, _ in ra.elements())
    for c, f in fractions.items():
        n = per_class[c]
        assert abs(kept[c] - f * n) <= 4 * (n * f * (1 - f)) ** 0.5 + 1


def test_top_words_json_parses_back_to_the_ranking(spark, sf001):
    top = words.top_words_by_class_job(spark, sf001)
    got = {}
    for r in words.top_words_json(top).collect():
        got[r.sentiment] = [tuple(p) for p in json.loads(r.ranking)]
    want = {}
    for r in sorted(top.collect(), key=lambda r: (r.sentiment, r.rank)):
        want.setdefault(r.sentiment, []).append((r.word, r.n))
    assert got == want


def test_export_tweet_ids_writes_every_label_row(spark, sf001, scratch):
    lines = labels.export_tweet_ids_job(spark, sf001, scratch + "/ids")
    want = Counter(str(r.tweetid) for r in read_labels(spark, sf001).collect())
    assert Counter(r.tweetid_text for r in lines.collect()) == want
