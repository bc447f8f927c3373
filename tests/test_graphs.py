"""Graph operators against brute-force versions: PageRank and connected components."""

from __future__ import annotations

import numpy as np
import pytest

from stancelens.operators.graph import connected_components, pagerank
from stancelens.plans.graphs import hashtag_communities, retweet_edges, retweet_influence_rank
from stancelens.plans.hashtags import hashtag_cooccurrence_pairs, latest_posts
from stancelens.sources.tables import read_tweets


def power_iteration(edges, damping=0.85):
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out_w = np.zeros(n)
    m = np.zeros((n, n))
    for a, _, w in edges:
        out_w[idx[a]] += w
    for a, b, w in edges:
        m[idx[b], idx[a]] += w / out_w[idx[a]]
    s = np.full(n, 1.0 / n)
    for _ in range(5000):
        d = s[out_w == 0].sum()
        s2 = (1 - damping) / n + damping * (m @ s + d / n)
        if np.abs(s2 - s).sum() < 1e-15:
            return dict(zip(nodes, s2))
        s = s2
    return dict(zip(nodes, s))


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_pagerank_matches_power_iteration(spark):
    # Small weighted graph with a repeated edge, a dangling node (d) and a sink cycle.
    edges = [("a", "b", 1), ("a", "c", 2), ("b", "c", 1), ("c", "a", 1), ("c", "d", 3), ("e", "c", 1), ("a", "b", 2)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.score for r in pagerank(df).collect()}
    want = power_iteration(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-12
    for v in want:
        assert abs(got[v] - want[v]) < 1e-9


def test_retweet_influence_rank_on_tables(spark, sf001):
    posts = latest_posts(read_tweets(spark, sf001))
    edges = [(r.src, r.dst, r.weight) for r in retweet_edges(posts).collect()]
    want = power_iteration(edges)
    got = retweet_influence_rank(posts).collect()
    assert len(got) == len(want)
    for r in got:
        assert abs(r.score - want[r.account]) <= 1e-9 * max(1.0, want[r.account] * 1e3)
    order = sorted(got, key=lambda r: (-r.score, r.account))
    assert [r.rank for r in order] == list(range(1, len(got) + 1))


def test_connected_components_matches_union_find(spark):
    pairs = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 3), (8, 9), (9, 10), (10, 8)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(pairs)


def test_hashtag_communities_on_tables(spark, sf001):
    posts = latest_posts(read_tweets(spark, sf001))
    pairs = hashtag_cooccurrence_pairs(posts)
    strong = [(r.tag_a, r.tag_b) for r in pairs.where("tweets >= 3").collect()]
    comp = union_find(strong)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.hashtag: (r.component, r.size) for r in hashtag_communities(pairs).collect()}
    assert got == {h: (c, sizes[c]) for h, c in comp.items()}


def test_global_row_number_is_a_total_order(spark):
    from pyspark.sql import functions as F

    from stancelens.operators.topk import global_row_number

    # Made-up scores with many ties on the score, spread over several partitions.
    rows = [(f"k{i:04d}", float(i % 7)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, score double").repartition(9)
    got = {r.key: r.rank for r in global_row_number(df, [F.desc("score"), F.asc("key")]).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_pagerank_raises_when_steps_run_out(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("c", "b", 1)], "src string, dst string, weight long")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=5)
