"""Estimated top hashtags hold their error bounds against exact counts."""

from __future__ import annotations

from collections import Counter

from stancelens.plans.enrich import enriched_from_tables
from stancelens.plans.hashtags import approx_top_hashtags, class_hashtags


def test_approx_top_hashtags_bounds(spark, sf001):
    enriched = enriched_from_tables(spark, sf001)
    uses = [(r.sentiment, r.hashtag) for r in class_hashtags(enriched).collect()]
    true = Counter(uses)
    per_class = Counter(s for s, _ in uses)
    eps = 0.001
    got = approx_top_hashtags(enriched).collect()
    by_class = {}
    for r in got:
        by_class.setdefault(r.sentiment, []).append(r)
    for c, rows in by_class.items():
        assert len(rows) <= 10
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        counts = sorted((n for (s, _), n in true.items() if s == c), reverse=True)
        tenth = counts[9] if len(counts) >= 10 else 0
        err = eps * per_class[c]
        for r in rows:
            assert abs(r.n - true[(c, r.hashtag)]) <= err
            assert true[(c, r.hashtag)] >= tenth - 2 * err
        returned = {r.hashtag for r in rows}
        for (s, h), n in true.items():
            if s == c and n > tenth + 2 * err:
                assert h in returned
