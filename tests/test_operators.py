"""Operators that keep frequent keys balanced give the same results as plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import pytest

from stancelens.operators.medians import exact_medians
from stancelens.operators.skew import attach_by_key


@pytest.mark.parametrize("width", [1, 7, 1 << 20])
def test_exact_medians_equal_sorted_lists(spark, width):
    pick = random.Random(1)
    rows = [(pick.choice(["a", "a", "a", None]), "x", pick.choice([0, 0, 5, -3, pick.randrange(-50, 10**6)])) for _ in range(2001)]
    rows += [("even", "x", 1), ("even", "x", 4), ("one", None, 7), ("none", "x", None)]
    groups = defaultdict(list)
    for *key, value in rows:
        if value is not None:
            groups[tuple(key)].append(value)
    found = exact_medians(spark.createDataFrame(rows, "k string, l string, v long"), ["k", "l"], "v", width).collect()
    assert {(r.k, r.l): r.median for r in found} == {k: median(v) for k, v in groups.items()} and len(found) == len(groups)


@pytest.mark.parametrize("frequent", [2, 5, 1000])
def test_facts_reach_rows_of_frequent_and_rare_keys(spark, frequent):
    keys = [1] * 50 + [2] * 20 + [None] * 10 + [3, 4, 5]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, row long")
    facts = {1: "one", 3: "three", 4: None, 9: "nine"}
    found = attach_by_key(rows, spark.createDataFrame(list(facts.items()), "k long, fact string"), "k", "row", frequent)
    assert sorted((r.row, r.fact) for r in found.collect()) == [(i, facts.get(k)) for i, k in enumerate(keys)]
