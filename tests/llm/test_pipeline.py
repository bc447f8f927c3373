"""Each stage of the corpus pipeline does its own work and leaves everything else alone."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline as pipeline
from stancelens.llm import near_duplicates
from tests.llm.test_corpus_operations import prose

# Columns that bear the names of the stages' own results.
SCHEMA = "doc_id long, text string, source string, shard int, slot string, accepted string, flags int, size int, target string, n_words int, matches int, text_key int, others int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "mine", "x", 2, 3, "y", 4, 5, 6, 7) for i, t, s in rows], SCHEMA)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def alike(a, b) -> bool:
    return bool(a) and len(a & b) >= 0.8 * len(a | b)


def test_a_chain_of_small_edits_keeps_texts_that_differ(spark):
    words, chain = prose(40, 200).split(), []
    for i in range(30):
        words[i * 6] = f"edit{i}"
        chain.append(" ".join(words))
    rows = [(i, t, "a") for i, t in enumerate(chain)] + [(100, chain[3], "a"), (3, chain[3], "a"), (None, chain[3], "b"), (101, None, "a"), (102, "", "b"), (103, "one", "b")]
    docs = documents(spark, rows)
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.schema == docs.schema
    left = [(r.doc_id, shingle_set(r.text)) for r in kept.collect()]
    ids = [i for i, _ in left]
    assert {None, 101, 102, 103, 0} <= set(ids) and len(ids) == len(set(ids)) and 100 not in ids
    named = [(i, s) for i, s in left if i is not None]
    assert not any(alike(a, b) for i, a in named for j, b in named if i < j)
    assert all(any(j <= i and alike(shingle_set(t), s) for j, s in named) for i, t, _ in rows if i is not None and t and i < 101)


def test_few_documents_of_a_large_group_stay(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 20)
    pick, base = random.Random(2), prose(41, 300).split()
    rows = []
    for i in range(150):
        words = list(base)
        words[pick.randrange(300)] = f"new{i % 90}"
        rows.append((i, " ".join(words), "a"))
    assert [r.doc_id for r in pipeline.keep_one_of_each_group(spark, documents(spark, rows), "").collect()] == [0]


def test_only_whole_passages_of_a_benchmark_drop_documents(spark, scratch):
    item = prose(42, 30)
    spark.createDataFrame([(1, item), (2, "short item"), (3, None)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    rows = [(1, f"before {item} after", "a"), (2, "a short item here", "a"), (3, prose(43, 40), None), (4, None, "a"), (3, prose(43, 40), None)]
    kept = pipeline.drop_benchmark_passages(spark, documents(spark, rows), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 3, 4] and kept.columns == documents(spark, rows).columns


def test_quality_mix_and_shards_keep_columns(spark, scratch):
    rows = [(i, prose(500 + i, 60).upper() if i % 10 == 0 else prose(500 + i, 60), "ab"[i % 2]) for i in range(400)]
    docs = documents(spark, rows)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    good = pipeline.keep_good_quality(spark, docs, scratch)  # shouted texts are the made-up junk
    assert {r.doc_id for r in good.collect()} == {i for i in range(400) if i % 10} and good.columns == docs.columns
    mixed = pipeline.mix_sources(spark, docs, scratch)
    words = {r.source: r.n for r in mixed.groupBy("source").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert words == {"a": pytest.approx(400, abs=3), "b": pytest.approx(200, abs=3)} and mixed.columns == docs.columns
    dealt = pipeline.deal_into_shards(spark, docs, scratch)
    places = dealt.select("shard", "slot").collect()
    assert sorted(r.slot * 8 + r.shard for r in places) == list(range(400)) and dealt.columns == [*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"]


def test_empty_documents_pass_every_stage(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, source string"), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert pipeline.run(spark, scratch).count() == 0
