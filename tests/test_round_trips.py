"""Saved outputs read back exactly; merges and resumed runs obey their laws."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stancelens.plans import analysis_run, hydration, timeseries, words
from stancelens.plans.cleaning import clean_tokens_from_tables, read_clean_tokens
from stancelens.plans.enrich import enrich_tweets, enriched_from_tables, upsert_enriched, upsert_enriched_table, write_enriched
from stancelens.sources.tables import read_labels, read_retweets, read_tweets
from stancelens.sources.writers import write_clean_json
from tests.oracle import norm


def multiset(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_tokens_round_trip(spark, which, request, scratch):
    clean = clean_tokens_from_tables(spark, request.getfixturevalue(which))
    path = os.path.join(scratch, "tokens")
    write_clean_json(clean, path)
    back = read_clean_tokens(spark, path)
    assert [f.dataType.simpleString() for f in back.schema] == ["int", "bigint", "array<string>"]
    assert multiset(back) == multiset(clean.select("sentiment", "tweetid", "tokens_clean"))


def test_frequency_maps_parse_python_literals(spark):
    # Made-up word counts with quotes, backslashes, no-break spaces and emoji.
    maps = [
        {"ice": 3, "it's": 2, 'a"b': 1, "q'\"x": 4, "back\\slash": 5, "nb\xa0sp": 6, "x\\xa0": 7,
         "two\xa0\xa0nb": 9, "émoji😀": 8,
         "flag\U000e0067\U000e0062\U000e0067": 10, "x\\U000e0067": 11},
        {},
        {"n": 1},
        {},
    ]
    line = spark.createDataFrame([(repr(maps),)], "value string")
    got = sorted((r.sentiment, r.word, r.n) for r in words.parse_frequency_maps(line).collect())
    want = sorted((c, w, n) for c, m in zip([-1, 0, 1, 2], maps) for w, n in m.items())
    assert got == want


def test_saved_words_are_charted_from_the_first_line_of_a_file(spark, scratch):
    # Made-up word counts, with every form of escape that a Python literal can have.
    path = os.path.join(scratch, "top.txt")
    literal = r"""[{'a\\b': 2, "it's": 2, 'q\'\"': 1, '\x41\u00e9\U0001F600\101\N{SNOWMAN}\t\n\r\a\b\f\v\0': 9}, {}, {'z': 5, 'é😀': 5, 'y': 5}, {"n": 1}]"""
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(literal + "\n[{'other': 1}]\nmore\n")
    rows = [(r.sentiment, r.word, r.n, r.position) for r in words.chart_saved_words(spark, path).collect()]
    assert sorted(rows) == sorted([
        (-1, "q'\"", 1, 1), (-1, "it's", 2, 2), (-1, "a\\b", 2, 3), (-1, "Aé😀A☃\t\n\r\a\b\f\v\0", 9, 4),
        (1, "é😀", 5, 1), (1, "z", 5, 2), (1, "y", 5, 3), (2, "n", 1, 1),
    ])


def test_series_files_in_name_order_give_time_order(spark, sf001, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = timeseries.export_class_series(enriched_from_tables(spark, sf001), scratch).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for series in ("month", "day"):
        lines, files = [], sorted(f for f in os.listdir(f"{scratch}/{series}") if f.endswith(".csv"))
        for name in files:
            with open(f"{scratch}/{series}/{name}", encoding="utf-8") as fh:
                header, *body = fh.read().splitlines()
            assert header == "position,period,sentiment,n"
            lines += body
        wanted = sorted((r for r in rows if r.series == series), key=lambda r: r.position)
        assert lines == [f"{r.position},{r.period},{'' if r.sentiment is None else r.sentiment},{r.n}" for r in wanted]
        assert len(files) > 1 and [r.position for r in wanted] == list(range(1, len(wanted) + 1))
        assert wanted == sorted(wanted, key=lambda r: (r.period, r.sentiment is None, r.sentiment or 0))


def test_fetch_list_is_in_order_and_ends_once_all_posts_are_there(spark, sf001, scratch):
    plan = hydration.plan_next_hydration_job(spark, sf001, scratch + "/ids")
    lines = []
    for name in sorted(f for f in os.listdir(scratch + "/ids") if f.endswith(".txt")):
        with open(f"{scratch}/ids/{name}", encoding="utf-8") as fh:
            lines += fh.read().split()
    assert lines == [str(r.tweetid) for r in sorted(plan.collect(), key=lambda r: r.position)] and lines
    fetched = plan.selectExpr("cast(tweetid AS string) AS id_str").union(read_tweets(spark, sf001).select("id_str"))
    assert hydration.plan_next_hydration(read_labels(spark, sf001), read_retweets(spark, sf001), fetched).count() == 0


def test_upsert_laws(spark, sf001, scratch):
    tweets, labels = read_tweets(spark, sf001), read_labels(spark, sf001)
    batch = enrich_tweets(tweets, labels)
    state = enrich_tweets(tweets.where(F.col("fetched_at") < F.lit("2019-05-21 00:00:00").cast("timestamp")), labels)
    state = state.withColumn("sentiment", F.when(~F.col("id_str").endswith("7"), F.col("sentiment")))
    state_path = os.path.join(scratch, "state")
    state.write.parquet(state_path)
    merged = upsert_enriched_table(spark, state_path, batch, os.path.join(scratch, "merged"))
    rows = {r.id_str: r for r in merged.collect()}
    assert merged.count() == len(rows)
    b = {r.id_str: r for r in batch.collect()}
    assert set(rows) == set(b) | {r.id_str for r in state.collect()}
    for i, r in rows.items():
        assert (r.sentiment, r.date) == (b[i].sentiment, b[i].date)
    again = multiset(upsert_enriched(merged, batch))
    assert again == multiset(merged)


def test_full_analysis_resumes(spark, sf0001, scratch):
    out = os.path.join(scratch, "run")
    # A run stopped after the enriched table: only that output exists.
    write_enriched(enrich_tweets(read_tweets(spark, sf0001), read_labels(spark, sf0001)), os.path.join(out, "enrich_tweets"))
    before = os.path.getmtime(os.path.join(out, "enrich_tweets", "_SUCCESS"))
    counts = {r.output: r.rows for r in analysis_run.run_full_analysis(spark, sf0001, out).collect()}
    assert os.path.getmtime(os.path.join(out, "enrich_tweets", "_SUCCESS")) == before
    assert set(counts) == set(analysis_run.OUTPUTS)
    stamps = {n: os.path.getmtime(os.path.join(out, n, "_SUCCESS")) for n in analysis_run.OUTPUTS}
    again = {r.output: r.rows for r in analysis_run.run_full_analysis(spark, sf0001, out).collect()}
    assert again == counts
    assert stamps == {n: os.path.getmtime(os.path.join(out, n, "_SUCCESS")) for n in analysis_run.OUTPUTS}

    from stancelens.plans import hashtags, timeseries, tweets

    alone = {
        "enrich_tweets": enrich_tweets(read_tweets(spark, sf0001), read_labels(spark, sf0001)),
        "sentiment_class_report": tweets.sentiment_class_report_job(spark, sf0001),
        "top_hashtags_by_class": hashtags.top_hashtags_by_class_job(spark, sf0001),
        "monthly_class_series": timeseries.monthly_class_series_job(spark, sf0001),
        "daily_class_series_wide": timeseries.daily_class_series_wide_job(spark, sf0001),
        "clean_label_messages": clean_tokens_from_tables(spark, sf0001),
        "word_chart_table": words.word_chart_table_job(spark, sf0001),
    }
    for name, df in alone.items():
        assert counts[name] == df.count(), name
