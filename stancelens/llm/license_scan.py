"""Find license notices in documents: set phrases, and passages that hold most words of a known notice.

Notices are matched by an exact set-similarity join. Each sentence or line of a
text is a block, and a notice is found where a block has at least a set share of
its words. Words are ordered from rare to frequent by their number of blocks.
Then a block and a notice can only match if they share one of their first words
(prefix filter), if the block has words enough (length filter), and if enough
words are left after the first that they share (positional filter). Pairs that
pass are compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.session import checkpoint_root
from stancelens.sources.tables import read_table

# Everything but letters, digits and characters beyond ASCII, in lower-cased text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++"
BETWEEN_BLOCKS = r"[\r\n]++|(?<=[.!?;])[\x20\t]++"
# Share of a notice's words that a block must have, in percent.
THRESHOLD = 90

# Labels of phrases that count wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Labels and wording of common notices, without version numbers.
NOTICES = (
    ("apache", "Licensed under the Apache License"),
    ("apache", "You may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike License"),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "Under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "Subject to the terms of the Mozilla Public License"),
    ("public-domain", "Released into the public domain"),
    ("reserved", "No part of this publication may be reproduced without the prior written permission of the publisher"),
)


def lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def spaced_words(text: Column) -> Column:
    """The words of lower-cased ``text``, each followed by one space, after a first space."""
    words = F.trim(F.regexp_replace(text, BETWEEN_WORDS, " "))
    return F.when(words == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def count_spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, n_words: Column, phrase: str) -> Column:
    """``n, first, last``: how often ``phrase`` stands in ``spaced_words``, and its first and last place; else null."""
    bounded = F.lit(f" {phrase} ")
    after = count_spaces(F.substring_index(words, f" {phrase} ", -1))
    places = F.struct(
        F.regexp_count(words, F.lit(f"(?= {phrase} )")).cast("long").alias("n"),
        count_spaces(F.substring_index(words, f" {phrase} ", 1)).alias("first"),
        (n_words - after - len(phrase.split())).alias("last"),
    )
    return F.when(F.contains(words, bounded), places)


def notice_words(notices: Sequence[tuple[str, str]]) -> list[tuple[str, frozenset[str]]]:
    """Each notice as a set of words."""
    plain = [(label, "".join(c if c.isalnum() or c > "\x7f" else " " for c in text.lower()).split()) for label, text in notices]
    return [(label, frozenset(words)) for label, words in plain if words]


def needed(words: frozenset[str], threshold: int) -> int:
    """How many words of a notice a block must have."""
    return max(1, ceil(Fraction(threshold * len(words), 100)))


def scan_texts(docs: DataFrame, phrases: dict[str, str], words_of: list[tuple[str, frozenset[str]]], threshold: int) -> DataFrame:
    """``docs`` rows reduced to word counts, phrases, and the blocks that have words enough for some notice."""
    known = sorted(set().union(*[words for _, words in words_of]))
    least = min([needed(words, threshold) for _, words in words_of], default=1)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", lower(F.coalesce(F.col("text"), F.lit(""))).alias("text"))
    rows = rows.withColumn("words", spaced_words(F.col("text"))).withColumn("n_words", count_spaces(F.col("words")) - 1)
    found = [F.struct(F.lit(label).alias("label"), phrase_places(F.col("words"), F.col("n_words"), phrase).alias("at")) for phrase, label in phrases.items()]
    of_block = lambda block: F.array_distinct(F.filter(F.split(block, BETWEEN_WORDS), lambda word: word.isin(known)))
    return rows.select(
        "row",
        "doc_id",
        "n_words",
        F.filter(F.array(*found), lambda p: p["at"].isNotNull()).alias("phrases"),
        F.filter(F.transform(F.split("text", BETWEEN_BLOCKS), of_block), lambda block: F.size(block) >= least).alias("blocks"),
    )


def match_notices(blocks: DataFrame, words_of: list[tuple[str, frozenset[str]]], threshold: int = THRESHOLD) -> DataFrame:
    """``row, label, share`` for each of the ``blocks`` (``row, words``) that has ``threshold`` percent of a notice's words.

    A block's words may be limited to those that notices have; each word stands
    in it once. A label can come several times for one row.
    """
    spark = blocks.sparkSession
    # One row per word of the notices.
    counts = dict(blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    ordered = sorted(set().union(*[words for _, words in words_of]), key=lambda word: (counts.get(word, 0), word))
    rank = {word: i for i, word in enumerate(ordered)}
    heads = []
    for label, words in words_of:
        sequence, least = sorted(words, key=rank.get), needed(words, threshold)
        heads += [(word, place, label, sequence, least) for place, word in enumerate(sequence[: len(sequence) - least + 1])]
    notices = spark.createDataFrame(heads, "word string, notice_place int, label string, notice array<string>, needed int")
    least = min(head[4] for head in heads)
    inside = blocks.select("row", F.array_intersect(F.array(*[F.lit(word) for word in ordered]), "words").alias("words"))
    prefix = F.slice("words", F.lit(1), F.greatest(F.size("words") - least + 1, F.lit(0)))
    pairs = inside.select("row", "words", F.posexplode(prefix).alias("place", "word")).join(notices, "word")
    still = F.least(F.size("words") - F.col("place"), F.size("notice") - F.col("notice_place"))
    common = F.size(F.array_intersect("words", "notice"))
    return (
        pairs.where((F.size("words") >= F.col("needed")) & (still >= F.col("needed")))
        .withColumn("common", common)
        .where(F.col("common") >= F.col("needed"))
        .select("row", "label", (F.col("common") / F.size("notice")).alias("share"))
    )


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES, threshold: int = THRESHOLD
) -> DataFrame:
    """``doc_id, n_words, phrases, labels, score`` of every document.

    ``phrases`` has an entry for each of the given phrases that stands in the
    text: its label, how often it stands there (``at.n``), and the word at which
    it first and last begins (``at.first``, ``at.last``). ``labels`` has the
    labels of these and of all notices found, sorted. ``score`` is the largest
    share of a notice's words in one block, 1 with a phrase and 0 with nothing.

    Words are runs of ASCII letters and digits and all characters beyond ASCII.
    Null texts are empty, repeated rows are scanned each by itself, an empty
    table gives an empty result, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    words_of = notice_words(notices)
    scanned = scan_texts(docs, phrases, words_of, threshold).checkpoint()
    none = F.array().cast("array<string>")
    if words_of:
        matched = match_notices(scanned.select("row", F.explode("blocks").alias("words")), words_of, threshold)
        by_row = matched.groupBy("row").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
        scanned = scanned.join(by_row, "row", "left")
    else:
        scanned = scanned.withColumns({"found": none, "share": F.lit(0.0)})
    of_phrases = F.transform("phrases", lambda p: p["label"])
    return scanned.select(
        "doc_id",
        "n_words",
        "phrases",
        F.array_sort(F.array_union(of_phrases, F.coalesce("found", none))).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def find_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    total = F.aggregate("phrases", F.lit(0).cast("long"), lambda n, p: n + p["at"]["n"])
    return found.select(
        "doc_id",
        "n_words",
        total.alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["at"]["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["at"]["last"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
