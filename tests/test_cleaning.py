"""Stop lists: matching as stored, and the bound on their size."""

from __future__ import annotations

import pytest

from stancelens.plans.cleaning import StopWords, message_tokens_no_stop_words


def test_stop_words_match_lower_case_tokens_as_stored(spark):
    stop = StopWords(spark.createDataFrame([("The",), ("is",), (None,)], "word string"))
    labels = spark.createDataFrame([(1, "The ice IS melting", 7)], "sentiment int, message string, tweetid long")
    assert message_tokens_no_stop_words(labels, stop).first().tokens == ["the", "ice", "melting"]


def test_too_long_a_stop_list_raises(spark):
    with pytest.raises(ValueError):
        StopWords(spark.createDataFrame([("a",), ("b",), ("c",)], "word string"), limit=2)
