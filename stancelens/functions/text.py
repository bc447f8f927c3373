"""Column functions for message text: tokens, stop words, entities, retweets.

All of them are built-in Spark expressions (no Python on executors), so they
stay inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters a message is split at: space, tab, line feed, vertical
# tab, form feed, carriage return. No-break space and other Unicode spaces
# do not split.
SPLIT_CHARS = "[ \\t\\n\\x0B\\f\\r]"

# A token goes when it contains, anywhere, a mention ('@' then a character
# from '0' to 'z' in code point order), a hashtag ('#' then an ASCII word
# character) or a link ('http://', 'https://' or 'www.' then a character that
# is not whitespace, '<', '>' or a double quote).
ENTITY_PATTERN = (
    '(?U)@[0-z]|#[A-Za-z0-9_]|(?:https?://|www\\.)[^\\s\\x1c-\\x1f<>"]'
)

# Any Unicode whitespace, as Python's str.isspace() sees it.
BLANK_PATTERN = "(?U)\\A[\\s\\x1c-\\x1f]*\\z"

# A mention: '@' not preceded by an ASCII word character, then a maximal run
# of ASCII letters, digits or underscores.
MENTION_PATTERN = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"

# A retweet text starts with 'RT @handle:'.
RETWEET_PREFIX_PATTERN = "^RT @([A-Za-z0-9_]+):"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case ``text`` and split it at every single whitespace character.

    Trailing empty tokens are dropped, leading and inner ones stay
    (``' a  b'`` gives ``['', 'a', '', 'b']``); whitespace-only text gives
    ``[]``, the empty text ``['']`` and NULL stays NULL. Punctuation stays.
    """
    text = _col(text)
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, SPLIT_CHARS + "+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when((F.length(text) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SPLIT_CHARS, -1))
    )


def remove_stop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens whose lower-case form is a stop word; order and repeats stay.

    ``words`` is a bounded, literal list: Catalyst turns the membership test
    into a hash-set lookup.
    """
    words = sorted(set(words))
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def strip_entity_tokens(tokens: Column | str) -> Column:
    """Drop empty tokens and every token containing a mention, hashtag or link."""
    return F.filter(_col(tokens), lambda t: (t != F.lit("")) & ~t.rlike(ENTITY_PATTERN))


def first_token_is_not_rt(tokens: Column | str) -> Column:
    """True when a first token exists and is not exactly 'rt' (never NULL)."""
    return F.coalesce(F.get(_col(tokens), 0) != F.lit("rt"), F.lit(False))


def first_token_is_rt(tokens: Column | str) -> Column:
    """True when the first token is exactly 'rt' (never NULL)."""
    return F.coalesce(F.get(_col(tokens), 0) == F.lit("rt"), F.lit(False))


def is_blank(text: Column | str) -> Column:
    """True for an empty or whitespace-only text (any Unicode whitespace)."""
    return _col(text).rlike(BLANK_PATTERN)


def mentions(text: Column | str) -> Column:
    """Array of lower-cased mentioned handles, repeats kept, in text order."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(MENTION_PATTERN), 1), F.lower)


def retweet_source(text: Column | str) -> Column:
    """Lower-cased handle of a text starting with 'RT @handle:', else NULL."""
    handle = F.regexp_extract(_col(text), RETWEET_PREFIX_PATTERN, 1)
    return F.when(handle != F.lit(""), F.lower(handle))
