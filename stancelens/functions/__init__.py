"""Column -> Column functions: text, dates, ids and class labels."""

from stancelens.functions.dates import id_creation_day, month_start, parse_tweet_date, tweet_hour
from stancelens.functions.ids import tweet_id
from stancelens.functions.labels import CLASSES, OPINION_LABELS, opinion_label
from stancelens.functions.text import (
    first_token_is_not_rt,
    first_token_is_rt,
    is_blank,
    mentions,
    remove_stop_words,
    retweet_source,
    strip_entity_tokens,
    tokenize,
)

__all__ = [
    "CLASSES",
    "OPINION_LABELS",
    "first_token_is_not_rt",
    "first_token_is_rt",
    "id_creation_day",
    "is_blank",
    "mentions",
    "month_start",
    "opinion_label",
    "parse_tweet_date",
    "remove_stop_words",
    "retweet_source",
    "strip_entity_tokens",
    "tokenize",
    "tweet_hour",
    "tweet_id",
]
