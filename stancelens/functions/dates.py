"""Column functions for post dates and ids that encode time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The creation-time text of a post: 'Www Mmm dd HH:MM:SS +hhmm yyyy'.
CREATED_AT_PATTERN = (
    "\\A[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\\z"
)

# Milliseconds after 1970-01-01 UTC at which 64-bit post ids start counting;
# an id shifted right by 22 bits is the creation time relative to it.
ID_EPOCH_MS = 1288834974657
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tweet_date(created_at: Column | str) -> Column:
    """Calendar day written in ``created_at``; time and offset are ignored.

    'Mon Oct 31 23:30:00 -0500 2016' gives 2016-10-31. NULL, empty text,
    other forms (such as ISO text) and impossible days give NULL.
    """
    c = _col(created_at)
    day_text = F.concat_ws(" ", F.substring(c, 5, 3), F.substring(c, 9, 2), F.substring(c, 27, 4))
    return F.when(c.rlike(CREATED_AT_PATTERN), F.try_to_date(day_text, "MMM dd yyyy"))


def tweet_hour(created_at: Column | str) -> Column:
    """Hour written in ``created_at`` (characters 12-13), NULL for other forms."""
    c = _col(created_at)
    hour = F.substring(c, 12, 2).try_cast("int")
    return F.when(c.rlike(CREATED_AT_PATTERN) & hour.between(0, 23), hour)


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def id_creation_day(tweetid: Column | str) -> Column:
    """UTC calendar day a 64-bit post id was created, read from the id itself.

    Computed in whole days from the epoch, so it does not depend on the
    session time zone.
    """
    ms = F.shiftright(_col(tweetid), 22) + F.lit(ID_EPOCH_MS)
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))
