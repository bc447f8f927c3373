"""Exact conversion of text post ids to 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to nineteen ASCII decimal digits, nothing else.
DIGITS_PATTERN = "\\A[0-9]{1,19}\\z"


def tweet_id(id_str: Column | str) -> Column:
    """``id_str`` as an exact signed 64-bit integer, or NULL.

    Only ASCII digits within the long range convert; the value never passes
    through floating point, so neighbouring 18-digit ids stay distinct.
    """
    c = F.col(id_str) if isinstance(id_str, str) else id_str
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("long"))
