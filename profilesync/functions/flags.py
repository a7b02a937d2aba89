"""Reading text flags as booleans without guessing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profilesync.config import FALSE_WORDS, TRUE_WORDS
from profilesync.functions.text import strip_whitespace

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_flag(c: Column) -> Column:
    """Boolean of a text flag, or NULL when the text is not recognised.

    The trimmed, lower-cased text is true for ``TRUE_WORDS`` and false for
    ``FALSE_WORDS``; a decimal number is true when it is not zero.
    """
    word = F.lower(strip_whitespace(c))
    number = F.when(word.rlike(DECIMAL_NUMBER), word.try_cast("double") != F.lit(0.0))
    return (
        F.when(word.isin(list(TRUE_WORDS)), F.lit(True))
        .when(word.isin(list(FALSE_WORDS)), F.lit(False))
        .otherwise(number)
    )
