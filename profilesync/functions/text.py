"""Text helpers: white-space trimming, missing-value tokens, JSON strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: the white space of Python's str.strip()
# (ASCII controls \t-\r and \x1c-\x1f, space, NEL, NBSP and the Unicode
# space separators, line and paragraph separators).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``)."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trim; an empty result becomes NULL."""
    return F.nullif(strip_whitespace(c), F.lit(""))


def null_if_token(c: Column, tokens: Iterable[str]) -> Column:
    """NULL when the cell equals one of ``tokens`` exactly, else the cell."""
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def json_string(c: Column) -> Column:
    """The JSON text of a string value (quoted, standard escaping)."""
    return F.to_json(c.cast("variant"))


def json_array_text(arr: Column) -> Column:
    """JSON text of an array, without spaces: ``["a","b"]``."""
    return F.to_json(arr)


def concat_strict(*cols: Column) -> Column:
    """Concatenate; NULL when any part is NULL."""
    return F.concat(*cols)
