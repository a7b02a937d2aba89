"""Words as column expressions: runs of characters other than space and \\t to \\r."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"
SPACE = r"[ \t-\r]+"
SPACES = " \t\n\x0b\f\r"


def count_words(text: Column) -> Column:
    """The number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.filter(F.split(inner, SPACE), lambda w: w != "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it per element."""
    return F.element_at(F.transform(F.array(value), body), 1)
