"""Decoding list cells of an extract, tolerating malformed list text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profilesync.functions.json import parse_json_strict
from profilesync.functions.text import WHITESPACE

_QUOTES = "\"'"


def _loose_items(cell: Column) -> Column:
    """List of strings from text such as ``[a, 'b', "c"]``.

    All leading and trailing brackets are removed; an empty remainder is the
    empty list. Otherwise the remainder is split on commas and each item loses
    surrounding white space, then surrounding quotes.
    """
    inner = F.btrim(cell, F.lit("[]"))
    items = F.transform(
        F.split(inner, ",", -1),
        lambda x: F.btrim(F.btrim(x, F.lit(WHITESPACE)), F.lit(_QUOTES)),
    )
    return F.when(inner == F.lit(""), F.array().cast("array<string>")).otherwise(items)


def decode_list(cell: Column) -> Column:
    """Variant value of a list cell.

    A cell starting with ``[`` that is one valid JSON document becomes that
    JSON value; one that is not becomes the loose list of ``_loose_items``.
    Any other present cell stays a string. NULL stays NULL.
    """
    starts = F.startswith(cell, F.lit("["))
    parsed = parse_json_strict(cell)
    loose = F.to_variant_object(_loose_items(cell))
    return (
        F.when(starts & parsed.isNotNull(), parsed)
        .when(starts, loose)
        .otherwise(cell.cast("variant"))
    )
