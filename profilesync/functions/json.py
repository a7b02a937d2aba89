"""Strict JSON parsing on variants.

``try_parse_json`` reads the first JSON value of a text and ignores what
follows it, so ``{"a":1} junk`` would parse. A text is one valid JSON document
exactly when it parses both as the only element of a list and as the value of
an object: a bracket or comma too many fits one of the two at most.

In an object that repeats a key, the last value counts. Spark reads such objects
only with ``REPEATED_KEYS`` on, which is set for the session that parses.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
#: From the last match on: other characters and whole strings, then a number.
NEXT_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_json_strict(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON document, else NULL."""
    SparkSession.active().conf.set(REPEATED_KEYS, "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    as_value = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(single & as_value.isNotNull(), F.try_variant_get(wrapped, "$[0]", "variant"))


def json_object_field(doc: Column, key: str) -> Column:
    """Text of ``key`` in a JSON object document.

    A string gives its content, a number or boolean its JSON text, a nested
    value its JSON text; JSON null, an absent key, a document that is not an
    object and invalid JSON give NULL. A variant keeps a number's value but not its
    text (``1.50``, ``1e3``), so for these the document is read with numbers as strings.
    """
    value = F.try_variant_get(parse_json_strict(doc), f"$.{key}", "string")
    as_text = F.try_variant_get(F.try_parse_json(F.regexp_replace(doc, NEXT_NUMBER, '$1"$2"')), f"$.{key}", "string")
    return F.when(value.rlike("^-?[0-9]"), as_text).otherwise(value)
