"""Queries over a profile extract: binding, cleaning, records and reports.

The extract table holds the profile CSV as read with every cell as text;
``read_extract_csv`` in ``profilesync.sources`` reads the CSV itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilesync.operators import cleaning
from profilesync.operators.sizing import spread
from profilesync.plans.common import sources, warehouse_or_new
from profilesync.sources.sinks import replace_table

QUARANTINE_TABLE = "quarantine"


def bound_extract(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.bind_extract_columns(spread(sources(spark, root).profile_extract))


def bind_extract_columns(spark: SparkSession, root: str) -> DataFrame:
    """The 17 extract columns bound by name, missing-value tokens as NULL."""
    return bound_extract(spark, root)


def require_identity(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows with an email or external id, both trimmed."""
    return cleaning.require_identity(bound_extract(spark, root))


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Extract phones rewritten into the destination's international form."""
    return cleaning.normalize_phones(bound_extract(spark, root))


def decode_lists(spark: SparkSession, root: str) -> DataFrame:
    """The three course-list cells decoded, as JSON text."""
    return cleaning.decode_lists(bound_extract(spark, root))


def decode_flags(spark: SparkSession, root: str) -> DataFrame:
    """Text flags as booleans; unrecognised values NULL."""
    return cleaning.decode_flags(bound_extract(spark, root))


def compose_dob(spark: SparkSession, root: str) -> DataFrame:
    """Date-of-birth text from birth year and birthday."""
    return cleaning.dob_rows(bound_extract(spark, root))


def select_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The pass-through attribute columns, unchanged."""
    return cleaning.select_attributes(bound_extract(spark, root))


def quarantine_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows without an identifier, with the reason, written to their own table."""
    wh = warehouse_or_new(spark, warehouse, "quarantine")
    return replace_table(cleaning.quarantine_rows(bound_extract(spark, root)), f"{wh}/{QUARANTINE_TABLE}")


def extract_to_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One sparse attribute record per kept extract row."""
    return cleaning.to_attributes(bound_extract(spark, root))


def audit_phones(spark: SparkSession, root: str) -> DataFrame:
    """Records whose phone is present but not in international form."""
    return cleaning.audit_phones(cleaning.attribute_rows(bound_extract(spark, root)))


def extract_preview(spark: SparkSession, root: str) -> DataFrame:
    """Decoded lists and birth date of the first five records."""
    return cleaning.preview(cleaning.attribute_rows(bound_extract(spark, root)))


def extract_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept, rejected, with phones, with invalid phones; distinct ids kept."""
    return cleaning.row_counts(bound_extract(spark, root))


def extract_identity_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers carried by more than one kept record."""
    return cleaning.identity_duplicates(cleaning.to_attributes(bound_extract(spark, root)))
