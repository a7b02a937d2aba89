"""Cleaning a profile extract into sparse attribute records.

The extract arrives as text cells. ``bind_extract_columns`` binds the known
columns by name and turns missing-value tokens into NULL; ``clean_extract``
adds the trimmed identifiers and the keep/reject decision; the remaining
operators derive each attribute with native column expressions, so a whole
extract is cleaned in one projection and one filter with no Python per row.

A record is JSON object text whose keys, in the destination's order, appear
only when their value is present. Lists are decoded into JSON values, flags
into booleans; stage objects stay strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilesync.config import DEFAULT_NA_TOKENS, EXTRACT_COLUMNS, FLAG_COLUMNS, LIST_COLUMNS
from profilesync.functions.flags import parse_flag
from profilesync.functions.lists import decode_list
from profilesync.functions.phones import is_international_phone, normalize_phone
from profilesync.functions.text import blank_to_null, null_if_token

REJECT_MISSING_IDENTIFIER = "missing_identifier"
PASS_THROUGH = ("first_name", "user_type", "signup_date", "business", "kdt_funnel_stage", "hh_funnel_stage")


def bind_extract_columns(df: DataFrame, na_tokens: Iterable[str] = DEFAULT_NA_TOKENS,
                         columns: Iterable[str] = EXTRACT_COLUMNS, keys: Iterable[str] = ()) -> DataFrame:
    """The extract's columns bound by exact name, tokens turned into NULL.

    Position does not matter, an absent column is all NULL and other columns
    are dropped. A cell equal to a token (exactly: case and spaces matter)
    becomes NULL; everything else is kept as text. ``keys`` are further columns, kept as they are.
    """
    tokens = list(na_tokens)
    present = set(df.columns)
    out = []
    for c in columns:
        if c in present:
            out.append(null_if_token(df[c].cast("string"), tokens).alias(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return df.select(*out, *keys)


def clean_extract(bound: DataFrame) -> DataFrame:
    """Bound rows plus trimmed identifiers ``_email``, ``_external_id`` and ``_kept``."""
    email = blank_to_null(F.col("email"))
    external_id = blank_to_null(F.col("external_id"))
    return bound.select(
        "*",
        email.alias("_email"),
        external_id.alias("_external_id"),
    ).withColumn("_kept", F.col("_email").isNotNull() | F.col("_external_id").isNotNull())


def require_identity(bound: DataFrame) -> DataFrame:
    """Rows with an email or external id, both trimmed; blank counts as absent."""
    cleaned = clean_extract(bound).where("_kept")
    cols = [
        F.col("_external_id").alias(c) if c == "external_id"
        else F.col("_email").alias(c) if c == "email"
        else F.col(c)
        for c in EXTRACT_COLUMNS
    ]
    return cleaned.select(*cols)


def quarantine_rows(bound: DataFrame) -> DataFrame:
    """Rows that cannot be sent, as bound, with the reason."""
    return clean_extract(bound).where(~F.col("_kept")).select(
        *EXTRACT_COLUMNS, F.lit(REJECT_MISSING_IDENTIFIER).alias("reject_reason"))


def compose_dob(birthyear: Column, birthday: Column) -> Column:
    """``year-DD-rest``: year, the first two characters of birthday, the rest.

    NULL unless both parts are present; no calendar or length check.
    """
    return F.concat(birthyear, F.lit("-"), F.substring(birthday, 1, 2), F.lit("-"), F.substr(birthday, F.lit(3)))


def attribute_struct(cleaned: DataFrame) -> Column:
    """The record as a struct in destination key order; NULL fields are left out of the JSON."""
    return F.struct(
        F.col("_email").alias("email"),
        F.col("_external_id").alias("external_id"),
        F.col("first_name"),
        normalize_phone(F.col("phone")).alias("phone"),
        F.col("user_type"),
        parse_flag(F.col("is_marketing")).alias("is_marketing"),
        F.col("signup_date"),
        F.col("business"),
        *[decode_list(F.col(c)).alias(c) for c in LIST_COLUMNS],
        parse_flag(F.col("is_test")).alias("is_test"),
        F.col("kdt_funnel_stage"),
        F.col("hh_funnel_stage"),
        parse_flag(F.col("has_card")).alias("has_card"),
        compose_dob(F.col("birthyear"), F.col("birthday")).alias("dob"),
    )


def record_json(attrs: Column) -> Column:
    return F.to_json(attrs, {"ignoreNullFields": "true"})


def attribute_rows(bound: DataFrame) -> DataFrame:
    """Kept rows as ``(external_id, email, attrs struct, record text)``."""
    cleaned = clean_extract(bound).where("_kept")
    with_attrs = cleaned.select(
        F.col("_external_id").alias("external_id"),
        F.col("_email").alias("email"),
        attribute_struct(cleaned).alias("attrs"),
    )
    return with_attrs.withColumn("record", record_json(F.col("attrs")))


def to_attributes(bound: DataFrame) -> DataFrame:
    """One sparse record per kept row: ``(external_id, email, record)``; no deduplication."""
    return attribute_rows(bound).select("external_id", "email", "record")


def checked_rows(bound: DataFrame, *keys: str) -> DataFrame:
    """Every row cleaned once: kept ones as a record, others as bound.

    Columns: ``keys``, ``kept``, ``external_id``, ``email``, ``attrs`` (only ``phone``),
    ``record`` and ``rejected``, a struct of the bound columns.
    """
    kept = F.col("_kept")
    cleaned = clean_extract(bound)
    attrs = attribute_struct(cleaned)
    return cleaned.select(
        *keys, kept.alias("kept"),
        F.col("_external_id").alias("external_id"),
        F.col("_email").alias("email"),
        F.struct(F.when(kept, normalize_phone(F.col("phone"))).alias("phone")).alias("attrs"),
        F.when(kept, record_json(attrs)).alias("record"),
        F.when(~kept, F.struct(*EXTRACT_COLUMNS)).alias("rejected"),
    )


def normalize_phones(bound: DataFrame) -> DataFrame:
    return bound.select("external_id", "email", normalize_phone(F.col("phone")).alias("phone"))


def decode_lists(bound: DataFrame) -> DataFrame:
    """The three list cells decoded, as JSON text of the decoded value."""
    return bound.select("external_id", "email",
                        *[F.to_json(decode_list(F.col(c))).alias(c) for c in LIST_COLUMNS])


def decode_flags(bound: DataFrame) -> DataFrame:
    return bound.select("external_id", "email", *[parse_flag(F.col(c)).alias(c) for c in FLAG_COLUMNS])


def dob_rows(bound: DataFrame) -> DataFrame:
    return bound.select("external_id", "email", compose_dob(F.col("birthyear"), F.col("birthday")).alias("dob"))


def select_attributes(bound: DataFrame) -> DataFrame:
    """The pass-through attributes, copied unchanged as text."""
    return bound.select("external_id", "email", *PASS_THROUGH)


def audit_phones(records: DataFrame, *keys: str) -> DataFrame:
    """Records whose (normalised) phone is present but not in international form.

    Nothing is dropped from the records; this is a report beside them.
    """
    phone = F.col("attrs.phone")
    return records.where(phone.isNotNull() & ~is_international_phone(phone)).select(
        *keys, F.coalesce(F.col("email"), F.col("external_id")).alias("identifier"),
        phone.alias("phone"),
    )


def preview(records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records by (external_id, email, record), NULLs last.

    A top-k: each task keeps its best ``n`` and only those meet at the end.
    """
    order = [F.col("external_id").asc_nulls_last(), F.col("email").asc_nulls_last(),
             F.col("record").asc_nulls_last()]
    top = records.orderBy(*order).limit(n)
    ranked = top.withColumn("preview_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("preview_rank").cast("int").alias("preview_rank"),
        "external_id",
        *[F.to_json(F.col(f"attrs.{c}")).alias(c) for c in LIST_COLUMNS],
        F.col("attrs.dob").alias("dob"),
    )


def row_counts(bound: DataFrame) -> DataFrame:
    """What happens to the extract's rows, in one aggregation pass."""
    cleaned = clean_extract(bound)
    phone = normalize_phone(F.col("phone"))
    kept = F.col("_kept")
    return cleaned.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(~kept).alias("rows_rejected"),
        F.count_if(kept & phone.isNotNull()).alias("records_with_phone"),
        F.count_if(kept & phone.isNotNull() & ~is_international_phone(phone)).alias("invalid_phones"),
        F.count_distinct(F.when(kept, F.col("_external_id"))).alias("distinct_external_ids"),
    )


def identity_duplicates(records: DataFrame) -> DataFrame:
    """Identifiers carried by two or more records, with the number of distinct records.

    Records are produced in canonical key order with normalised values, so
    equal text means equal JSON. The distinct count runs as a two-level
    aggregation, so a very common identifier is combined map-side.
    """
    ids = records.select(
        F.explode(F.array(
            F.struct(F.lit("external_id").alias("id_kind"), F.col("external_id").alias("id_value")),
            F.struct(F.lit("email").alias("id_kind"), F.col("email").alias("id_value")),
        )).alias("id"),
        "record",
    ).select("id.id_kind", "id.id_value", "record").where(F.col("id_value").isNotNull())
    return (
        ids.groupBy("id_kind", "id_value")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("record").alias("n_variants"))
        .where(F.col("n_records") >= 2)
    )


def profiles_as_text(profiles: DataFrame) -> DataFrame:
    """Profile columns as the CSV hand-off carries them: text, NULL as missing.

    Booleans become ``true``/``false`` and dates ``YYYY-MM-DD``, exactly as
    the CSV writer renders them, so records made from this frame equal those
    made from the written and re-read CSV files.
    """
    return profiles.select([F.col(c).cast("string").alias(c) for c in profiles.columns])
