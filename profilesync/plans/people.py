"""Queries about the people behind accounts and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import DEFAULT_NA_TOKENS
from profilesync.functions.phones import compose_phone
from profilesync.functions.text import blank_to_null, null_if_token, strip_whitespace
from profilesync.operators import cleaning
from profilesync.operators.groups import group_by_shared_values
from profilesync.plans.common import sources, warehouse_or_new
from profilesync.sources.sinks import replace_table


def person_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share an email or phone, directly or through others: one group per person.

    Missing-value tokens and blank cells are no contact. Emails are trimmed, phones are
    those of the profile; both compare exactly.
    """
    present = lambda c: blank_to_null(null_if_token(F.col(c), DEFAULT_NA_TOKENS))
    phone = F.when(present("phone").isNotNull(), compose_phone(F.col("country_code"), F.col("phone")))
    accounts = sources(spark, root).accounts.select(F.col("_id").alias("external_id"), present("email").alias("email"), phone.alias("phone"))
    return group_by_shared_values(accounts, "external_id", {"email": F.col("email"), "phone": F.col("phone")})


def departed_profiles(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Previously exported users without an account, with the emails of their records, stored for deletion."""
    src = sources(spark, root)
    previous = cleaning.require_identity(cleaning.bind_extract_columns(src.profile_extract)).where("external_id is not null")
    users = previous.groupBy("external_id").agg(F.array_sort(F.collect_set("email")).alias("emails"))
    gone = users.join(src.accounts.select(strip_whitespace(F.col("_id")).alias("external_id")), "external_id", "left_anti")
    return replace_table(gone, f"{warehouse_or_new(spark, warehouse, 'departed-profiles')}/departed_profiles")
