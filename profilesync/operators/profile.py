"""Per-user profile parts and the wide profile row.

Each part is reduced to one row per user before it meets the accounts table,
so the final left joins never fan out. All parts are keyed by the same user
id, which lets Spark reuse one hash partitioning for the whole join chain. The
parts grow with the users, so none of them is broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesync.config import CARD_YES_ENROLMENT, CARD_YES_REGISTRY, ProfileConfig
from profilesync.functions.phones import compose_phone
from profilesync.functions.stages import EMPTY_OBJECT, stage_object


def merge_card_flags(enrolments: DataFrame, registry: DataFrame,
                     enrolment_yes: str = CARD_YES_ENROLMENT,
                     registry_yes: str = CARD_YES_REGISTRY) -> DataFrame:
    """Whether each user holds a training card, from both sources at once.

    One union and one boolean aggregation replace a join of two aggregates;
    the result is never NULL.
    """
    flags = enrolments.select(
        F.col("online_user_id").alias("external_id"),
        F.coalesce(F.col("has_card_yn") == F.lit(enrolment_yes), F.lit(False)).alias("flag"),
    ).unionByName(registry.select(
        F.col("user_id").alias("external_id"),
        F.coalesce(F.col("status") == F.lit(registry_yes), F.lit(False)).alias("flag"),
    ))
    return (
        flags.where(F.col("external_id").isNotNull())
        .groupBy("external_id").agg(F.bool_or("flag").alias("has_card"))
    )


def latest_per_user(rows: DataFrame, user: Column, updated_at: Column, stage: Column) -> DataFrame:
    """Each user's latest row as ``(external_id, stage, updated_at)``.

    Latest means the highest update time, a NULL time counting as the latest
    of all; ties go to the greater stage value, NULL stages last. The choice
    is a maximum over ``(time is NULL, time, stage)``, combined map-side, so a
    user with very many rows never gathers them in one task.
    """
    ranked = rows.select(
        user.alias("external_id"),
        F.struct(
            updated_at.isNull().alias("undated"),
            updated_at.alias("updated_at"),
            stage.alias("stage"),
        ).alias("k"),
    ).where(F.col("external_id").isNotNull())
    best = ranked.groupBy("external_id").agg(F.max("k").alias("k"))
    return best.select("external_id", F.col("k.stage").alias("stage"),
                       F.col("k.updated_at").alias("updated_at"))


def latest_stage_a(applications: DataFrame, time_zone: str, column: str = "kdt_funnel_stage") -> DataFrame:
    """Program A: the stage title of each user's latest application, as JSON text."""
    latest = latest_per_user(applications, F.col("user.onlineUserId"), F.col("updatedAt"),
                             F.col("funnel.title"))
    return latest.select("external_id",
                         stage_object(F.col("stage"), F.col("updated_at"), time_zone).alias(column))


def latest_stage_b_rows(applications: DataFrame) -> DataFrame:
    """Program B: each user's latest application as ``(external_id, stage, updated_at)``."""
    return latest_per_user(applications, F.col("user.onlineUserId"), F.col("updatedAt"),
                           F.col("funnel"))


def latest_stage_b(applications: DataFrame, stages: DataFrame, time_zone: str,
                   column: str = "hh_funnel_stage") -> DataFrame:
    """Program B: the named stage of each user's latest application, as JSON text.

    The stage id is looked up after the top-1 reduction.
    """
    latest = latest_stage_b_rows(applications)
    catalogue = stages.select(F.col("_id").alias("stage"), F.col("name").alias("stage_name"))
    named = latest.join(catalogue, "stage", "left")
    return named.select("external_id",
                        stage_object(F.col("stage_name"), F.col("updated_at"), time_zone).alias(column))


def profile_phone(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("_id").alias("external_id"),
                           compose_phone(F.col("country_code"), F.col("phone")).alias("phone"))


def signup_date(created_at: Column, last_login_at: Column, marketing_date: Column) -> Column:
    """Day of the first non-NULL of the three times, taken as stored."""
    return F.to_date(F.coalesce(created_at, last_login_at, marketing_date))


def derive_signup_date(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        F.col("_id").alias("external_id"),
        signup_date(F.col("created_at"), F.col("last_login_at"), F.col("marketing_date")).alias("signup_date"),
    )


PROFILE_COLUMNS: tuple[str, ...] = (
    "external_id", "first_name", "birthyear", "birthday", "phone", "email",
    "user_type", "is_marketing", "signup_date", "business",
    "applied_business", "in_progress_business", "completed_business",
    "is_test", "kdt_funnel_stage", "hh_funnel_stage", "has_card",
)


def assemble_profiles(accounts: DataFrame, resolved: DataFrame, applied: DataFrame,
                      in_progress: DataFrame, completed: DataFrame, stage_a: DataFrame,
                      stage_b: DataFrame, cards: DataFrame) -> DataFrame:
    """The 17-column profile: accounts left-joined with the per-user parts.

    Defaults: lists ``[]``, stages ``{}``, ``is_test`` and ``has_card`` false;
    ``is_marketing`` keeps NULL; ``user_type`` is always ``active``.
    """
    base = accounts.select(
        F.col("_id").alias("external_id"),
        F.col("name").alias("first_name"),
        "birthyear", "birthday",
        compose_phone(F.col("country_code"), F.col("phone")).alias("phone"),
        "email",
        F.col("marketing").alias("is_marketing"),
        signup_date(F.col("created_at"), F.col("last_login_at"), F.col("marketing_date")).alias("signup_date"),
        F.col("is_test").alias("_is_test"),
    )
    parts: Sequence[DataFrame] = (
        resolved.withColumnRenamed("user_id", "external_id"), applied,
        in_progress, completed, stage_a, stage_b, cards,
    )
    joined = base
    for p in parts:
        joined = joined.join(p.hint("merge"), "external_id", "left")
    return joined.select(
        "external_id", "first_name", "birthyear", "birthday", "phone", "email",
        F.lit("active").alias("user_type"),
        "is_marketing", "signup_date",
        F.coalesce("business", "first_applied").alias("business"),
        F.coalesce("applied_business", F.lit("[]")).alias("applied_business"),
        F.coalesce("in_progress_business", F.lit("[]")).alias("in_progress_business"),
        F.coalesce("completed_business", F.lit("[]")).alias("completed_business"),
        F.coalesce("_is_test", F.lit(False)).alias("is_test"),
        F.coalesce("kdt_funnel_stage", F.lit(EMPTY_OBJECT)).alias("kdt_funnel_stage"),
        F.coalesce("hh_funnel_stage", F.lit(EMPTY_OBJECT)).alias("hh_funnel_stage"),
        F.coalesce("has_card", F.lit(False)).alias("has_card"),
    )


__all__ = [
    "ProfileConfig", "merge_card_flags", "latest_per_user", "latest_stage_a",
    "latest_stage_b", "latest_stage_b_rows", "profile_phone", "derive_signup_date",
    "signup_date", "assemble_profiles", "PROFILE_COLUMNS",
]
