"""The profile build and the queries over its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import ProfileConfig
from profilesync.functions.phones import is_international_phone
from profilesync.operators import attribution, enrolment, profile
from profilesync.plans.attribution import signup_attribution_job
from profilesync.plans.common import signup_rows_of, sources, warehouse_or_new
from profilesync.plans.courses import active_pairs, completed_pairs
from profilesync.sources.sinks import replace_table
from profilesync.sources.tables import SourceTables

PROFILES_TABLE = "profiles"


def merge_card_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each user holds a training card, from enrolments and the card registry."""
    src = sources(spark, root)
    return profile.merge_card_flags(src.enrolments_a, src.card_registry)


def latest_stage_a(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Program A: latest application stage per user, as JSON text."""
    return profile.latest_stage_a(sources(spark, root).applications_a, config.time_zone)


def latest_stage_b(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Program B: latest application stage per user, named from the catalogue, as JSON text."""
    src = sources(spark, root)
    return profile.latest_stage_b(src.applications_b, src.stages, config.time_zone)


def compose_phone(spark: SparkSession, root: str) -> DataFrame:
    """Each account's full phone number as the profile stores it."""
    return profile.profile_phone(sources(spark, root).accounts)


def derive_signup_date(spark: SparkSession, root: str) -> DataFrame:
    """Each account's signup day."""
    return profile.derive_signup_date(sources(spark, root).accounts)


def assemble_from(src: SourceTables, channels: DataFrame, config: ProfileConfig) -> DataFrame:
    """The profile plan over ``src`` given the signup-channel rows."""
    return profile.assemble_profiles(
        src.accounts,
        attribution.resolve_channel(channels),
        attribution.applied_programs({config.program_a_tag: src.applications_a,
                                      config.program_b_tag: src.applications_b}),
        enrolment.course_list(active_pairs(src, config), "in_progress_business"),
        enrolment.course_list(completed_pairs(src, config), "completed_business"),
        profile.latest_stage_a(src.applications_a, config.time_zone),
        profile.latest_stage_b(src.applications_b, src.stages, config.time_zone),
        profile.merge_card_flags(src.enrolments_a, src.card_registry),
    )


def build_profiles(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """The profile table as a lazy plan, without writing anything."""
    src = sources(spark, root)
    return assemble_from(src, signup_rows_of(src, config), config)


def profile_build_job(spark: SparkSession, root: str, warehouse: str | None = None,
                      config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Rebuild the signup-channel table, then the profile table, in one run.

    Both tables are written below ``warehouse`` (replacing earlier versions);
    the profiles are read from the freshly written signup table and returned
    as stored.
    """
    wh = warehouse_or_new(spark, warehouse, "profile-build")
    channels = signup_attribution_job(spark, root, wh, config)
    profiles = assemble_from(sources(spark, root), channels, config)
    return replace_table(profiles, f"{wh}/{PROFILES_TABLE}")


def stage_distribution(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Users per (program, latest stage name); NULL name for ``{}``."""
    src = sources(spark, root)
    a = profile.latest_stage_a(src.applications_a, config.time_zone, column="stage")
    b = profile.latest_stage_b(src.applications_b, src.stages, config.time_zone, column="stage")
    both = a.select(F.lit(config.program_a_tag).alias("program"), "stage").unionByName(
        b.select(F.lit(config.program_b_tag).alias("program"), "stage"))
    named = both.select("program", F.get_json_object("stage", "$.funnel_name").alias("funnel_name"))
    return named.groupBy("program", "funnel_name").agg(F.count(F.lit(1)).alias("n_users"))


def unmatched_stage_ids(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Stage ids of users' latest program B applications missing from the catalogue."""
    src = sources(spark, root)
    latest = profile.latest_stage_b_rows(src.applications_b).where(F.col("stage").isNotNull())
    missing = latest.join(src.stages.select(F.col("_id").alias("stage")), "stage", "left_anti")
    return missing.groupBy(F.col("stage").alias("funnel_id")).agg(F.count(F.lit(1)).alias("n_users"))


def fallback_coverage(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """How profiles got their channel: events, applied-program fallback, or none."""
    src = sources(spark, root)
    resolved = attribution.resolve_channel(signup_rows_of(src, config)).withColumnRenamed("user_id", "external_id")
    applied = attribution.applied_programs({config.program_a_tag: src.applications_a,
                                            config.program_b_tag: src.applications_b})
    rows = (
        src.accounts.select(F.col("_id").alias("external_id"))
        .join(resolved, "external_id", "left")
        .join(applied.select("external_id", "first_applied"), "external_id", "left")
    )
    has_event = F.col("business").isNotNull()
    has_fallback = ~has_event & F.col("first_applied").isNotNull()
    return rows.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(has_event).alias("from_events"),
        F.count_if(has_event & (F.col("business") == F.lit(""))).alias("empty_channel"),
        F.count_if(has_fallback).alias("from_fallback"),
        F.count_if(~has_event & ~has_fallback).alias("without_business"),
    )


def audit_profile_phones(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose composed phone is present but not in international form."""
    phones = profile.profile_phone(sources(spark, root).accounts)
    return phones.where(
        F.col("phone").isNotNull() & (F.col("phone") != F.lit("")) & ~is_international_phone(F.col("phone"))
    )
