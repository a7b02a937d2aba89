"""Signup attribution jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import ProfileConfig
from profilesync.operators import attribution as ops
from profilesync.operators import profile
from profilesync.plans.common import signup_rows_of, sources, warehouse_or_new
from profilesync.plans.courses import active_pairs, completed_pairs
from profilesync.sources.schemas import SIGNUP_CHANNELS
from profilesync.sources.sinks import replace_table

SIGNUP_TABLE = "signup_channels"


def signup_attribution_job(spark: SparkSession, root: str, warehouse: str | None = None,
                           config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Rebuild the signup-channel table: one row per signup event of either log.

    Writes ``<warehouse>/signup_channels``, replacing the previous table, and
    returns it as stored.
    """
    wh = warehouse_or_new(spark, warehouse, "signup-attribution")
    rows = signup_rows_of(sources(spark, root), config)
    stored = replace_table(rows, f"{wh}/{SIGNUP_TABLE}")
    return stored.select(*[stored[f.name].cast(f.dataType) for f in SIGNUP_CHANNELS.fields])


def resolve_channel(spark: SparkSession, root: str) -> DataFrame:
    """One signup channel per user: the greatest non-NULL value."""
    return ops.resolve_channel(signup_rows_of(sources(spark, root)))


def applied_program_tables(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()):
    src = sources(spark, root)
    return {config.program_a_tag: src.applications_a, config.program_b_tag: src.applications_b}


def applied_programs(spark: SparkSession, root: str) -> DataFrame:
    """Programs each user applied to, and the smallest program tag."""
    return ops.applied_programs(applied_program_tables(spark, root))


def channel_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Every account's channel, falling back to its first applied program."""
    src = sources(spark, root)
    return ops.channel_with_fallback(
        src.accounts,
        ops.resolve_channel(signup_rows_of(src)),
        ops.applied_programs(applied_program_tables(spark, root)),
    )


def _account_channels(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    """``accounts`` (one row per ``external_id``) with ``business``, the channel of their signup events alone."""
    channels = ops.resolve_channel(signup_rows_of(sources(spark, root))).withColumnRenamed("user_id", "external_id")
    return accounts.join(channels, "external_id", "left")


def signup_channel_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by month of signup and signup channel; NULL where either is unknown."""
    accounts = _account_channels(spark, root, profile.derive_signup_date(sources(spark, root).accounts))
    month = F.trunc("signup_date", "month").alias("signup_month")
    return accounts.groupBy(month, "business").agg(F.count("*").alias("n_users"))


def channel_outcomes(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Per signup channel its users, and how many of them applied, took a course and completed one.

    Applicants without a channel stay without one: the usual fallback to applied programs
    would give channels to applicants only.
    """
    src = sources(spark, root)
    applied = [apps.select(F.col("user.onlineUserId").alias("external_id")) for apps in (src.applications_a, src.applications_b)]
    users = {"applied": applied, "enrolled": [p.select("external_id") for p in (*active_pairs(src, config), *completed_pairs(src, config))],
             "completed": [p.select("external_id") for p in completed_pairs(src, config)]}
    seen = None
    for kind, parts in users.items():
        for part in parts:
            part = part.select("external_id", *[F.lit(kind == other).alias(other) for other in users])
            seen = part if seen is None else seen.unionByName(part)
    seen = seen.groupBy("external_id").agg(*[F.bool_or(kind).alias(kind) for kind in users])
    accounts = _account_channels(spark, root, src.accounts.select(F.col("_id").alias("external_id"))).join(seen, "external_id", "left")
    return accounts.groupBy("business").agg(F.count("*").alias("n_users"), *[F.count_if(kind).alias(f"n_{kind}") for kind in users])
