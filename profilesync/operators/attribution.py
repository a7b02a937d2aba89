"""Signup attribution: which channel does each user belong to?

``attribute_signups`` turns the signup events of both product logs into
``(user_id, business)`` rows, one per matching event. ``resolve_channel``
reduces them to one channel per user, ``applied_programs`` lists the
programs a user applied to, and ``channel_with_fallback`` gives every account
its channel, falling back to the first applied program.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesync.config import SignupRule
from profilesync.functions.json import json_object_field


def _rule_value(rule: SignupRule, props: Column) -> Column:
    if rule.channel is not None:
        return F.lit(rule.channel)
    value = json_object_field(props, rule.property)
    if rule.null_if is not None:
        value = F.nullif(value, F.lit(rule.null_if))
    return value


def signup_rows(events: DataFrame, rules: Sequence[SignupRule]) -> DataFrame:
    """Matching events of one log as ``(user_id, business)``.

    One scan: the event-type filter is pushed into the Parquet read, and a
    single ``CASE`` picks the channel rule, so no event is read twice.
    """
    types = [r.event_type for r in rules]
    business = None
    for r in rules:
        cond = F.col("event_type") == F.lit(r.event_type)
        value = _rule_value(r, F.col("event_properties"))
        business = F.when(cond, value) if business is None else business.when(cond, value)
    return (
        events.where(F.col("event_type").isin(types))
        .select("user_id", business.cast("string").alias("business"))
    )


def attribute_signups(logs: Sequence[tuple[DataFrame, Sequence[SignupRule]]]) -> DataFrame:
    """Signup-channel rows of several logs, as a bag union.

    Repeated events and events without a user id are kept.
    """
    parts = [signup_rows(df, rules) for df, rules in logs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_channel(channels: DataFrame) -> DataFrame:
    """One channel per user: the greatest non-NULL value by code point.

    Time plays no part, so ``sc`` beats ``kdt`` beats ``hh``. The maximum is
    combined map-side, so a user with a huge share of events costs one row
    per map task in the shuffle.
    """
    return (
        channels.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("business").alias("business"))
    )


def applied_programs(applications: Mapping[str, DataFrame]) -> DataFrame:
    """Programs each user applied to, as ``(external_id, applied_business, first_applied)``.

    ``applications`` maps a program tag to its applications table (with a
    ``user.onlineUserId`` column). Every application counts, whatever its
    status. Each program becomes a 0/1 indicator so that the aggregation is
    a plain hash aggregate with map-side combining; the sorted JSON list and
    the smallest tag are built from the indicators.
    """
    tags = sorted(applications)
    parts = []
    for tag, apps in applications.items():
        parts.append(apps.select(
            F.col("user.onlineUserId").alias("external_id"),
            *[F.lit(1 if t == tag else 0).alias(f"_has_{i}") for i, t in enumerate(tags)],
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    flags = (
        union.where(F.col("external_id").isNotNull())
        .groupBy("external_id")
        .agg(*[F.max(f"_has_{i}").alias(f"_has_{i}") for i in range(len(tags))])
    )
    present = [F.when(F.col(f"_has_{i}") == 1, F.lit(t)) for i, t in enumerate(tags)]
    listed = F.filter(F.array(*present), lambda x: x.isNotNull())
    return flags.select(
        "external_id",
        F.to_json(listed).alias("applied_business"),
        F.coalesce(*present).alias("first_applied"),
    )


def channel_with_fallback(accounts: DataFrame, resolved: DataFrame, applied: DataFrame) -> DataFrame:
    """Every account's channel, falling back to its first applied program.

    An empty-string channel is a value, so it blocks the fallback.
    """
    base = accounts.select(F.col("_id").alias("external_id"))
    joined = (
        base.join(resolved.withColumnRenamed("user_id", "external_id"), "external_id", "left")
        .join(applied, "external_id", "left")
    )
    return joined.select(
        "external_id",
        F.coalesce("business", "first_applied").alias("business"),
        F.coalesce("applied_business", F.lit("[]")).alias("applied_business"),
    )
