"""Source checks, reference integrity, event-log measurements and reach estimates."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import ProfileConfig
from profilesync.operators import cleaning, quality
from profilesync.operators.event_table import load_events
from profilesync.plans.common import signup_rows_of, sources, warehouse_or_new
from profilesync.sources.sinks import append_table
from profilesync.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

CHECKS_TABLE = "source_checks"


def source_check_counts(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    tables = {name: src.read(name) for name in SCHEMAS}
    extract = cleaning.clean_extract(cleaning.bind_extract_columns(tables["profile_extract"]))
    tables["profile_extract"] = extract
    return quality.validate_sources(tables, extract_rejected=~F.col("_kept"))


def validate_sources(spark: SparkSession, root: str, warehouse: str | None = None,
                     fail_on: tuple[str, ...] = ()) -> DataFrame:
    """Violating rows per (table, check), stored with the run's time.

    Checks named in ``fail_on`` (as ``table.check`` or ``check``) raise when
    they find violations; every other non-zero check is logged as a warning.
    """
    wh = warehouse_or_new(spark, warehouse, "validate-sources")
    counts = source_check_counts(spark, root)
    checked_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    append_table(counts.withColumn("checked_at", F.lit(checked_at).cast("timestamp_ntz")), f"{wh}/{CHECKS_TABLE}")
    stored = spark.read.parquet(f"{wh}/{CHECKS_TABLE}").where(F.col("checked_at") == F.lit(checked_at).cast("timestamp_ntz"))
    failures = []
    for r in stored.where((F.col("violations") > 0) & (F.col("check_name") != "row_count")).collect():
        key = f"{r['table_name']}.{r['check_name']}"
        if key in fail_on or r["check_name"] in fail_on:
            failures.append(f"{key}={r['violations']}")
        else:
            log.warning("source check %s found %d rows", key, r["violations"])
    if failures:
        raise ValueError("source checks failed: " + ", ".join(failures))
    return stored.select("table_name", "check_name", "violations")


def orphan_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per source, rows whose user id matches no account."""
    src = sources(spark, root)
    return quality.orphan_user_ids([
        ("event_log_a", src.event_log_a, F.col("user_id")),
        ("event_log_b", src.event_log_b, F.col("user_id")),
        ("applications_a", src.applications_a, F.col("user.onlineUserId")),
        ("applications_b", src.applications_b, F.col("user.onlineUserId")),
        ("enrolments_a", src.enrolments_a, F.col("online_user_id")),
        ("enrolments_b", src.enrolments_b, F.col("online_user_id")),
        ("card_registry", src.card_registry, F.col("user_id")),
    ], src.accounts)


def event_duplicates(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Exact copies and re-uploads per event log."""
    src = sources(spark, root)
    return quality.event_duplicates("event_log_a", src.event_log_a, config.signup_rules_a).unionByName(
        quality.event_duplicates("event_log_b", src.event_log_b, config.signup_rules_b))


def signup_arrival_delays(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """How late signup events reach each log, by delay bucket."""
    src = sources(spark, root)
    return quality.signup_arrival_delays("event_log_a", src.event_log_a, config.signup_rules_a).unionByName(
        quality.signup_arrival_delays("event_log_b", src.event_log_b, config.signup_rules_b))


def approx_event_reach(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct users per (log, event type)."""
    src = sources(spark, root)
    both = src.event_log_a.select(F.lit("event_log_a").alias("log"), "event_type", "user_id").unionByName(
        src.event_log_b.select(F.lit("event_log_b").alias("log"), "event_type", "user_id"))
    return quality.approx_distinct_users(both, ["log", "event_type"]).select(
        "log", "event_type", "events", "approx_users")


def approx_signup_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users and exact signup rows per signup channel."""
    rows = signup_rows_of(sources(spark, root)).where(F.col("user_id").isNotNull())
    return quality.approx_distinct_users(rows, ["business"]).select(
        "business", "approx_users", F.col("events").alias("signup_events"))


def channel_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Users whose signup events name more than one channel."""
    return quality.channel_conflicts(signup_rows_of(sources(spark, root)))


def event_log_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load both event logs into ``<warehouse>/events``, one row per event whatever its deliveries."""
    src = sources(spark, root)
    logs = {name: src.read(name) for name in ("event_log_a", "event_log_b")}
    return load_events(spark, logs, f"{warehouse_or_new(spark, warehouse, 'event-load')}/events")
