"""Shared plumbing of the jobs: sources, warehouse folders, signup rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilesync.config import ProfileConfig
from profilesync.operators.attribution import attribute_signups
from profilesync.session import new_run_dir
from profilesync.sources.tables import SourceTables


def sources(spark: SparkSession, root: str) -> SourceTables:
    return SourceTables(spark, root)


def warehouse_or_new(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse.rstrip("/") if warehouse else new_run_dir(spark, label)


def signup_rows_of(src: SourceTables, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Signup-channel rows of both logs, as the attribution job stores them."""
    return attribute_signups([
        (src.event_log_a, config.signup_rules_a),
        (src.event_log_b, config.signup_rules_b),
    ])
