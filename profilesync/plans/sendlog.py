"""Queries over the delivery log of earlier upload runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilesync.operators import sendlog
from profilesync.plans.common import sources, warehouse_or_new
from profilesync.sources.sinks import read_snapshot, write_snapshot


def batch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Final outcome of every logged batch."""
    return sendlog.batch_outcomes(sources(spark, root).send_log)


def run_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-run totals of delivered, recovered, failed and never-sent batches."""
    return sendlog.run_report(sources(spark, root).send_log)


def logged_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Batches of earlier runs that failed on every attempt, with the last error."""
    return sendlog.logged_dead_letters(sources(spark, root).send_log)


def resume_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """Planned batches of earlier runs that were not delivered yet."""
    return sendlog.resume_plan(sources(spark, root).send_log)


def fold_send_log(spark: SparkSession, log: DataFrame, table: str) -> DataFrame:
    """Fold log lines into the compacted table at ``table`` and return it.

    The result becomes the current snapshot when it is complete, so a fold that stopped
    part way is simply repeated; folding the same lines twice changes nothing.
    """
    return write_snapshot(sendlog.fold(read_snapshot(spark, table), log), table)


def ledger_compaction(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fold the delivery log into a table with one row per run and batch, which the reports read as well."""
    return fold_send_log(spark, sources(spark, root).send_log, f"{warehouse_or_new(spark, warehouse, 'compaction')}/compacted_log")
