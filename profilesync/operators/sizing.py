"""Spreading rows over tasks before CPU-heavy work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks before CPU-heavy work.

    A single large file (one Parquet row group, or a multi-line CSV, which
    cannot be split) is read by one task; spreading its rows lets the
    per-row cleaning use every core. Inputs that already have enough
    partitions are returned unchanged, so large inputs pay no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
