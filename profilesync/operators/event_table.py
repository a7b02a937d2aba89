"""One lasting table of all events, without repeated deliveries.

Rows are stored by day, sorted by log and event type, so that a reader of one day or type
skips the rest. Loading more rows rewrites only the days they touch. Of an event that was
delivered several times, the row that the server received first stays, so portions may
come in any order and again. A later delivery carries the event's own time, and so falls
on the same day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.session import new_run_dir
from profilesync.sources.sinks import path_exists, replace_table

EVENT_COLUMNS = ("insert_id", "user_id", "device_id", "event_type", "event_time", "server_upload_time", "session_id", "analytics_id", "event_properties")
TABLE_COLUMNS = ("log", "event_day", *EVENT_COLUMNS)
SCHEMA = ("insert_id string, user_id string, device_id string, event_type string, event_time timestamp_ntz, server_upload_time timestamp_ntz, "
          "session_id long, analytics_id long, event_properties string, log string, event_day date")


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``log`` and ``insert_id``: the first received, copies by their content.

    Each task keeps one row per event before anything is shuffled.
    """
    others = [c for c in EVENT_COLUMNS if c not in ("insert_id", "server_upload_time")]
    return events.groupBy("log", "insert_id").agg(F.min(F.struct("server_upload_time", *others)).alias("e")).select(
        "log", F.to_date("e.event_time").alias("event_day"), "insert_id", *[F.col(f"e.{c}") for c in EVENT_COLUMNS[1:]])


def read_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(table).select(*TABLE_COLUMNS)


def load_events(spark: SparkSession, logs: dict[str, DataFrame], table: str) -> DataFrame:
    """Add the events of ``logs`` (by name) to ``table`` and return it.

    A load that stopped part way has replaced some days; repeating it ends in the same table.
    """
    events = reduce(DataFrame.unionByName, [log.select(F.lit(name).alias("log"), *EVENT_COLUMNS) for name, log in logs.items()])
    new, mode = first_deliveries(events), "static"
    if path_exists(spark, table):
        mode = "dynamic"  # days without new events stay as they are
        new = replace_table(new, new_run_dir(spark, "new-events"))
        days = new.select(F.col("event_day").alias("day")).distinct()
        known = read_events(spark, table).join(F.broadcast(days), F.col("event_day").eqNullSafe(F.col("day")), "left_semi")
        merged = first_deliveries(new.unionByName(known).select("log", *EVENT_COLUMNS))
        new = replace_table(merged, new_run_dir(spark, "merged-days"))
    # Days are spread over files by their size, so a large one takes several tasks.
    new.hint("rebalance", F.col("event_day")).sortWithinPartitions("event_day", "log", "event_type").write.mode("overwrite").option(
        "partitionOverwriteMode", mode).partitionBy("event_day").parquet(table)
    return read_events(spark, table)
