"""Signup attribution over event-log streams.

Both logs are read as file streams with their declared schemas. No watermark
is set, so an event is accepted however late it arrives; both queries keep a
checkpoint, so a stopped query restarts where it left off.

* ``stream_signup_channels`` appends one channel row per matching event to
  the signup table through the file sink, which commits each micro-batch
  exactly once through its metadata log.
* ``stream_channel_per_user`` keeps one state row per user (the greatest
  non-NULL channel so far) and writes the users each micro-batch changed
  into that batch's own folder of the channel table; a replayed batch
  overwrites its folder. The maximum is order-independent, so the current
  channel of a user is the maximum over its update rows. Every 50 micro-batches
  are folded into a snapshot, so that reads stay short; updates that the snapshot
  before it holds are then deleted, if this run of the stream wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import ProfileConfig
from profilesync.operators.attribution import attribute_signups, resolve_channel
from profilesync.plans.common import warehouse_or_new
from profilesync.sources.schemas import EVENT_LOG
from profilesync.sources.sinks import delete_folder, path_exists

#: The stream's signup table. Batch builds replace ``signup_channels`` whole, which a stream's table must not be.
LIVE_TABLE = "signup_channels_live"
#: Micro-batches after which the current channels are folded into a snapshot.
SNAPSHOT_EVERY = 50


def event_streams(spark: SparkSession, path_a: str, path_b: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(EVENT_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path_a), reader.parquet(path_b)


def signup_stream(spark: SparkSession, path_a: str, path_b: str,
                  config: ProfileConfig = ProfileConfig()) -> DataFrame:
    a, b = event_streams(spark, path_a, path_b)
    return attribute_signups([(a, config.signup_rules_a), (b, config.signup_rules_b)])


def stream_signup_channels(spark: SparkSession, path_a: str, path_b: str, table: str, checkpoint: str,
                           config: ProfileConfig = ProfileConfig(), available_now: bool = True):
    """Start the append stream into ``table``; returns the streaming query."""
    writer = (
        signup_stream(spark, path_a, path_b, config).writeStream
        .format("parquet").option("path", table).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _write_updates(table: str):
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{table}/updates/batch={batch_id}"
        if not path_exists(batch.sparkSession, folder):
            written.append((batch_id, folder))
        batch.write.mode("overwrite").parquet(folder)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            current = current_channels(batch.sparkSession, table, before=batch_id)
            current.write.mode("overwrite").parquet(f"{table}/snapshots/upto={batch_id}")
            while written and written[0][0] <= batch_id - SNAPSHOT_EVERY:
                delete_folder(batch.sparkSession, written.pop(0)[1])
    return write


def stream_channel_per_user(spark: SparkSession, path_a: str, path_b: str, table: str, checkpoint: str,
                            config: ProfileConfig = ProfileConfig(), available_now: bool = True):
    """Start the per-user channel stream; returns the streaming query."""
    per_user = resolve_channel(signup_stream(spark, path_a, path_b, config))
    writer = (
        per_user.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_updates(table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_channels(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Each user's current channel: the latest snapshot and the updates after it.

    ``before`` leaves out snapshots from that micro-batch on.
    """
    rows = spark.read.schema("user_id string, business string, batch long").parquet(f"{table}/updates")
    if path_exists(spark, f"{table}/snapshots"):
        snapshots = spark.read.schema("user_id string, business string, upto long").parquet(f"{table}/snapshots")
        usable = snapshots if before is None else snapshots.where(F.col("upto") < before)
        last = usable.agg(F.max("upto")).first()[0]
        if last is not None:
            rows = rows.where(F.col("batch") > last).union(snapshots.where(F.col("upto") == last))
    return rows.groupBy("user_id").agg(F.max("business").alias("business"))


def log_files(root: str, name: str) -> str:
    """Pattern of a log's files in ``root``: ``<name>.parquet`` and later ``<name>*.parquet`` arrivals."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def signup_channels_stream(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the signup stream over both logs until caught up; return the signup table."""
    wh = warehouse_or_new(spark, warehouse, "signup-stream")
    q = stream_signup_channels(spark, log_files(root, "event_log_a"), log_files(root, "event_log_b"),
                               f"{wh}/{LIVE_TABLE}", f"{wh}/checkpoints/signup_channels")
    q.awaitTermination()
    return spark.read.parquet(f"{wh}/{LIVE_TABLE}").select("user_id", "business")


def channel_per_user_stream(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the per-user channel stream until caught up; return the current channels."""
    wh = warehouse_or_new(spark, warehouse, "channel-stream")
    q = stream_channel_per_user(spark, log_files(root, "event_log_a"), log_files(root, "event_log_b"),
                                f"{wh}/user_channels", f"{wh}/checkpoints/user_channels")
    q.awaitTermination()
    return current_channels(spark, f"{wh}/user_channels")
