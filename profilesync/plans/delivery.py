"""Batching, sending and reporting jobs.

``profile_upload_job`` reads a CSV extract and delivers it; the direct sync
builds profiles and delivers their records without a CSV. Both keep their
tables in one warehouse folder: quarantine, payloads, ledger, dead letters.
The last three are partitioned by ``run_id``, so that runs never mix: a new
run sends all of its own batches, whatever earlier runs have delivered.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilesync.config import DeliveryConfig, ProfileConfig
from profilesync.operators import batching, cleaning, delivery
from profilesync.operators.sizing import spread
from profilesync.plans.common import sources, warehouse_or_new
from profilesync.plans.handoff import records_from_profiles
from profilesync.plans.profiles import profile_build_job
from profilesync.session import new_run_dir
from profilesync.sources.extract import read_extract_csv
from profilesync.sources.sinks import replace_table

RUN_SUMMARY_SCHEMA = T.StructType([
    T.StructField(n, T.LongType()) for n in (
        "records_read", "records_kept", "records_rejected", "batches", "attempts",
        "records_delivered", "records_recovered", "records_failed", "dead_letter_batches")
] + [T.StructField("success", T.BooleanType())])


def _records(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.to_attributes(cleaning.bind_extract_columns(spread(sources(spark, root).profile_extract)))


def assign_batches(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """Batch numbers and sizes for the extract's records."""
    return batching.assign_batches(_records(spark, root), batching.check_batch_size(size))


def build_payloads(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """One request body per batch of the extract's records."""
    return batching.build_payloads(_records(spark, root), batching.check_batch_size(size))


def write_payloads(records: DataFrame, path: str, size: int,
                   batches_per_commit: int = DeliveryConfig.batches_per_commit) -> DataFrame:
    """Store the payloads of ``records`` before any request is made, with files of its own for each slice of batches."""
    payloads = batching.build_payloads(records, batching.check_batch_size(size))
    return store_payloads(payloads.withColumn("batch_size", F.lit(size)), path, batches_per_commit)


def store_payloads(payloads: DataFrame, path: str, batches_per_commit: int) -> DataFrame:
    """Store payloads in slices of about ``batches_per_commit`` batches; runs named by ``run_id`` go to folders of their own."""
    keys = [c for c in ("run_id",) if c in payloads.columns]
    before = F.lit(0)
    if keys:  # small runs share a slice, so that many of them take few passes
        sizes = payloads.groupBy("run_id").agg(F.max("batch_no").alias("batches"))
        earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
        payloads = payloads.join(sizes.select("run_id", F.coalesce(F.sum("batches").over(earlier), F.lit(0)).alias("before")), "run_id")
        before = F.col("before")
    number = F.floor((before + F.col("batch_no") - 1) / batches_per_commit).cast("int")
    payloads = payloads.withColumn("slice", number).drop("before")
    payloads.repartition("slice").write.mode("append" if keys else "overwrite").partitionBy(*keys, "slice").parquet(path)
    return payloads.sparkSession.read.schema(payloads.schema).parquet(path)


def send_batches(spark: SparkSession, payloads_path: str, ledger_path: str, transport,
                 config: DeliveryConfig = DeliveryConfig()) -> DataFrame:
    """First pass: send every stored payload once; return the ledger rows."""
    transport.check()
    payloads = spark.read.parquet(payloads_path)
    delivery.send_pass(payloads, transport, 1, config, ledger_path)
    return delivery.read_ledger(spark, ledger_path).select(*delivery.LEDGER_COLUMNS)


def retry_failed(spark: SparkSession, payloads_path: str, ledger_path: str, transport,
                 config: DeliveryConfig = DeliveryConfig()) -> DataFrame:
    """Resend each batch whose first attempt failed, once; return the full ledger."""
    transport.check()
    due = delivery.settled(delivery.pending_retries(delivery.read_ledger(spark, ledger_path)))
    delivery.send_pass(spark.read.parquet(payloads_path), transport, 2, config, ledger_path, due)
    return delivery.read_ledger(spark, ledger_path).select(*delivery.LEDGER_COLUMNS)


def write_dead_letters(spark: SparkSession, payloads_path: str, ledger_path: str, out_path: str) -> DataFrame:
    """Store batches that failed on both attempts with error and payload."""
    payloads = spark.read.parquet(payloads_path)
    return replace_table(delivery.dead_letters(payloads, delivery.read_ledger(spark, ledger_path)), out_path)


def summarize_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return delivery.delivery_summary(delivery.read_ledger(spark, ledger_path)).drop("attempts")


def new_run_id() -> str:
    """Ids of later runs are greater."""
    return f"run-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def _run_path(warehouse: str, table: str, run_id: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}/run_id={run_id}"


def deliver_run(spark: SparkSession, records: DataFrame, warehouse: str, transport, config: DeliveryConfig,
                run_id: str) -> dict[str, int]:
    """Store the payloads of ``records``, run both passes, store dead letters; the totals of the run."""
    payloads_path, ledger_path = (_run_path(warehouse, table, run_id) for table in ("payloads", "ledger"))
    payloads = write_payloads(records, payloads_path, config.batch_size, config.batches_per_commit)
    stored = payloads.agg(F.count(F.lit(1)).alias("batches"),
                          F.coalesce(F.sum("n_records"), F.lit(0)).alias("records")).first()
    totals = dict.fromkeys(("attempts", "records_delivered", "records_recovered", "records_failed", "dead_letter_batches"), 0)
    if stored["records"]:
        ledger = delivery.deliver(spark, payloads_path, ledger_path, transport, config)
        dead = replace_table(delivery.dead_letters(payloads, ledger), _run_path(warehouse, "dead_letters", run_id))
        found = delivery.delivery_summary(ledger).first().asDict()
        totals = {name: found.get(name) for name in totals} | {"dead_letter_batches": dead.count()}
    return stored.asDict() | totals


def deliver_records(spark: SparkSession, records: DataFrame, counts: dict, warehouse: str,
                    transport, config: DeliveryConfig) -> DataFrame:
    """``deliver_run`` as a run of its own; one summary row.

    ``counts`` holds ``records_read`` and, when known, ``records_kept`` and
    ``records_rejected``; missing ones are taken from the stored payloads
    (kept) and ``records_read`` (rejected). With no kept record nothing is
    sent and the run is not a success.
    """
    batching.check_batch_size(config.batch_size)
    transport.check()
    totals = deliver_run(spark, records, warehouse, transport, config, new_run_id())
    kept = totals.pop("records")
    row = {"records_kept": kept, "records_rejected": counts["records_read"] - kept} | counts | totals
    row["success"] = row["records_failed"] == 0 and row["records_kept"] > 0
    return spark.createDataFrame([row], RUN_SUMMARY_SCHEMA)


def upload_extract(spark: SparkSession, extract: DataFrame, transport, warehouse: str,
                   config: DeliveryConfig = DeliveryConfig()) -> DataFrame:
    """Clean an extract of text cells, quarantine bad rows and deliver the rest.

    The extract is read and cleaned once. ``quarantine`` and ``phone_audit``
    (sent records whose phone is not in international form) describe the latest run.
    """
    batching.check_batch_size(config.batch_size)
    transport.check()
    wh = warehouse.rstrip("/")
    rows = replace_table(cleaning.checked_rows(cleaning.bind_extract_columns(spread(extract))),
                         new_run_dir(spark, "cleaned-extract"))
    rejected, kept = rows.where("not kept"), rows.where("kept")
    replace_table(rejected.select("rejected.*", F.lit(cleaning.REJECT_MISSING_IDENTIFIER).alias("reject_reason")),
                  f"{wh}/quarantine")
    replace_table(cleaning.audit_phones(kept), f"{wh}/phone_audit")
    return deliver_records(spark, kept.select("external_id", "email", "record"), {"records_read": rows.count()},
                           wh, transport, config)


def profile_upload_job(spark: SparkSession, csv_path: str, transport, warehouse: str | None = None,
                       config: DeliveryConfig = DeliveryConfig(), multi_line: bool = True) -> DataFrame:
    """Upload a CSV profile extract (path or object-store URI) in batches with one retry.

    Turn ``multi_line`` off for a large single file without line breaks in cells.
    """
    batching.check_batch_size(config.batch_size)
    transport.check()
    wh = warehouse_or_new(spark, warehouse, "profile-upload")
    return upload_extract(spark, read_extract_csv(spark, csv_path, multi_line), transport, wh, config)


def run_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every request of the runs in ``warehouse``, as the send-log reports read it.

    The ledger's columns with ``run_id``, ``n_batches`` (that the run planned) and ``batch_size``.
    """
    wh = warehouse.rstrip("/")
    plans = spark.read.parquet(f"{wh}/payloads").groupBy("run_id").agg(
        F.count("*").alias("n_batches"), F.max("batch_size").alias("batch_size"))
    return spark.read.parquet(f"{wh}/ledger").where("attempt > 0").join(plans, "run_id")


def profile_sync_direct(spark: SparkSession, root: str, transport, warehouse: str | None = None,
                        profile_config: ProfileConfig = ProfileConfig(),
                        config: DeliveryConfig = DeliveryConfig()) -> DataFrame:
    """Build profiles, make their records directly and deliver them."""
    batching.check_batch_size(config.batch_size)
    transport.check()
    wh = warehouse_or_new(spark, warehouse, "profile-sync")
    profiles = profile_build_job(spark, root, wh, profile_config)
    counts = {"records_read": profiles.count()}
    return deliver_records(spark, records_from_profiles(profiles), counts, wh, transport, config)


def resume_upload_run(spark: SparkSession, warehouse: str, transport,
                      config: DeliveryConfig = DeliveryConfig(), run_id: str | None = None) -> DataFrame:
    """Restart a stopped upload run from its warehouse folder; the latest run unless ``run_id`` names one.

    Resends, from the stored payloads, every batch the run's ledger has not
    delivered, appends the new attempts and rewrites the dead letters; a
    batch recorded as delivered is never resent.
    """
    run_id = run_id or spark.read.parquet(f"{warehouse.rstrip('/')}/payloads").agg(F.max("run_id")).first()[0]
    payloads_path, ledger_path = (_run_path(warehouse, table, run_id) for table in ("payloads", "ledger"))
    ledger = delivery.resume_delivery(spark, payloads_path, ledger_path, transport, config)
    replace_table(delivery.dead_letters(spark.read.parquet(payloads_path), ledger), _run_path(warehouse, "dead_letters", run_id))
    return delivery.delivery_summary(ledger).drop("attempts")


def throttled_upload(spark: SparkSession, root: str, transport, warehouse: str | None = None,
                     config: DeliveryConfig = DeliveryConfig(resend_limited=True)) -> DataFrame:
    """Deliver the extract's records to a destination that limits requests; one row per batch.

    A batch refused because too many requests came is sent again when the destination's
    waiting time is over, as often as needed; only other failures use up its one retry.
    """
    wh, run_id = warehouse_or_new(spark, warehouse, "throttled-upload"), new_run_id()
    transport.check()
    deliver_run(spark, _records(spark, root), wh, transport, config, run_id)
    return delivery.batch_results(delivery.read_ledger(spark, _run_path(wh, "ledger", run_id)))
