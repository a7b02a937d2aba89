"""The daily sync: only what changed since the last delivery is sent.

``<warehouse>/delivered`` holds, by run, the records that the destination took. The
latest of each user is what the next run compares with, so failed records stay due and a
run without changes sends nothing. Before the first run, a previous export stands in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import DeliveryConfig, ProfileConfig
from profilesync.operators import batching, cleaning, delivery
from profilesync.plans.common import sources, warehouse_or_new
from profilesync.plans.delivery import _run_path, deliver_run, new_run_id
from profilesync.plans.handoff import attribute_removals, changed_records, records_from_profiles
from profilesync.plans.profiles import profile_build_job
from profilesync.session import new_run_dir
from profilesync.sources.sinks import path_exists, replace_table

DELIVERED = "delivered"
SUMMARY = ("profiles long, records_rejected long, records_new long, records_changed long, records_unchanged long, batches long, "
           "attempts long, records_delivered long, records_recovered long, records_failed long, success boolean")


def delivered_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """What the destination holds by the runs so far: the records of each user's latest run."""
    rows = spark.read.schema("external_id string, record string, run_id string").parquet(f"{warehouse}/{DELIVERED}")
    latest = rows.groupBy("external_id").agg(F.max("run_id").alias("run_id"))
    return rows.join(latest, ["external_id", "run_id"], "left_semi").select("external_id", "record")


def profile_delta_sync(spark: SparkSession, root: str, transport, warehouse: str | None = None,
                       profile_config: ProfileConfig = ProfileConfig(), config: DeliveryConfig = DeliveryConfig()) -> DataFrame:
    """Rebuild the profiles and send the records that are new or changed; one summary row.

    The first run in a warehouse takes the ``profile_extract`` below ``root`` as delivered.
    The run's payloads, ledger, phone audit and dead letters carry its ``run_id``. A run that
    stopped before its end is made up for by the next: what it had not noted is sent again.
    """
    batching.check_batch_size(config.batch_size)
    transport.check()
    wh, run_id = warehouse_or_new(spark, warehouse, "delta-sync"), new_run_id()
    profiles = profile_build_job(spark, root, wh, profile_config)
    if not path_exists(spark, f"{wh}/{DELIVERED}"):
        exported = cleaning.to_attributes(cleaning.bind_extract_columns(sources(spark, root).profile_extract))
        replace_table(exported.where("external_id is not null").select("external_id", "record").distinct(), _run_path(wh, DELIVERED, "export"))
    current = replace_table(records_from_profiles(profiles), new_run_dir(spark, "current-records"))
    due = replace_table(changed_records(current, delivered_records(spark, wh)), new_run_dir(spark, "due-records"))

    sent = due.select("external_id", F.get_json_object("record", "$.email").alias("email"),
                      F.struct(F.get_json_object("record", "$.phone").alias("phone")).alias("attrs"))
    replace_table(cleaning.audit_phones(sent), _run_path(wh, "phone_audits", run_id))
    totals = deliver_run(spark, due, wh, transport, config, run_id)
    if totals["records"]:
        taken = delivery.read_ledger(spark, _run_path(wh, "ledger", run_id)).where("ok").select("batch_no")
        placed = batching.batch_slices(batching.record_positions(due), config.batch_size)
        taken = placed.join(taken, "batch_no", "left_semi").select("record").distinct()
        replace_table(due.where("external_id is not null").select("external_id", "record").join(taken, "record", "left_semi").select(
            "external_id", "record"), _run_path(wh, DELIVERED, run_id))

    kinds = {r["change_kind"]: r["count"] for r in due.groupBy("change_kind").count().collect()}
    n_profiles, n_records = profiles.count(), current.count()
    row = {name: totals[name] for name in ("batches", "attempts", "records_delivered", "records_recovered", "records_failed")} | {
        "profiles": n_profiles, "records_rejected": n_profiles - n_records, "records_new": kinds.get("new", 0),
        "records_changed": kinds.get("changed", 0), "records_unchanged": n_records - totals["records"], "success": totals["records_failed"] == 0}
    return spark.createDataFrame([row], SUMMARY)


def send_attribute_removals(spark: SparkSession, root: str, transport, warehouse: str | None = None,
                            profile_config: ProfileConfig = ProfileConfig(), config: DeliveryConfig = DeliveryConfig()) -> DataFrame:
    """Clear, in a run of its own, the attributes that users no longer have; returns the records sent."""
    wh, run_id = warehouse_or_new(spark, warehouse, "attribute-removals"), new_run_id()
    transport.check()
    records = replace_table(attribute_removals(spark, root, profile_config), _run_path(wh, "attribute_removals", run_id))
    deliver_run(spark, records, wh, transport, config, run_id)
    return records
