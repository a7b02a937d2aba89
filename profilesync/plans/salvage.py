"""Delivering the good records of batches that single bad records spoil."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import DeliveryConfig
from profilesync.operators import batching, delivery
from profilesync.plans.common import warehouse_or_new
from profilesync.plans.delivery import _run_path, deliver_run, new_run_id, store_payloads
from profilesync.session import new_run_dir
from profilesync.sources.sinks import replace_table

PART = ["batch_no", "first_record"]


def _quarters(parts: DataFrame) -> DataFrame:
    """Each part (an array of records) cut in up to four."""
    size = F.ceil(F.size("records") / 4).cast("int")
    starts = F.sequence(F.lit(0), F.size("records") - 1, size)
    return parts.select("batch_no", F.inline(F.transform(starts, lambda start: F.struct(
        (F.col("first_record") + start).alias("first_record"), F.slice("records", start + 1, size).alias("records")))))


def salvage_batches(spark: SparkSession, records: DataFrame, transport, warehouse: str | None = None,
                    config: DeliveryConfig = DeliveryConfig()) -> DataFrame:
    """Send ``records``; cut each batch that failed twice in quarters until its bad records stand alone.

    Every record is delivered once or among the returned rows (``external_id``, ``email``,
    ``record``), which are stored with the last answer below ``refused_records``. Each request,
    also of a part, has a ledger row with its batch and the position of its first record there.
    The rounds grow with the logarithm of the batch size, and each sends only parts that failed.
    Quarters take half the rounds that halves would, for about as many requests or fewer.
    """
    batching.check_batch_size(config.batch_size)
    transport.check()
    wh, run_id = warehouse_or_new(spark, warehouse, "salvage"), new_run_id()
    records = replace_table(records.select("record"), new_run_dir(spark, "records-to-salvage"))  # cut into batches twice
    if not deliver_run(spark, records, wh, transport, config, run_id)["records"]:
        return spark.createDataFrame([], "external_id string, email string, record string")
    ledger_path, refused_path = _run_path(wh, "ledger", run_id), _run_path(wh, "refused_records", run_id)
    ledger = delivery.read_ledger(spark, ledger_path)
    failed = ledger.where("attempt > 0").groupBy(*PART).agg(
        F.bool_or("ok").alias("ok"), F.max_by(F.struct("status", "detail"), "attempt").alias("answer")).where("not ok")
    parts = batching.batch_records(records, config.batch_size).select("batch_no", F.lit(1).cast("long").alias("first_record"), "records")
    parts = replace_table(parts.join(failed.hint("merge"), PART), new_run_dir(spark, "failed-parts"))
    attempt = 2
    while True:
        alone = parts.where(F.size("records") == 1).select(*PART, "answer.*", F.get("records", F.lit(0)).alias("record"))
        alone.write.mode("append").parquet(refused_path)
        parts = parts.where(F.size("records") > 1)
        if parts.isEmpty():
            break
        attempt += 1
        parts = _quarters(parts).withColumns({"n_records": F.size("records").cast("long"), "payload": batching.request_body(F.col("records"))})
        parts = store_payloads(parts, new_run_dir(spark, "batch-parts"), config.batches_per_commit)
        delivery.send_pass(parts, transport, attempt, config, ledger_path)
        answers = delivery.read_ledger(spark, ledger_path).where(F.col("attempt") == attempt).select(*PART, "ok", F.struct("status", "detail").alias("answer"))
        parts = replace_table(parts.join(answers.where("not ok").hint("merge"), PART).select(*PART, "records", "answer"), new_run_dir(spark, "failed-parts"))
    refused = spark.read.parquet(refused_path)
    return refused.select(F.from_json("record", "external_id string, email string").alias("id"), "record").select("id.*", "record")
