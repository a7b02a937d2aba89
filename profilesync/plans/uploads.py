"""Uploading a folder of profile extracts, each as a delivery run of its own.

All files are read, cleaned, cut into batches and sent together, keyed by run, so that
thousands of small files take as many Spark jobs as one large file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import DeliveryConfig
from profilesync.operators import batching, cleaning, delivery
from profilesync.operators.sizing import spread
from profilesync.plans.common import warehouse_or_new
from profilesync.plans.delivery import new_run_id, store_payloads
from profilesync.session import new_run_dir
from profilesync.sources.extract import read_csv_as_text
from profilesync.sources.sinks import replace_table


#: Local paths are written with one slash or three.
LOCAL = "^file:/+"


def _entries(spark: SparkSession, folder: str) -> tuple[list[tuple[str, str]], int]:
    """Name and encoded name of everything in ``folder``, and the place of these names in a split path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = [s.getPath() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    found = [(p.getName(), re.sub(LOCAL, "/", p.toUri().toString()).split("/")) for p in found if p.getName()[0] not in "_."]
    return [(name, parts[-1]) for name, parts in found], len(found[0][1]) if found else 1


def _append(table: DataFrame, path: str) -> None:
    table.write.mode("append").partitionBy("run_id").parquet(path)


def upload_folder_job(spark: SparkSession, folder: str, transport, warehouse: str | None = None,
                      config: DeliveryConfig = DeliveryConfig(), multi_line: bool = True) -> DataFrame:
    """Upload every CSV file (or folder of CSV parts) in ``folder``; one row per file with its run's totals.

    Runs keep ``payloads``, ``ledger``, ``dead_letters``, ``rejected_rows`` and ``phone_audits``
    below ``warehouse`` by ``run_id``, which ends with the file's name; ``resume_upload_run``
    continues one of them. Turn ``multi_line`` off for large files without line breaks in cells.
    """
    batching.check_batch_size(config.batch_size)
    transport.check()
    wh, upload = warehouse_or_new(spark, warehouse, "folder-upload"), new_run_id()
    entries, depth = _entries(spark, folder)
    run_of = lambda encoded: f"{upload}-{encoded.replace('%', '~')}"
    files = spark.createDataFrame([(name, run_of(encoded)) for name, encoded in entries], "file string, run_id string")
    if not entries:
        return _report(files, {})

    own = lambda table: table.where(F.startswith("run_id", F.lit(upload)))
    table = read_csv_as_text(spark, [f"{folder.rstrip('/')}/{name}" for name, _ in entries], multi_line, "source_path")
    run_id = F.concat(F.lit(f"{upload}-"), F.translate(F.element_at(F.split(F.regexp_replace("source_path", LOCAL, "/"), "/"), depth), "%", "~"))
    bound = cleaning.bind_extract_columns(spread(table).withColumn("run_id", run_id), keys=["run_id"])
    rows = replace_table(cleaning.checked_rows(bound, "run_id"), new_run_dir(spark, "cleaned-extracts"))
    kept = rows.where("kept")
    audit = cleaning.audit_phones(kept, "run_id")
    _append(rows.where("not kept").select("run_id", "rejected.*", F.lit(cleaning.REJECT_MISSING_IDENTIFIER).alias("reject_reason")), f"{wh}/rejected_rows")
    _append(audit, f"{wh}/phone_audits")

    payloads = batching.build_payloads(kept, config.batch_size, ("run_id",)).withColumn("batch_size", F.lit(config.batch_size))
    payloads = own(store_payloads(payloads, f"{wh}/payloads", config.batches_per_commit))
    ledger = lambda: own(delivery.read_ledger(spark, f"{wh}/ledger", of_runs=True))
    delivery.send_pass(payloads, transport, 1, config, f"{wh}/ledger")
    delivery.send_pass(payloads, transport, 2, config, f"{wh}/ledger", delivery.settled(delivery.pending_retries(ledger())))
    _append(delivery.dead_letters(payloads, ledger()), f"{wh}/dead_letters")
    return _report(files, {
        "rows": rows.groupBy("run_id").agg(F.count("*").alias("records_read"), F.count_if("kept").alias("records_kept"), F.count_if(~F.col("kept")).alias("records_rejected")),
        "audit": audit.groupBy("run_id").agg(F.count("*").alias("invalid_phones")),
        "payloads": payloads.groupBy("run_id").agg(F.count("*").alias("batches")),
        "ledger": delivery.delivery_summary(ledger(), "run_id").select("run_id", "attempts", "records_delivered", "records_recovered", "records_failed")})


def _report(files: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """One row per file; counts that a file lacks are 0."""
    for part in parts.values():
        files = files.join(part, "run_id", "left")
    counts = ["records_read", "records_kept", "records_rejected", "invalid_phones", "batches", "attempts", "records_delivered", "records_recovered", "records_failed"]
    count = lambda c: F.coalesce(F.col(c) if parts else F.lit(None), F.lit(0)).cast("long")
    return files.select("file", *[count(c).alias(c) for c in counts]).withColumn("success", (F.col("records_failed") == 0) & (F.col("records_kept") > 0))
