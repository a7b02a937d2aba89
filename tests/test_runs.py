"""Delivery runs that share a warehouse, and values that depend on strict parsing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from profilesync.config import DeliveryConfig
from profilesync.functions.json import json_object_field, parse_json_strict
from profilesync.functions.lists import decode_list
from profilesync.functions.stages import utc_iso_seconds
from profilesync.operators import sendlog
from profilesync.plans import delivery as jobs


class AcceptAll:
    def check(self):
        pass

    def send(self, batch_no, attempt, payload):
        return 201, "ok"


def test_second_run_in_one_warehouse_sends_all_of_its_records(spark, scratch_dir):
    config = DeliveryConfig(max_rate=None, batches_per_commit=1)
    for size in (60, 120):
        records = spark.range(size).select(F.to_json(F.struct(F.concat(F.lit(f"{size}-"), "id").alias("external_id"))).alias("record"))
        summary = jobs.deliver_records(spark, records, {"records_read": size}, scratch_dir, AcceptAll(), config).first()
        assert summary["records_delivered"] == size and summary["success"]
    assert spark.read.parquet(f"{scratch_dir}/ledger").select("run_id").distinct().count() == 2
    assert jobs.resume_upload_run(spark, scratch_dir, AcceptAll(), config).first()["records_delivered"] == 120


def test_upload_of_files_with_different_column_orders(spark, scratch_dir):
    """The identifiers and phones are made up for the test."""
    folder = tempfile.mkdtemp(dir=scratch_dir)
    for name, text in {"one.csv": "external_id,email,phone\nu1,a@example.com,01012345678\n,,1\n",
                       "two files.csv": "first_name,email,external_id,phone\nMina,b@example.com,u2,12345\n"}.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    config = DeliveryConfig(max_rate=None, batch_size=1)
    summary = jobs.profile_upload_job(spark, folder, AcceptAll(), f"{scratch_dir}/wh", config).first()
    assert (summary["records_read"], summary["records_kept"], summary["records_rejected"]) == (3, 2, 1)
    sent = "".join(r["payload"] for r in spark.read.parquet(f"{scratch_dir}/wh/payloads").collect())
    assert '"email":"b@example.com","external_id":"u2","first_name":"Mina"' in sent and '"external_id":"u1"' in sent
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/wh/phone_audit").collect()] == [("b@example.com", "12345")]
    assert spark.read.parquet(f"{scratch_dir}/wh/quarantine").first()["phone"] == "1"
    report = sendlog.run_report(jobs.run_log(spark, f"{scratch_dir}/wh")).first()
    assert (report["n_batches"], report["batches_delivered"], report["complete"]) == (2, 2, True)


@pytest.mark.parametrize("text, valid", [
    ("[1]", True), ("[1]]", False), ('{"a":1}', True), ('{"a":1} x', False), ('{"brand":"kdt"}] x', False), ("1,2", False),
])
def test_only_one_whole_json_document_is_parsed(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_json_strict(F.col("t")).isNotNull().alias("ok")).first()
    assert row["ok"] is valid


def test_the_last_of_repeated_json_keys_counts(spark):
    rows = spark.createDataFrame([('{"brand":"a","brand":"b"}', '[{"a":1,"a":2}]')], "t string, cell string")
    row = rows.select(json_object_field(F.col("t"), "brand").alias("brand"), F.to_json(decode_list(F.col("cell"))).alias("cell")).first()
    assert tuple(row) == ("b", '[{"a":2}]')


def test_utc_text_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        time = F.lit("2025-03-09 11:30:00").cast("timestamp_ntz")
        assert spark.range(1).select(utc_iso_seconds(time, "Asia/Seoul")).first()[0] == "2025-03-09T02:30:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
