"""Batching and delivery against a transport injected by the test (no sockets)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from profilesync.config import DeliveryConfig
from profilesync.operators import batching, delivery
from profilesync.plans import delivery as jobs

FAST = DeliveryConfig(batch_size=50, max_rate=None, senders=3)


def records(spark, n, copies=0):
    rows = [(json.dumps({"external_id": f"id{i:05d}"}),) for i in range(n)]
    rows += [(json.dumps({"external_id": "copy"}),)] * copies
    return spark.createDataFrame(rows, "record string")


@pytest.mark.parametrize("n,sizes", [(50, [50]), (51, [50, 1]), (120, [50, 50, 20])])
def test_batch_sizes(spark, n, sizes):
    got = batching.assign_batches(records(spark, n), 50).orderBy("batch_no").collect()
    assert [r.batch_no for r in got] == list(range(1, len(sizes) + 1))
    assert [r.n_records for r in got] == sizes


def test_batch_size_below_one_is_rejected(spark):
    with pytest.raises(ValueError):
        batching.assign_batches(records(spark, 3), 0)
    with pytest.raises(ValueError):
        batching.build_payloads(records(spark, 3), -1)


def test_payloads_hold_every_record_once_and_ignore_partitioning(spark):
    recs = records(spark, 333, copies=140)
    one = {r.batch_no: r.payload for r in batching.build_payloads(recs.coalesce(1), 50).collect()}
    many = {r.batch_no: r.payload for r in batching.build_payloads(recs.repartition(7), 50).collect()}
    assert one == many
    items = [json.dumps(x) for p in one.values() for x in json.loads(p)["attributes"]]
    assert sorted(items) == sorted(r.record for r in recs.collect())
    assert all(len(json.loads(p)["attributes"]) <= 50 for p in one.values())


class ScriptedDestination:
    """Answers per batch from a script: a list of statuses, or 'timeout', per attempt."""

    def __init__(self, script):
        self.script = script

    def check(self):
        return None

    def send(self, batch_no, attempt, payload):
        answer = self.script[batch_no][attempt - 1]
        if answer == "timeout":
            raise TimeoutError("timed out")
        return answer, f"status {answer}"


def test_first_pass_retry_dead_letters_and_summary(spark, scratch_dir):
    recs = records(spark, 120)
    jobs.write_payloads(recs, f"{scratch_dir}/payloads", 50)
    dest = ScriptedDestination({1: [201], 2: [500, 201], 3: ["timeout", "timeout"]})
    ledger = delivery.deliver(spark, f"{scratch_dir}/payloads", f"{scratch_dir}/ledger", dest, FAST)
    rows = sorted((r.batch_no, r.attempt, r.ok, r.status) for r in ledger.collect())
    assert rows == [(1, 1, True, 201), (2, 1, False, 500), (2, 2, True, 201),
                    (3, 1, False, None), (3, 2, False, None)]
    dead = delivery.dead_letters(spark.read.parquet(f"{scratch_dir}/payloads"), ledger).collect()
    assert [(d.batch_no, d.n_records) for d in dead] == [(3, 20)]
    assert len(json.loads(dead[0].payload)["attributes"]) == 20
    s = delivery.delivery_summary(ledger).first()
    assert (s.records_delivered, s.records_failed, s.records_recovered, s.records_failed_on_retry,
            s.batches_failed, s.success) == (100, 20, 50, 20, 1, False)


def test_rerun_does_not_resend(spark, scratch_dir):
    recs = records(spark, 60)
    jobs.write_payloads(recs, f"{scratch_dir}/payloads", 50)
    dest = ScriptedDestination({1: [201], 2: [429, 201]})
    delivery.deliver(spark, f"{scratch_dir}/payloads", f"{scratch_dir}/ledger", dest, FAST)
    again = delivery.deliver(spark, f"{scratch_dir}/payloads", f"{scratch_dir}/ledger", dest, FAST)
    assert again.count() == 3


def test_status_200_is_a_failure(spark, scratch_dir):
    jobs.write_payloads(records(spark, 10), f"{scratch_dir}/payloads", 50)
    dest = ScriptedDestination({1: [200, 200]})
    ledger = delivery.deliver(spark, f"{scratch_dir}/payloads", f"{scratch_dir}/ledger", dest, FAST)
    assert sorted((r.attempt, r.ok) for r in ledger.collect()) == [(1, False), (2, False)]


def test_no_valid_rows_sends_nothing(spark, scratch_dir):
    extract = spark.createDataFrame([(" ", None)], "external_id string, email string")
    dest = ScriptedDestination({})
    out = jobs.upload_extract(spark, extract, dest, scratch_dir, FAST).first()
    assert (out.records_read, out.records_kept, out.attempts, out.success) == (1, 0, 0, False)


def test_missing_key_is_rejected_before_sending(spark, scratch_dir, monkeypatch):
    monkeypatch.delenv("PROFILESYNC_TEST_KEY", raising=False)
    transport = delivery.HttpTransport("http://destination.invalid", token_env="PROFILESYNC_TEST_KEY")
    with pytest.raises(ValueError):
        jobs.profile_upload_job(spark, f"{scratch_dir}/missing.csv", transport, scratch_dir, FAST)


def test_pacing_default_matches_two_requests_per_second():
    assert DeliveryConfig().pause_seconds() == 0.5
    assert DeliveryConfig(max_rate=8.0, senders=4).pause_seconds() == 0.5
    assert DeliveryConfig(max_rate=None).pause_seconds() == 0.0


def test_resume_resends_only_undelivered(spark, scratch_dir):
    recs = records(spark, 160)
    jobs.write_payloads(recs, f"{scratch_dir}/payloads", 50)
    first = ScriptedDestination({1: [201], 2: [500, 500, 201], 3: ["timeout", 201], 4: [201]})
    delivery.send_pass(spark.read.parquet(f"{scratch_dir}/payloads").where("batch_no <= 2"),
                       first, 1, FAST, f"{scratch_dir}/ledger")
    ledger = delivery.resume_delivery(spark, f"{scratch_dir}/payloads", f"{scratch_dir}/ledger", first, FAST)
    assert sorted((r.batch_no, r.attempt, r.ok) for r in ledger.collect()) == [
        (1, 1, True), (2, 1, False), (2, 2, False), (3, 1, False), (4, 1, True)]
    ledger = delivery.resume_delivery(spark, f"{scratch_dir}/payloads", f"{scratch_dir}/ledger", first, FAST)
    ledger = delivery.resume_delivery(spark, f"{scratch_dir}/payloads", f"{scratch_dir}/ledger", first, FAST)
    assert sorted((r.batch_no, r.attempt, r.ok) for r in ledger.collect()) == [
        (1, 1, True), (2, 1, False), (2, 2, False), (2, 3, True), (3, 1, False), (3, 2, True), (4, 1, True)]
