"""Delta syncs, salvage of refused batches, folder uploads and throttled destinations.

Destinations answer inside the test; records, phones and files are made up for it.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from profilesync.config import COMPARED_KEYS, DeliveryConfig
from profilesync.operators import delivery, enrolment, pacing, profile, sendlog
from profilesync.plans import handoff, salvage, sync, uploads
from profilesync.plans import delivery as jobs
from profilesync.plans.extract import extract_to_attributes
from profilesync.sources import schemas
from tests.conftest import assert_same_rows, data_dir, rows_of_spark

FAST = DeliveryConfig(batch_size=50, max_rate=None, senders=2, batches_per_commit=7)


class Destination:
    """Refuses requests that hold a value starting with ``bad``, and every batch in ``down``."""

    def __init__(self, down=()):
        self.down = down

    def check(self):
        pass

    def send(self, batch_no, attempt, payload):
        return (400, "refused") if '"bad' in payload or batch_no in self.down else (201, "ok")


def test_second_sync_sends_only_what_failed(spark, scratch_dir):
    root = data_dir("sf0.001")
    expected = {r["change_kind"]: r["count"] for r in handoff.changed_profiles(spark, root).groupBy("change_kind").count().collect()}
    first = sync.profile_delta_sync(spark, root, Destination(down=(2,)), scratch_dir, config=FAST).first()
    assert (first["records_new"], first["records_changed"]) == (expected.get("new", 0), expected.get("changed", 0))
    assert first["records_failed"] == 50 and not first["success"]
    assert first["profiles"] == first["records_rejected"] + first["records_new"] + first["records_changed"] + first["records_unchanged"]
    second = sync.profile_delta_sync(spark, root, Destination(), scratch_dir, config=FAST).first()
    assert (second["records_delivered"], second["records_failed"], second["success"]) == (50, 0, True)
    third = sync.profile_delta_sync(spark, root, Destination(down=(1,)), scratch_dir, config=FAST).first()
    assert (third["batches"], third["attempts"], third["records_unchanged"], third["success"]) == (0, 0, second["profiles"] - second["records_rejected"], True)


@pytest.mark.parametrize("size", [1, 7, 50])
def test_every_record_is_delivered_once_or_listed(spark, scratch_dir, size):
    rows = [json.dumps({"external_id": f"{'bad' if i % 17 == 0 else 'id'}{i}"}) for i in range(200)] + [json.dumps({"external_id": "bad twice"})] * 3
    records = spark.createDataFrame([(r,) for r in rows], "record string")
    config = DeliveryConfig(batch_size=size, max_rate=None, batches_per_commit=20)
    refused = salvage.salvage_batches(spark, records, Destination(), scratch_dir, config)
    assert sorted(r["record"] for r in refused.collect()) == sorted(r for r in rows if "bad" in r)
    assert {json.loads(r["record"])["external_id"] for r in refused.collect()} == {r["external_id"] for r in refused.collect()}
    taken = delivery.read_ledger(spark, f"{scratch_dir}/ledger", of_runs=True).where("ok").agg(F.sum("n_records")).first()[0]
    assert taken == sum("bad" not in r for r in rows)
    assert salvage.salvage_batches(spark, records.limit(0), Destination(), scratch_dir, config).count() == 0


class TellsItsTask(Destination):
    """Answers with the number of the task that sent the request."""

    def send(self, batch_no, attempt, payload):
        return super().send(batch_no, attempt, payload)[0], str(TaskContext.get().partitionId())


def test_senders_without_a_pace_work_side_by_side(spark, scratch_dir):
    rows = [json.dumps({"external_id": f"{'bad' if i % 60 == 0 else 'id'}{i}"}) for i in range(900)]
    records = spark.createDataFrame([(r,) for r in rows], "record string")
    for name, config, tasks in (("free", DeliveryConfig(max_rate=None, senders=3), 3), ("paced", DeliveryConfig(max_rate=1e6, senders=3), 1)):
        salvage.salvage_batches(spark, records, TellsItsTask(), f"{scratch_dir}/{name}", config)
        ledger = delivery.read_ledger(spark, f"{scratch_dir}/{name}/ledger", of_runs=True)
        assert ledger.select("detail").distinct().count() == tasks
        assert ledger.agg(F.max("attempt")).first()[0] == 5  # twice whole, then parts of at most 13, 4 and 1


def test_each_file_of_a_folder_gives_what_it_gives_alone(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    os.mkdir(folder)
    texts = {"a b%1.csv": "external_id,email,phone\n" + "".join(f"u{i},,0101234567{i % 10}\n" for i in range(23)) + ",,1\n",
             "second.csv": "phone,email,external_id\n12,bad@example.com,x\n", "header only.csv": "email,external_id\n", "empty.csv": ""}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    config = DeliveryConfig(batch_size=10, max_rate=None, batches_per_commit=2)
    warehouse = f"{scratch_dir}/wh"
    for _ in range(2):  # an earlier upload in the same warehouse changes nothing
        together = {r["file"]: r.asDict() for r in uploads.upload_folder_job(spark, folder, Destination(), warehouse, config).collect()}
    assert set(together) == set(texts)
    for i, name in enumerate(["a b%1.csv", "second.csv"]):
        alone = jobs.profile_upload_job(spark, f"{folder}/{name}", Destination(), f"{scratch_dir}/alone{i}", config).first().asDict()
        assert {k: together[name][k] for k in alone if k in together[name]} == {k: v for k, v in alone.items() if k in together[name]}
    assert together["second.csv"]["invalid_phones"] == 1 and together["empty.csv"]["records_read"] == 0
    report = sendlog.run_report(jobs.run_log(spark, warehouse)).collect()
    assert sorted((r["n_batches"], r["complete"]) for r in report) == [(1, False), (1, False), (3, True), (3, True)]


class Limited(Destination):
    """Takes ``limit`` requests a minute of its own clock; tells how long to wait if ``states``."""

    def __init__(self, limit, states):
        super().__init__(down=(3,))
        self.limit, self.states, self.seconds, self.taken = limit, states, 0.0, Counter()

    def now(self):
        return self.seconds

    def sleep_until(self, moment):
        self.seconds = max(self.seconds, moment)

    def send(self, batch_no, attempt, payload):
        self.seconds += 0.1
        minute = int(self.seconds // 60)
        if self.taken[minute] >= self.limit:
            return 429, "slow down", 60 * (minute + 1) - self.seconds if self.states else None
        self.taken[minute] += 1
        return super().send(batch_no, attempt, payload)


@pytest.mark.parametrize("limit, states, senders", [(2, True, 1), (2, True, 4), (1, False, 2), (1000, True, 3)])
def test_no_batch_is_lost_to_a_limit(spark, scratch_dir, limit, states, senders):
    config = DeliveryConfig(batch_size=50, max_rate=None, senders=senders, resend_limited=True, batches_per_commit=4)
    root = data_dir("sf0.001")
    rows = {r["batch_no"]: (r["attempts"], r["delivered"]) for r in jobs.throttled_upload(spark, root, Limited(limit, states), scratch_dir, config).collect()}
    size = extract_to_attributes(spark, root).count()
    assert rows == {i: (2, False) if i == 3 else (1, True) for i in range(1, -(-size // 50) + 1)}
    ledger = delivery.read_ledger(spark, f"{scratch_dir}/ledger", of_runs=True)
    refused = ledger.where("status = 429")
    assert (refused.count() == 0) == (limit == 1000) and refused.where("attempt != 0 or (wait_seconds is null) = " + str(states).lower()).count() == 0


def test_pace_slows_down_and_recovers():
    clock = Limited(1, True)
    pacer = pacing.Pacer(0.5, clock)
    assert [pacer.start() for _ in range(3)] == [0.0, 0.5, 1.0]
    pacer.refused(30)
    assert pacer.start() == 31.0 and pacer.gap == 1.0
    waits = []
    for _ in range(3):
        before = clock.now()
        pacer.refused(None)
        waits.append(pacer.start() - before)
    assert waits[0] < waits[1] < waits[2]
    for _ in range(60):
        pacer.taken()
    assert pacer.gap == 0.5


def test_stated_waiting_times():
    assert delivery.stated_wait("120") == 120 and delivery.stated_wait(None) is None and delivery.stated_wait("soon") is None
    assert delivery.stated_wait("Fri, 31 Dec 1999 23:59:59 GMT") == 0


def test_drift_and_removals_against_plain_python(spark):
    root = data_dir("sf0.001")
    current, previous = ([(r["external_id"], json.loads(r["record"])) for r in rows.where("external_id is not null").collect()]
                         for rows in handoff.current_and_previous(spark, root, handoff.ProfileConfig()))
    before = {}
    for user, record in previous:
        before.setdefault(user, []).append(record)
    absent, expected, removed = object(), [], {}
    compared = [(user, record) for user, record in current if user in before]
    for key in COMPARED_KEYS:
        differ = [(u, r) for u, r in compared if r.get(key, absent) not in [b.get(key, absent) for b in before[u]]]
        expected.append((key, len(compared), len(differ), sum(all(key not in b for b in before[u]) for u, _ in differ), sum(key not in r for _, r in differ)))
        for user, record in compared:
            if key not in record and any(key in b for b in before[user]):
                removed.setdefault(user, {"external_id": user})[key] = None
    assert_same_rows(rows_of_spark(handoff.profile_field_drift(spark, root)), expected)
    assert_same_rows(rows_of_spark(handoff.attribute_removals(spark, root)), [(u, json.dumps(r, separators=(",", ":"))) for u, r in removed.items()])


def test_comparison_sends_no_records_to_the_driver(spark):
    """Few rows as here would be broadcast; so would many in small compressed files."""
    current = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3"), (None, "4")], "external_id string, record string")
    previous = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "1")], "external_id string, record string")
    changed = handoff.changed_records(current, previous)
    assert "Broadcast" not in changed._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(rows_of_spark(changed), [("b", "changed", "2"), ("c", "new", "3"), (None, "new", "4")])


def test_profile_build_sends_no_users_to_the_driver(spark):
    """Few rows as here would be broadcast; so would the enrolments of many users in small compressed files."""
    day = lambda n: dt.datetime(2025, 10, n)
    applications = spark.createDataFrame([(f"a{i}", (user,), (day(1), 1), title, ("x", ("joined",)), day(2)) for i, (user, title) in enumerate(
        [("u1", "Course 1"), ("u2", "Course 2"), (None, "Course 3")])], schemas.APPLICATIONS_A)
    enrolments = spark.createDataFrame([("u1", day(1), day(30), "joined", "true"), ("u1", day(1), day(30), "joined", "true"),
                                        ("u2", day(3), day(30), "joined", None), (None, day(1), day(30), "joined", None)], schemas.ENROLMENTS_A)
    active = enrolment.active_matched_pairs(applications, enrolments, dt.date(2025, 10, 28), ["joined"])
    ended = enrolment.completed_matched_pairs(applications, enrolments, dt.date(2025, 11, 28), ["joined"], ["joined"])
    accounts = spark.createDataFrame([("u1",) + (None,) * 11, ("u2",) + (None,) * 11], schemas.ACCOUNTS)
    part = lambda *columns: spark.createDataFrame([("u1", *["x"] * len(columns))], ", ".join(f"{c} string" for c in ("external_id", *columns)))
    profiles = profile.assemble_profiles(
        accounts, part("business"), part("applied_business", "first_applied"), enrolment.course_list([active], "in_progress_business"),
        enrolment.course_list([ended], "completed_business"), part("kdt_funnel_stage"), part("hh_funnel_stage"),
        profile.merge_card_flags(enrolments, spark.createDataFrame([], schemas.CARD_REGISTRY)))
    kept = profiles.select("external_id", "business", "in_progress_business", "completed_business", "has_card")
    assert_same_rows(rows_of_spark(kept), [("u1", "x", '["Course 1"]', '["Course 1"]', True), ("u2", None, "[]", "[]", False)])
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()  # as it ran
