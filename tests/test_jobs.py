"""Whole-job properties: CSV round trip, refresh, streams, reach estimates, plan shape."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from profilesync.config import ProfileConfig
from profilesync.operators import cleaning
from profilesync.operators.attribution import attribute_signups
from profilesync.operators.event_table import load_events
from profilesync.plans import attribution, handoff, profiles, quality, refresh
from profilesync.streaming import signups
from tests.conftest import data_dir


def test_csv_route_equals_direct_route(spark, scratch_dir):
    root = data_dir("odd")
    built = profiles.build_profiles(spark, root)
    back = handoff.export_profiles_csv(built, f"{scratch_dir}/csv")
    via_csv = cleaning.to_attributes(cleaning.bind_extract_columns(back))
    direct = handoff.records_from_profiles(built)
    assert via_csv.exceptAll(direct).count() == 0
    assert direct.exceptAll(via_csv).count() == 0
    assert len([f for f in os.listdir(f"{scratch_dir}/csv") if f.endswith(".csv")]) >= 1


def test_profile_build_replaces_tables(spark, scratch_dir):
    root = data_dir("sf0.01")
    first = profiles.profile_build_job(spark, data_dir("odd"), scratch_dir).count()
    second = profiles.profile_build_job(spark, root, scratch_dir)
    assert second.count() == spark.read.parquet(f"{root}/accounts.parquet").count()
    assert spark.read.parquet(f"{scratch_dir}/profiles").count() == second.count()
    assert first > 0


def test_refresh_equals_rebuild_and_is_idempotent(spark, scratch_dir):
    table = f"{scratch_dir}/profiles_table"
    refresh.refresh_profiles(spark, data_dir("odd"), table)
    after = refresh.refresh_profiles(spark, data_dir("sf0.01"), table)
    full = profiles.build_profiles(spark, data_dir("sf0.01"))
    assert after.exceptAll(full).count() == 0 and full.exceptAll(after).count() == 0
    again = refresh.refresh_profiles(spark, data_dir("sf0.01"), table)
    assert again.inputFiles() == after.inputFiles()
    earlier = ProfileConfig(as_of=dt.date(2025, 1, 1))
    changed = refresh.refresh_profiles(spark, data_dir("sf0.01"), table, earlier)
    assert changed.exceptAll(profiles.build_profiles(spark, data_dir("sf0.01"), earlier)).count() == 0
    assert changed.exceptAll(full).count() > 0
    counts = spark.read.json(f"{table}/_manifests").where("version = 3").first()
    assert counts["inserted"] == counts["deleted"] == 0 and counts["updated"] == changed.exceptAll(full).count()


def test_refresh_recomputes_changed_users_only(spark, scratch_dir):
    """One account is renamed, one goes, and another user gains an application; all names are made up."""
    root, table = data_dir("sf0.01"), f"{scratch_dir}/profiles_table"
    before = refresh.refresh_profiles(spark, root, table)
    ids = [r["_id"] for r in spark.read.parquet(f"{root}/accounts.parquet").orderBy("_id").limit(3).collect()]
    folder = f"{scratch_dir}/changed"
    os.mkdir(folder)
    for name in refresh.PROFILE_SOURCES:
        if name not in ("accounts", "applications_a"):
            os.symlink(f"{root}/{name}.parquet", f"{folder}/{name}.parquet")
    accounts = spark.read.parquet(f"{root}/accounts.parquet").where(F.col("_id") != ids[1])
    accounts.withColumn("name", F.when(F.col("_id") == ids[0], "New Name").otherwise(F.col("name"))).write.parquet(f"{folder}/accounts.parquet")
    applications = spark.read.parquet(f"{root}/applications_a.parquet")
    more = applications.where("user.onlineUserId is not null").limit(1).withColumns({
        "_id": F.lit("new"), "user": F.struct(F.lit(ids[2]).alias("onlineUserId"))})
    applications.unionByName(more).write.parquet(f"{folder}/applications_a.parquet")
    after = refresh.refresh_profiles(spark, folder, table)
    full = profiles.build_profiles(spark, folder)
    assert after.exceptAll(full).count() == 0 and full.exceptAll(after).count() == 0
    counts = spark.read.json(f"{table}/_manifests").where("version = 2").first()
    assert (counts["recomputed"], counts["deleted"], counts["inserted"]) == (3, 1, 0) and before.count() == after.count() + 1


def test_events_loaded_in_portions_equal_one_load(spark, scratch_dir):
    logs = {name: spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").where("event_time >= '2025-09-20'") for name in ("event_log_a", "event_log_b")}
    whole = load_events(spark, logs, f"{scratch_dir}/whole")
    for portion in (1, 0, 2, 0):
        part = {name: log.where(F.pmod(F.hash("server_upload_time"), F.lit(3)) == portion) for name, log in logs.items()}
        table = load_events(spark, part, f"{scratch_dir}/portions")
    assert table.count() == whole.count() and table.exceptAll(whole).count() == 0
    assert whole.count() == sum(log.select("insert_id").distinct().count() for log in logs.values())


def test_stream_and_batch_build_share_a_warehouse(spark, scratch_dir):
    logs, warehouse = f"{scratch_dir}/logs", f"{scratch_dir}/warehouse"
    for name in ("event_log_a", "event_log_b"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").write.parquet(f"{logs}/{name}.parquet")
    signups.signup_channels_stream(spark, logs, warehouse)
    once = attribution.signup_attribution_job(spark, logs, warehouse).count()
    spark.read.parquet(f"{data_dir('odd')}/event_log_a.parquet").write.parquet(f"{logs}/event_log_a_later.parquet")
    later = spark.read.parquet(f"{data_dir('odd')}/event_log_a.parquet")
    matching = attribute_signups([(later, ProfileConfig().signup_rules_a)]).count()
    assert signups.signup_channels_stream(spark, logs, warehouse).count() == once + matching
    assert spark.read.parquet(f"{warehouse}/signup_channels").count() == once


def test_channel_updates_are_folded_into_snapshots(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(signups, "SNAPSHOT_EVERY", 2)
    write = signups._write_updates(scratch_dir)
    for batch_id, rows in enumerate([[("u", "a"), ("v", None)], [("u", "b")], [("v", "c")], [("w", "d")], [("u", "e")]]):
        batch = spark.createDataFrame(rows, "user_id string, business string")
        write(batch, batch_id)
        write(batch, batch_id)
    assert {tuple(r) for r in signups.current_channels(spark, scratch_dir).collect()} == {("u", "e"), ("v", "c"), ("w", "d")}
    assert {r["upto"] for r in spark.read.parquet(f"{scratch_dir}/snapshots").collect()} == {1, 3}
    assert {r["batch"] for r in spark.read.parquet(f"{scratch_dir}/updates").select("batch").distinct().collect()} == {2, 3, 4}


def test_signup_stream_restart_adds_nothing(spark, scratch_dir):
    root = data_dir("sf0.01")
    first = signups.signup_channels_stream(spark, root, scratch_dir).count()
    second = signups.signup_channels_stream(spark, root, scratch_dir).count()
    batch = attribution.signup_attribution_job(spark, root, scratch_dir + "/batch")
    assert first == second == batch.count()


def test_channel_stream_equals_batch(spark, scratch_dir):
    root = data_dir("odd")
    streamed = signups.channel_per_user_stream(spark, root, scratch_dir)
    batch = attribution.resolve_channel(spark, root)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_reach_estimates_within_two_percent(spark):
    root = data_dir("sf0.01")
    approx = {(r.log, r.event_type): r.approx_users for r in quality.approx_event_reach(spark, root).collect()}
    src_a = spark.read.parquet(f"{root}/event_log_a.parquet")
    src_b = spark.read.parquet(f"{root}/event_log_b.parquet")
    exact = {}
    for name, df in (("event_log_a", src_a), ("event_log_b", src_b)):
        for r in df.groupBy("event_type").agg(F.count_distinct("user_id").alias("n")).collect():
            exact[(name, r.event_type)] = r.n
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.02 * n, k


def test_plans_have_no_cartesian_product_or_python_udf(spark):
    root = data_dir("sf0.001")
    for df in (profiles.build_profiles(spark, root), quality.orphan_user_ids(spark, root),
               quality.event_duplicates(spark, root)):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_source_checks_fail_or_warn_by_configuration(spark, scratch_dir):
    import pytest
    root = data_dir("sf0.01")
    counts = {(r.table_name, r.check_name): r.violations
              for r in quality.validate_sources(spark, root, scratch_dir).collect()}
    assert counts[("accounts", "row_count")] == spark.read.parquet(f"{root}/accounts.parquet").count()
    assert counts[("event_log_a", "null_user")] > 0
    with pytest.raises(ValueError):
        quality.validate_sources(spark, root, scratch_dir, fail_on=("event_log_a.null_user",))
    assert spark.read.parquet(f"{scratch_dir}/source_checks").select("checked_at").distinct().count() == 2
