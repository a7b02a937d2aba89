"""Groups of people, course lists over time and folded delivery logs.

Contacts, logs and ids in the small tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from profilesync.config import ProfileConfig
from profilesync.operators import sendlog as reports
from profilesync.operators.groups import connected_groups, group_by_shared_values
from profilesync.plans import attribution, courses, people, sendlog
from profilesync.plans.common import sources
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def test_long_chains_and_one_value_shared_by_many(spark):
    chain = [(f"n{i:05d}", f"n{i + 1:05d}") for i in range(700)]
    star = [("z0", f"z{i}") for i in range(1, 3000)]
    rows = chain + star + [("alone", "alone"), ("alone", "alone")]
    random.Random(1).shuffle(rows)
    groups = {r["node"]: r["component"] for r in connected_groups(spark.createDataFrame(rows, "a string, b string")).collect()}
    assert groups == {f"n{i:05d}": "n00000" for i in range(1, 701)} | {f"z{i}": "z0" for i in range(1, 3000)}
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_people_share_emails_and_phones_through_others(spark):
    rng, rows = random.Random(2), []
    for i in range(400):
        rows.append((f"{i:04d}", rng.choice([None, f"m{rng.randrange(250)}"]), rng.choice([None, "same for many" if i % 7 == 0 else f"p{i // 3}"])))
    found = group_by_shared_values(spark.createDataFrame(rows, "id string, email string, phone string"), "id",
                                   {"email": F.col("email"), "phone": F.col("phone")}).collect()
    group = {key: key for key, *_ in rows}
    for column in (1, 2):
        for row in rows:
            for other in rows:
                if row[column] is not None and row[column] == other[column] and group[row[0]] != group[other[0]]:
                    low, high = sorted((group[row[0]], group[other[0]]))
                    group = {k: low if g == high else g for k, g in group.items()}
    assert {r["id"]: r["group_id"] for r in found} == group
    assert all(r["group_size"] == list(group.values()).count(r["group_id"]) for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_with_one_contact_are_one_person(spark, folder):
    root = data_dir(folder)
    groups = people.person_groups(spark, root).cache()
    accounts = sources(spark, root).accounts.select(F.col("_id").alias("external_id"), F.trim("email").alias("email")).where(
        "email like '%@%'").join(groups, "external_id")
    assert groups.count() == sources(spark, root).accounts.count()
    assert accounts.groupBy("email").agg(F.count_distinct("group_id").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_gives_the_lists_of_any_day(spark, folder, scratch_dir):
    root = data_dir(folder)
    user = sources(spark, root).enrolments_a.where("online_user_id is not null").first()["online_user_id"]
    history = courses.course_list_history(spark, root, scratch_dir, config=ProfileConfig(allow_ids=(user,)))
    before = history.withColumn("before", F.expr("lag(struct(in_progress_business, completed_business)) over (partition by external_id order by valid_from)"))
    assert before.where("before = struct(in_progress_business, completed_business)").count() == 0
    for day in (dt.date(2024, 7, 15), dt.date(2025, 1, 6), dt.date(2025, 10, 28)):
        config = ProfileConfig(as_of=day, allow_ids=(user,))
        lists = ["in_progress_business", "completed_business"]
        latest = history.where(F.col("valid_from") <= F.lit(day)).groupBy("external_id").agg(F.max_by(F.struct(*lists), "valid_from").alias("x"))
        expected = courses.in_progress_courses(spark, root, config).join(courses.completed_courses(spark, root, config), "external_id", "full")
        some = "in_progress_business != '[]' or completed_business != '[]'"
        assert_same_rows(rows_of_spark(latest.select("external_id", "x.*").where(some)),
                         rows_of_spark(expected.fillna("[]").select("external_id", *lists).where(some)), str(day))


def test_log_folded_in_portions_gives_the_reports_of_the_log(spark, scratch_dir):
    log = sources(spark, data_dir("sf0.1")).send_log
    whole = rows_of_spark(sendlog.ledger_compaction(spark, data_dir("sf0.1"), scratch_dir))
    portions = [log.where(F.pmod(F.hash("sent_at"), F.lit(3)) == i) for i in (2, 0, 1, 0)]
    for portion in portions:
        table = sendlog.fold_send_log(spark, portion, f"{scratch_dir}/portions")
    assert_same_rows(rows_of_spark(table), whole)
    for report in (reports.batch_outcomes, reports.run_report, reports.resume_plan, reports.logged_dead_letters):
        assert_same_rows(rows_of_spark(report(table)), rows_of_spark(report(log)), report.__name__)


def test_channels_by_month_and_outcome_count_every_account(spark):
    root = data_dir("sf0.01")
    accounts = sources(spark, root).accounts.select(F.col("_id").alias("external_id"))
    channels = accounts.join(attribution.resolve_channel(spark, root).withColumnRenamed("user_id", "external_id"), "external_id", "left")
    by_month = attribution.signup_channel_by_month(spark, root)
    count = lambda rows: {r["business"]: r["n"] for r in rows.groupBy("business").agg(F.count("*").alias("n")).collect()}
    assert {r["business"]: r["n"] for r in by_month.groupBy("business").agg(F.sum("n_users").alias("n")).collect()} == count(channels)
    outcomes = {r["business"]: r for r in attribution.channel_outcomes(spark, root).collect()}
    assert {k: r["n_users"] for k, r in outcomes.items()} == count(channels)
    sets = {"n_applied": attribution.applied_programs(spark, root), "n_completed": courses.completed_courses(spark, root),
            "n_enrolled": courses.in_progress_courses(spark, root).select("external_id").union(courses.completed_courses(spark, root).select("external_id"))}
    for column, users in sets.items():
        counted = count(channels.join(users, "external_id", "left_semi"))
        assert {k: r[column] for k, r in outcomes.items()} == {k: counted.get(k, 0) for k in outcomes}
