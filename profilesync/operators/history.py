"""Course lists of each user over time, from one pass over the course intervals.

A course is in progress on the days whose midnight lies strictly inside its round, and
completed from the day after the round's last day on. Each user's lists can only change
on a day on which one of these intervals starts or ends, so only those days are looked at.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesync.config import ProfileConfig

#: Lists, by the state that their courses are in.
STATES = {"in_progress": "in_progress_business", "completed": "completed_business"}


def _day_after(moment: str) -> Column:
    return F.date_add(F.to_date(moment), 1)


def _rounds(rows: DataFrame, *names: str) -> list[DataFrame]:
    """Intervals ``first_day`` (included) to ``end_day`` (excluded, NULL for open) of both states."""
    start, end = "round_start_date", "round_end_date"
    last_midnight = F.to_date(F.col(end) - F.expr("INTERVAL '0.000001' SECOND"))
    return [
        rows.select(*names, F.lit("in_progress").alias("state"), _day_after(start).alias("first_day"), F.date_add(last_midnight, 1).alias("end_day")),
        rows.select(*names, F.lit("completed").alias("state"), _day_after(end).alias("first_day"), F.lit(None).cast("date").alias("end_day")),
    ]


def course_intervals(applications: DataFrame, enrolments_a: DataFrame, enrolments_b: DataFrame, config: ProfileConfig) -> DataFrame:
    """``external_id``, ``state``, ``course_name``, ``first_day``, ``end_day`` of the courses of both programs."""
    paid = enrolments_b.where(F.col("funnel_status") == config.paid_status).withColumns({
        "external_id": F.col("online_user_id"), "course_name": F.concat("product_title", F.lit(" "), "round_title")})
    parts = _rounds(paid, "external_id", "course_name")

    apps = applications.select(
        F.col("user.onlineUserId").alias("external_id"), F.to_date("round.startDate").alias("start_day"),
        F.col("marketingRoundTitle").alias("course_name"), F.col("funnel.context.title").alias("status")).distinct()
    in_progress, completed = _rounds(
        enrolments_a.withColumn("start_day", F.to_date("round_start_date")),
        F.col("online_user_id").alias("external_id"), "start_day", "status")
    by_status = lambda table, statuses: table.where(F.col("status").isin(list(statuses))).drop("status").distinct().hint("merge")
    joined, enrolled = by_status(apps, config.joined_statuses), by_status(in_progress, config.joined_statuses)
    listed = F.col("external_id").isin(list(config.allow_ids))
    matched = [
        joined.where(~listed).join(enrolled, ["external_id", "start_day"]),
        joined.where(listed).drop("start_day").join(enrolled.drop("start_day"), "external_id"),
        by_status(apps, config.completed_application_statuses).join(
            by_status(completed, config.completed_enrolment_statuses), ["external_id", "start_day"]),
    ]
    columns = ["external_id", "state", "course_name", "first_day", "end_day"]
    return reduce(DataFrame.unionByName, [part.select(columns) for part in [*parts, *matched]]).where(
        "external_id is not null and course_name is not null and first_day is not null and (end_day is null or first_day < end_day)").where(
        (F.col("state") == "completed") | F.col("end_day").isNotNull())


def list_history(intervals: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """One row per user and day (``valid_from``) on which a list changes, from ``first_day`` to ``last_day``.

    Before ``first_day`` both lists count as empty. Repeated intervals change nothing; what a
    task holds of a user are the distinct intervals of that user's courses.
    """
    within = intervals.where(F.col("first_day") <= F.lit(last_day)).where(F.col("end_day").isNull() | (F.col("end_day") > F.lit(first_day)))
    within = within.withColumn("first_day", F.greatest("first_day", F.lit(first_day)))
    users = within.groupBy("external_id").agg(F.collect_set(F.struct("state", "course_name", "first_day", "end_day")).alias("courses"))
    days = F.array_sort(F.array_distinct(F.filter(
        F.flatten(F.transform("courses", lambda c: F.array(c["first_day"], c["end_day"]))),
        lambda day: day.isNotNull() & (day <= F.lit(last_day)))))

    def on_day(state: str) -> Column:
        lasts = lambda c: (c["state"] == state) & (c["first_day"] <= F.col("valid_from")) & (c["end_day"].isNull() | (c["end_day"] > F.col("valid_from")))
        return F.to_json(F.array_sort(F.array_distinct(F.transform(F.filter("courses", lasts), lambda c: c["course_name"]))))

    lists = users.select("external_id", "courses", F.posexplode(days).alias("number", "valid_from")).select(
        "external_id", "number", F.struct("valid_from", *[on_day(state).alias(name) for state, name in STATES.items()]).alias("day"))
    every = lists.groupBy("external_id").agg(F.array_sort(F.collect_list("day")).alias("days"))
    same = lambda day, before: reduce(Column.__and__, [day[name] == F.coalesce(before[name], F.lit("[]")) for name in STATES.values()])
    changed = F.filter("days", lambda day, i: ~same(day, F.get("days", i - 1)))
    return every.select("external_id", F.inline(changed))
