"""Courses in progress on, and completed before, a reference date.

Program A courses come from enrolment rows matched to the same user's
application for the same round (same start day); the course name is the
application's round title. Program B courses come from paid enrolments alone.
The ``*_pairs`` functions return ``(external_id, course_name)`` rows that may
repeat; the per-user lists deduplicate while aggregating, so no extra
``DISTINCT`` pass is needed on the way to the profile.

Matching is a left-semi join from applications to enrolments: each
application is kept once if any enrolment matches, so a user with many
enrolments never multiplies rows. Both sides are sorted for it: compressed files
of enrolments look small enough to broadcast long before their rows are.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def midnight(day: _dt.date) -> Column:
    """Zone-less timestamp of the start of ``day``."""
    return F.lit(day).cast("timestamp_ntz")


def _program_a_sides(applications: DataFrame, enrolments: DataFrame,
                     enrolment_filter: Column, application_statuses: Sequence[str]):
    apps = applications.select(
        F.col("user.onlineUserId").alias("external_id"),
        F.to_date(F.col("round.startDate")).alias("start_day"),
        F.col("marketingRoundTitle").alias("course_name"),
        F.col("funnel.context.title").alias("_status"),
    ).where(F.col("external_id").isNotNull() & F.col("_status").isin(list(application_statuses)))
    enr = enrolments.where(enrolment_filter & F.col("online_user_id").isNotNull()).select(
        F.col("online_user_id").alias("external_id"),
        F.to_date("round_start_date").alias("start_day"),
    )
    return apps.drop("_status"), enr.hint("merge")


def active_matched_pairs(applications: DataFrame, enrolments: DataFrame, as_of: _dt.date,
                         statuses: Sequence[str], allow_ids: Sequence[str] = ()) -> DataFrame:
    """Program A courses in progress on ``as_of``.

    The enrolment's round must span ``as_of`` strictly (a start or end exactly
    at midnight is out), both sides must carry a joined status, and the start
    days must match, except for users in ``allow_ids`` who match on the user
    alone. The allow list is a small configured list; its users are matched
    by user id alone, everyone else on (user, start day).
    """
    t0 = midnight(as_of)
    enrolment_filter = (
        (F.col("round_start_date") < t0) & (F.col("round_end_date") > t0)
        & F.col("status").isin(list(statuses))
    )
    apps, enr = _program_a_sides(applications, enrolments, enrolment_filter, statuses)
    allow = list(allow_ids)
    if not allow:
        matched = apps.join(enr, ["external_id", "start_day"], "left_semi")
    else:
        listed = F.col("external_id").isin(allow)
        by_day = apps.where(~listed).join(enr, ["external_id", "start_day"], "left_semi")
        by_user = apps.where(listed).join(
            enr.where(listed), ["external_id"], "left_semi")
        matched = by_day.unionByName(by_user)
    return matched.select("external_id", "course_name")


def completed_matched_pairs(applications: DataFrame, enrolments: DataFrame, as_of: _dt.date,
                            enrolment_statuses: Sequence[str],
                            application_statuses: Sequence[str]) -> DataFrame:
    """Program A courses whose round ended before midnight of ``as_of``."""
    enrolment_filter = (
        (F.col("round_end_date") < midnight(as_of))
        & F.col("status").isin(list(enrolment_statuses))
    )
    apps, enr = _program_a_sides(applications, enrolments, enrolment_filter, application_statuses)
    return apps.join(enr, ["external_id", "start_day"], "left_semi").select("external_id", "course_name")


def _paid_course(enrolments: DataFrame, when: Column, paid_status: str) -> DataFrame:
    return enrolments.where(
        (F.col("funnel_status") == F.lit(paid_status)) & when & F.col("online_user_id").isNotNull()
    ).select(
        F.col("online_user_id").alias("external_id"),
        F.concat(F.col("product_title"), F.lit(" "), F.col("round_title")).alias("course_name"),
    )


def active_paid_pairs(enrolments: DataFrame, as_of: _dt.date, paid_status: str) -> DataFrame:
    """Program B paid courses whose round spans ``as_of`` strictly."""
    t0 = midnight(as_of)
    return _paid_course(
        enrolments, (F.col("round_start_date") < t0) & (F.col("round_end_date") > t0), paid_status)


def completed_paid_pairs(enrolments: DataFrame, as_of: _dt.date, paid_status: str) -> DataFrame:
    """Program B paid courses whose round ended on a day before ``as_of``."""
    return _paid_course(enrolments, F.to_date("round_end_date") < F.lit(as_of), paid_status)


def course_list(pairs: Sequence[DataFrame], column: str) -> DataFrame:
    """Per user, the sorted distinct non-NULL course names as JSON array text.

    A user whose names are all NULL gets ``[]``. The set is built map-side
    and is bounded by the user's number of distinct courses.
    """
    union = pairs[0]
    for p in pairs[1:]:
        union = union.unionByName(p)
    return union.groupBy("external_id").agg(
        F.to_json(F.array_sort(F.collect_set("course_name"))).alias(column)
    )
