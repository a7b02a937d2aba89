"""Course queries: in progress on, and completed before, the reference date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import DEFAULT_AS_OF, ProfileConfig
from profilesync.operators import enrolment as ops
from profilesync.operators.history import course_intervals, list_history
from profilesync.plans.common import sources, warehouse_or_new
from profilesync.sources.sinks import replace_table
from profilesync.sources.tables import SourceTables


def active_pairs(src: SourceTables, config: ProfileConfig) -> tuple[DataFrame, DataFrame]:
    a = ops.active_matched_pairs(src.applications_a, src.enrolments_a, config.as_of,
                                 config.joined_statuses, config.allow_ids)
    b = ops.active_paid_pairs(src.enrolments_b, config.as_of, config.paid_status)
    return a, b


def completed_pairs(src: SourceTables, config: ProfileConfig) -> tuple[DataFrame, DataFrame]:
    a = ops.completed_matched_pairs(src.applications_a, src.enrolments_a, config.as_of,
                                    config.completed_enrolment_statuses,
                                    config.completed_application_statuses)
    b = ops.completed_paid_pairs(src.enrolments_b, config.as_of, config.paid_status)
    return a, b


def active_matched_courses(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Program A courses in progress on the reference date, one row per (user, course)."""
    return active_pairs(sources(spark, root), config)[0].distinct()


def active_paid_courses(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Program B paid courses in progress on the reference date."""
    return active_pairs(sources(spark, root), config)[1].distinct()


def completed_matched_courses(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Program A courses completed before the reference date."""
    return completed_pairs(sources(spark, root), config)[0].distinct()


def completed_paid_courses(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Program B paid courses whose round ended on an earlier day."""
    return completed_pairs(sources(spark, root), config)[1].distinct()


def in_progress_courses(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Per user, the sorted list of courses in progress, across both programs."""
    return ops.course_list(active_pairs(sources(spark, root), config), "in_progress_business")


def completed_courses(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Per user, the sorted list of completed courses, across both programs."""
    return ops.course_list(completed_pairs(sources(spark, root), config), "completed_business")


def course_headcount(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Distinct users per (program, state, course); NULL course names left out.

    All four course sets are tagged and unioned so that one aggregation
    counts them; the distinct count is a two-level hash aggregate.
    """
    src = sources(spark, root)
    act_a, act_b = active_pairs(src, config)
    done_a, done_b = completed_pairs(src, config)
    tagged = [
        act_a.select(F.lit(config.program_a_tag).alias("program"), F.lit("in_progress").alias("state"), "*"),
        done_a.select(F.lit(config.program_a_tag).alias("program"), F.lit("completed").alias("state"), "*"),
        act_b.select(F.lit(config.program_b_tag).alias("program"), F.lit("in_progress").alias("state"), "*"),
        done_b.select(F.lit(config.program_b_tag).alias("program"), F.lit("completed").alias("state"), "*"),
    ]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    return (
        union.where(F.col("course_name").isNotNull())
        .groupBy("program", "state", "course_name")
        .agg(F.countDistinct("external_id").alias("n_users"))
    )


def course_list_history(spark: SparkSession, root: str, warehouse: str | None = None, first_day: _dt.date = _dt.date(2023, 1, 1),
                        last_day: _dt.date = DEFAULT_AS_OF, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Both course lists of each user for every past day, with a row for each day on which one changes.

    The lists of a day are those that a build with that reference date gives, by the
    statuses and titles of now. Writes ``<warehouse>/course_list_history``.
    """
    src = sources(spark, root)
    history = list_history(course_intervals(src.applications_a, src.enrolments_a, src.enrolments_b, config), first_day, last_day)
    return replace_table(history, f"{warehouse_or_new(spark, warehouse, 'course-history')}/course_list_history")
