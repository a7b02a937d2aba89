"""Keeping the profile table current.

The table is a folder of snapshots ``v=<n>`` plus a manifest per committed
snapshot. A run

1. fingerprints the source files (paths, sizes and modification times, without
   reading data) and the settings of the build;
2. stops if the latest manifest already reflects that fingerprint;
3. takes one digest per user over all source rows that the user's profile rests on,
   and compares it with that of the last run: where it differs, rows have changed;
4. recomputes the profiles of those users only, from their source rows, and merges
   them into the last snapshot: changed rows replace the old ones, new accounts come
   in and rows of removed accounts go. New settings change all users;
5. compares both snapshots by ``external_id`` and writes the manifest with the
   fingerprint and the numbers of recomputed, inserted, updated, deleted and unchanged ids.

The manifest is the commit point: a run stopped before it leaves a snapshot
folder that no manifest names, and the next run overwrites it, so a restarted
run ends in the same table as an uninterrupted one.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from profilesync.config import ProfileConfig
from profilesync.operators.profile import PROFILE_COLUMNS
from profilesync.plans.common import signup_rows_of, sources, warehouse_or_new
from profilesync.plans.profiles import assemble_from, build_profiles
from profilesync.session import new_run_dir
from profilesync.sources.schemas import PROFILES
from profilesync.sources.sinks import path_exists, replace_table
from profilesync.sources.tables import SourceTables

PROFILE_SOURCES = ("event_log_a", "event_log_b", "accounts", "applications_a", "applications_b",
                   "enrolments_a", "enrolments_b", "stages", "card_registry")
MANIFEST_SCHEMA = "version long, fingerprint string, committed_at string, rows long, recomputed long, inserted long, " \
                  "updated long, deleted long, unchanged long"


def build_fingerprint(spark: SparkSession, root: str, config: ProfileConfig, names=PROFILE_SOURCES) -> str:
    """Hash of the source files' paths, sizes and modification times, and of the settings."""
    src = sources(spark, root)
    files = spark.read.format("binaryFile").load([src.path(name) for name in names])
    digest = files.agg(F.count("*").alias("n"),
                       F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    settings = hashlib.sha256(repr(config).encode()).hexdigest()
    return f"{digest['n']}-{digest['h']}-{settings}"


def _latest_manifest(spark: SparkSession, table: str) -> Row | None:
    if not path_exists(spark, f"{table}/_manifests"):
        return None
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{table}/_manifests").orderBy(F.desc("version")).first()


def change_counts(old: DataFrame, new: DataFrame) -> dict[str, int]:
    """How many ids were inserted, updated, deleted or left unchanged between two profile tables.

    An id's rows are compared as a whole, so repeated and NULL ids count once.
    """
    def hashed(profiles: DataFrame, side: int) -> DataFrame:
        return profiles.select("external_id", F.lit(side).alias("side"), F.xxhash64(*PROFILE_COLUMNS).alias("h"))

    rows = lambda side: F.sort_array(F.collect_list(F.when(F.col("side") == side, F.col("h"))))
    ids = hashed(old, 0).union(hashed(new, 1)).groupBy("external_id").agg(rows(0).alias("before"), rows(1).alias("after"))
    kind = (F.when(F.size("before") == 0, "inserted").when(F.size("after") == 0, "deleted")
            .when(F.col("before") == F.col("after"), "unchanged").otherwise("updated"))
    found = {r["kind"]: r["count"] for r in ids.groupBy(kind.alias("kind")).count().collect()}
    return {k: found.get(k, 0) for k in ("inserted", "updated", "deleted", "unchanged")}


#: The column of each source that names the user, but for the event logs.
USER_COLUMNS = {"accounts": "_id", "applications_a": "user.onlineUserId", "applications_b": "user.onlineUserId",
                "enrolments_a": "online_user_id", "enrolments_b": "online_user_id", "card_registry": "user_id"}


def user_digests(src: SourceTables, config: ProfileConfig) -> DataFrame:
    """Per user a digest of all source rows that the profile rests on; their order does not matter."""
    names = src.stages.select(F.col("_id").alias("funnel"), F.col("name").alias("stage_name"))
    tables = {name: src.read(name) for name in USER_COLUMNS} | {"applications_b": src.applications_b.join(names, "funnel", "left")}
    rows = [tables[name].select(F.col(user).alias("external_id"), F.xxhash64(F.lit(name), *tables[name].columns).alias("h"))
            for name, user in USER_COLUMNS.items()]
    rows.append(signup_rows_of(src, config).select(F.col("user_id").alias("external_id"), F.xxhash64("business").alias("h")))
    return reduce(DataFrame.union, rows).where("external_id is not null").groupBy("external_id").agg(
        F.count("*").alias("n"), F.bit_xor("h").alias("mixed"), F.sum(F.shiftright("h", 24)).alias("total"))


def sources_of_users(src: SourceTables, users: DataFrame) -> SourceTables:
    """``src`` with only the rows of ``users`` (``external_id``); the stage catalogue stays whole."""
    part = SourceTables(src.spark, src.root, src.paths)
    for name, user in (USER_COLUMNS | {"event_log_a": "user_id", "event_log_b": "user_id"}).items():
        part.replace(name, src.read(name).join(users, F.col(user) == F.col("external_id"), "left_semi"))
    return part


def refresh_profiles(spark: SparkSession, root: str, table: str,
                     config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Bring the profile table at ``table`` up to date with the sources and settings; return it."""
    fingerprint = build_fingerprint(spark, root, config)
    latest = _latest_manifest(spark, table)
    snapshot = lambda version: spark.read.schema(PROFILES).parquet(f"{table}/v={version}")
    if latest is not None and latest["fingerprint"] == fingerprint:
        return snapshot(latest["version"])
    version = latest["version"] + 1 if latest else 1
    src = sources(spark, root)
    digests = replace_table(user_digests(src, config), f"{table}/_digests/version={version}")
    settings = lambda text: text.rsplit("-", 1)[1]
    if latest is not None and settings(latest["fingerprint"]) == settings(fingerprint):
        same = spark.read.parquet(f"{table}/_digests/version={latest['version']}").intersect(digests).select("external_id")
        both = spark.read.parquet(f"{table}/_digests/version={latest['version']}").select("external_id").union(digests.select("external_id"))
        users = replace_table(both.distinct().join(same, "external_id", "left_anti"), new_run_dir(spark, "changed-users"))
        part = sources_of_users(src, users)
        renewed = assemble_from(part, signup_rows_of(part, config), config).select(*PROFILE_COLUMNS)
        profiles, recomputed = snapshot(latest["version"]).join(users, "external_id", "left_anti").unionByName(renewed), users.count()
    else:
        profiles, recomputed = build_profiles(spark, root, config), digests.count()
    profiles.select(*PROFILE_COLUMNS).write.mode("overwrite").parquet(f"{table}/v={version}")
    new = snapshot(version)
    manifest = {
        "version": version, "fingerprint": fingerprint, "recomputed": recomputed,
        "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(), "rows": new.count(),
        **change_counts(snapshot(latest["version"]) if latest else new.limit(0), new),
    }
    spark.createDataFrame([manifest], MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite") \
        .json(f"{table}/_manifests/version={version}")
    return new


def profile_merge_refresh(spark: SparkSession, root: str, warehouse: str | None = None,
                          config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Refresh the profile table below ``warehouse``; returns the table after the run."""
    wh = warehouse_or_new(spark, warehouse, "profile-refresh")
    return refresh_profiles(spark, root, f"{wh}/profiles_table", config)
