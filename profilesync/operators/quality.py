"""Checks and measurements of the raw inputs.

Every check is a conditional count in one aggregation pass per table, so a
table is scanned once however many checks it has. Duplicate-id checks need
one grouping by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesync.config import SignupRule
from profilesync.functions.json import parse_json_strict
from profilesync.operators.attribution import signup_rows


def _check_rows(table: str, df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count_if(cond).alias(name) for name, cond in checks])
    names = ["row_count"] + [n for n, _ in checks]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names
    ]))
    return counts.select(stacked.alias("c")).select(
        F.lit(table).alias("table_name"), "c.check_name", "c.violations")


def _duplicate_ids(table: str, df: DataFrame, key: str = "_id") -> DataFrame:
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("duplicate_id").alias("check_name"), "violations")


def bad_json_object(c: Column) -> Column:
    """True when ``c`` is NULL or not one valid JSON object."""
    v = parse_json_strict(c)
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    return c.isNull() | ~F.coalesce(is_object, F.lit(False))


def validate_sources(tables: dict[str, DataFrame], extract_rejected: Column | None = None) -> DataFrame:
    """Violating rows per (table, check); see the check list in the docstring of each branch."""
    parts = []
    for name in ("event_log_a", "event_log_b"):
        df = tables[name]
        parts.append(_check_rows(name, df, [
            ("null_user", F.col("user_id").isNull()),
            ("bad_properties", bad_json_object(F.col("event_properties"))),
        ]))
    for name in ("applications_a", "applications_b"):
        df = tables[name]
        parts.append(_check_rows(name, df, [
            ("null_user", F.col("user").isNull() | F.col("user.onlineUserId").isNull()),
            ("null_updated_at", F.col("updatedAt").isNull()),
        ]))
    for name in ("enrolments_a", "enrolments_b"):
        df = tables[name]
        start, end = F.col("round_start_date"), F.col("round_end_date")
        parts.append(_check_rows(name, df, [
            ("null_user", F.col("online_user_id").isNull()),
            ("bad_round", start.isNull() | end.isNull() | (end <= start)),
        ]))
    parts.append(_check_rows("card_registry", tables["card_registry"], [
        ("null_user", F.col("user_id").isNull()),
    ]))
    for name in ("accounts", "stages", "send_log"):
        parts.append(_check_rows(name, tables[name], []))
    parts.append(_check_rows("profile_extract", tables["profile_extract"],
                             [("no_identifier", extract_rejected)] if extract_rejected is not None else []))
    for name in ("accounts", "stages", "applications_a", "applications_b", "card_registry"):
        parts.append(_duplicate_ids(name, tables[name]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_user_ids(sources: Sequence[tuple[str, DataFrame, Column]], accounts: DataFrame) -> DataFrame:
    """Per source: rows, rows with a NULL id, rows and distinct ids matching no account.

    Each source is reduced to one row per distinct id before it meets the
    accounts, so a hot id costs one row in the join.
    """
    known = accounts.select(F.col("_id").alias("id"), F.lit(True).alias("known")).distinct()
    parts = []
    for name, df, id_col in sources:
        per_id = df.groupBy(id_col.alias("id")).agg(F.count(F.lit(1)).alias("n"))
        flagged = per_id.join(known, "id", "left")
        orphan = F.col("id").isNotNull() & F.col("known").isNull()
        zero = F.lit(0).cast("long")
        parts.append(flagged.agg(
            F.coalesce(F.sum("n"), zero).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), zero).cast("long").alias("null_ids"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), zero).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_ids"),
        ).select(F.lit(name).alias("source"), "n_rows", "null_ids", "orphan_rows", "orphan_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_duplicates(name: str, events: DataFrame, rules: Sequence[SignupRule]) -> DataFrame:
    """Repeated delivery in one log: copies, re-uploads and copied signup rows.

    Copies are grouped first, by their event id, upload time and a hash of the whole
    row (with its NULLs, which the hash would skip), so that properties are not
    shuffled. Then rows are grouped by event id and totalled, without joins.
    """
    signup = F.col("event_type").isin([r.event_type for r in rules])
    whole_row = F.xxhash64(*events.columns, *[F.col(c).isNull() for c in events.columns])
    rows = events.groupBy("insert_id", "server_upload_time", "event_type", whole_row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    per_event = rows.groupBy("insert_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("server_upload_time").alias("uploads"),
        F.coalesce(F.sum(F.when(signup, F.col("n") - 1)), F.lit(0)).alias("signup_copies"),
    )
    return per_event.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count("insert_id").alias("distinct_events"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("long").alias("exact_copies"),
        F.count_if(F.col("uploads") > 1).alias("reuploaded_events"),
        F.coalesce(F.sum("signup_copies"), F.lit(0)).cast("long").alias("signup_rows_from_copies"),
    ).select(F.lit(name).alias("log"), "*")


DELAY_BUCKETS = (
    ("negative", None, 0),
    ("under_1h", 0, 3600),
    ("1h_to_1d", 3600, 86400),
    ("1d_to_7d", 86400, 7 * 86400),
    ("over_7d", 7 * 86400, None),
)


def signup_arrival_delays(name: str, events: DataFrame, rules: Sequence[SignupRule]) -> DataFrame:
    """Signup events per arrival-delay bucket, with the largest delay in whole seconds."""
    types = [r.event_type for r in rules]
    delay = F.col("server_upload_time") - F.col("event_time")  # of wall-clock times, whatever the session's time zone
    part = lambda unit: F.extract(F.lit(unit), delay)
    minutes = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    micros = minutes.cast("long") * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")
    rows = events.where(F.col("event_type").isin(types)).select(micros.alias("delay_us"))
    bucket = None
    for label, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("delay_us") >= lo * 1_000_000)
        if hi is not None:
            cond = cond & (F.col("delay_us") < hi * 1_000_000)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return rows.where(F.col("delay_us").isNotNull()).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"),
        F.floor(F.max("delay_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
    ).select(F.lit(name).alias("log"), "bucket", "events", "max_delay_seconds")


def approx_distinct_users(rows: DataFrame, keys: Sequence[str], rsd: float = 0.005) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct-user estimates per key.

    ``rsd`` is the sketch's relative standard deviation; 0.005 keeps estimates
    within 2% of the exact count with high probability while each sketch
    stays in the tens of kilobytes, merged map-side.
    """
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
    )


def channel_conflicts(channels: DataFrame) -> DataFrame:
    """Users whose signup rows name two or more distinct channels."""
    named = channels.where(F.col("user_id").isNotNull() & F.col("business").isNotNull())
    per_user = named.groupBy("user_id").agg(
        F.array_sort(F.collect_set("business")).alias("values"),
        F.count(F.lit(1)).alias("n_events"),
    ).where(F.size("values") >= 2)
    return per_user.select(
        "user_id", F.to_json("values").alias("channels"),
        F.element_at("values", -1).alias("resolved"), "n_events")
