"""From profiles to attribute records: the CSV hand-off and the direct route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesync.config import ATTRIBUTE_KEYS, COMPARED_KEYS, DEFAULT_NA_TOKENS, ProfileConfig
from profilesync.functions.json import parse_json_strict
from profilesync.operators import cleaning
from profilesync.plans.common import sources, warehouse_or_new
from profilesync.plans.profiles import build_profiles, profile_build_job
from profilesync.session import new_run_dir
from profilesync.sources.extract import read_csv_as_text, write_profiles_csv
from profilesync.sources.sinks import replace_table

CSV_FOLDER = "profiles_csv"


def records_from_profiles(profiles: DataFrame) -> DataFrame:
    """Attribute records of profiles, equal to those of the CSV route.

    Profiles are rendered as the CSV hand-off renders them and then cleaned
    exactly like an extract.
    """
    text = cleaning.profiles_as_text(profiles)
    return cleaning.to_attributes(cleaning.bind_extract_columns(text, DEFAULT_NA_TOKENS))


def profile_attributes_direct(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Attribute records made straight from the profile table, no CSV in between."""
    return records_from_profiles(build_profiles(spark, root, config))


def export_profiles_csv(profiles: DataFrame, folder: str) -> DataFrame:
    """Write profiles as CSV files with a header and read them back as text.

    An empty field, including an empty string, reads back as NULL.
    """
    write_profiles_csv(profiles, folder)
    back = read_csv_as_text(profiles.sparkSession, folder)
    return back.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in profiles.columns])


def profile_csv_export(spark: SparkSession, root: str, warehouse: str | None = None,
                       config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Build profiles, write them as a CSV folder, and return the folder's rows as text."""
    wh = warehouse_or_new(spark, warehouse, "profile-csv-export")
    profiles = profile_build_job(spark, root, wh, config)
    return export_profiles_csv(profiles, f"{wh}/{CSV_FOLDER}")


def changed_records(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Rows of ``current`` that are new or differ from every record of ``previous`` with their id.

    Records are made in canonical key order with normalised values, so equal JSON means
    equal text; copies are collapsed before the joins, and both joins share the user-id
    partitioning. A record without an id is new. Records stay out of broadcasts, whose size
    is guessed from compressed files.
    """
    seen_pairs = previous.where(F.col("external_id").isNotNull()).select("external_id", "record").distinct()
    seen_ids = seen_pairs.select("external_id").distinct().withColumn("seen", F.lit(True))
    unmatched = current.join(seen_pairs.hint("merge"), ["external_id", "record"], "left_anti")
    kind = F.when(F.col("seen"), F.lit("changed")).otherwise(F.lit("new"))
    return unmatched.join(seen_ids.hint("merge"), "external_id", "left").select("external_id", kind.alias("change_kind"), "record")


def current_and_previous(spark: SparkSession, root: str, config: ProfileConfig) -> tuple[DataFrame, DataFrame]:
    """Attribute records of the built profiles, and those of the extract.

    Both are stored: compared in one plan, the parts of all profiles and the rendering of
    both kinds of records would be held in the driver's memory at once.
    """
    folder = new_run_dir(spark, "compared-records")
    previous = cleaning.to_attributes(cleaning.bind_extract_columns(sources(spark, root).profile_extract))
    current = records_from_profiles(profile_build_job(spark, root, folder, config))
    return replace_table(current, f"{folder}/current"), replace_table(previous, f"{folder}/previous")


def changed_profiles(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Current records that are new or differ from every previously exported record."""
    return changed_records(*current_and_previous(spark, root, config))


def _values(records: DataFrame) -> DataFrame:
    """``external_id`` and ``held``, the JSON text of every attribute value, NULL where the key is absent."""
    parsed = records.where("external_id is not null").select("external_id", parse_json_strict(F.col("record")).alias("r"))
    return parsed.select("external_id", F.array(*[
        F.to_json(F.try_variant_get("r", f"$.{key}", "variant")) for key in COMPARED_KEYS]).alias("held"))


def profile_field_drift(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Per attribute, the users whose value differs from that of all their previously exported records.

    Both sides are reduced to one row per user first: the previous values of each key as a set.
    """
    current, previous = map(_values, current_and_previous(spark, root, config))
    place = F.array(*[F.struct(F.lit(key).alias("attribute"), F.lit(i).alias("i")) for i, key in enumerate(COMPARED_KEYS)])
    known = previous.groupBy("external_id").agg(F.array(*[
        F.struct(F.collect_set(F.get("held", F.lit(i))).alias("values"), F.bool_or(F.get("held", F.lit(i)).isNull()).alias("absent"))
        for i in range(len(COMPARED_KEYS))]).alias("known"))
    rows = current.join(known.hint("merge"), "external_id").select(F.inline(F.transform(place, lambda p: F.struct(
        p["attribute"].alias("attribute"), F.get("held", p["i"]).alias("value"), F.get("known", p["i"]).alias("before")))))
    differs = F.when(F.col("value").isNull(), ~F.col("before.absent")).otherwise(~F.array_contains("before.values", F.coalesce("value", F.lit(""))))
    counted = rows.groupBy("attribute").agg(
        F.count("*").alias("users_compared"), F.count_if(differs).alias("users_differing"),
        F.count_if(differs & (F.size("before.values") == 0)).alias("users_added"),
        F.count_if(differs & F.col("value").isNull()).alias("users_removed"))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, COMPARED_KEYS))).alias("attribute"))
    return every.join(counted, "attribute", "left").fillna(0)


def attribute_removals(spark: SparkSession, root: str, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Records that set to null what a user's earlier records had and the current one lacks.

    The destination keeps attributes that a record leaves out, such as a former phone.
    """
    current, previous = map(_values, current_and_previous(spark, root, config))
    had = previous.groupBy("external_id").agg(F.array(*[
        F.bool_or(F.get("held", F.lit(i)).isNotNull()) for i in range(len(COMPARED_KEYS))]).alias("had"))
    has = current.groupBy("external_id").agg(F.array(*[
        F.bool_or(F.get("held", F.lit(i)).isNotNull()) for i in range(len(COMPARED_KEYS))]).alias("has"))
    keys = F.filter(F.array(*map(F.lit, COMPARED_KEYS)), lambda _, i: F.get("had", i) & ~F.get("has", i))
    rows = had.join(has.hint("merge"), "external_id").select("external_id", keys.alias("gone")).where(F.size("gone") > 0)
    ordered = [F.when(F.lit(key == "external_id") | F.array_contains("gone", key), F.concat(
        F.lit(f'"{key}":'), F.to_json(F.col("external_id").cast("variant")) if key == "external_id" else F.lit("null"))) for key in ATTRIBUTE_KEYS]
    first = [ordered[ATTRIBUTE_KEYS.index("external_id")], *[o for key, o in zip(ATTRIBUTE_KEYS, ordered) if key != "external_id"]]
    return rows.select("external_id", F.concat(F.lit("{"), F.concat_ws(",", *first), F.lit("}")).alias("record"))
