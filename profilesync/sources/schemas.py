"""Declared schemas of every input table.

Sources are read with these schemas rather than inferred ones, so a column
that changes type upstream fails the read instead of silently changing the
profile. Timestamps are zone-less (``timestamp_ntz``): they hold Seoul
wall-clock time, except ``send_log.sent_at`` which is UTC.
"""

from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_LOG = _struct(
    ("insert_id", S), ("user_id", S), ("device_id", S), ("event_type", S),
    ("event_time", NTZ), ("server_upload_time", NTZ),
    ("session_id", T.LongType()), ("analytics_id", T.LongType()),
    ("event_properties", S),
)

ACCOUNTS = _struct(
    ("_id", S), ("name", S), ("birthyear", S), ("birthday", S),
    ("country_code", S), ("phone", S), ("email", S),
    ("marketing", T.BooleanType()), ("created_at", NTZ),
    ("last_login_at", NTZ), ("marketing_date", NTZ),
    ("is_test", T.BooleanType()),
)

_USER_REF = _struct(("onlineUserId", S))

APPLICATIONS_A = _struct(
    ("_id", S), ("user", _USER_REF),
    ("round", _struct(("startDate", NTZ), ("roundNo", T.IntegerType()))),
    ("marketingRoundTitle", S),
    ("funnel", _struct(("title", S), ("context", _struct(("title", S))))),
    ("updatedAt", NTZ),
)

APPLICATIONS_B = _struct(
    ("_id", S), ("user", _USER_REF), ("funnel", S), ("updatedAt", NTZ),
)

ENROLMENTS_A = _struct(
    ("online_user_id", S), ("round_start_date", NTZ), ("round_end_date", NTZ),
    ("status", S), ("has_card_yn", S),
)

ENROLMENTS_B = _struct(
    ("online_user_id", S), ("product_title", S), ("round_title", S),
    ("round_start_date", NTZ), ("round_end_date", NTZ), ("funnel_status", S),
)

STAGES = _struct(("_id", S), ("name", S), ("created_at", NTZ))

CARD_REGISTRY = _struct(("_id", S), ("user_id", S), ("status", S), ("updated_at", NTZ))

PROFILE_EXTRACT = _struct(*[(c, S) for c in (
    "external_id", "email", "first_name", "phone", "user_type",
    "is_marketing", "signup_date", "business", "applied_business",
    "in_progress_business", "completed_business", "is_test",
    "kdt_funnel_stage", "hh_funnel_stage", "has_card", "birthyear",
    "birthday",
)])

SEND_LOG = _struct(
    ("run_id", S), ("batch_no", T.LongType()), ("attempt", T.IntegerType()),
    ("batch_size", T.IntegerType()), ("n_batches", T.LongType()),
    ("n_records", T.LongType()), ("status", T.IntegerType()),
    ("ok", T.BooleanType()), ("detail", S), ("sent_at", NTZ),
)

SCHEMAS: dict[str, T.StructType] = {
    "event_log_a": EVENT_LOG,
    "event_log_b": EVENT_LOG,
    "accounts": ACCOUNTS,
    "applications_a": APPLICATIONS_A,
    "applications_b": APPLICATIONS_B,
    "enrolments_a": ENROLMENTS_A,
    "enrolments_b": ENROLMENTS_B,
    "stages": STAGES,
    "card_registry": CARD_REGISTRY,
    "profile_extract": PROFILE_EXTRACT,
    "send_log": SEND_LOG,
}

SIGNUP_CHANNELS = _struct(("user_id", S), ("business", S))

PROFILES = T.StructType([
    T.StructField("external_id", S), T.StructField("first_name", S),
    T.StructField("birthyear", S), T.StructField("birthday", S),
    T.StructField("phone", S), T.StructField("email", S),
    T.StructField("user_type", S), T.StructField("is_marketing", T.BooleanType()),
    T.StructField("signup_date", T.DateType()), T.StructField("business", S),
    T.StructField("applied_business", S), T.StructField("in_progress_business", S),
    T.StructField("completed_business", S), T.StructField("is_test", T.BooleanType()),
    T.StructField("kdt_funnel_stage", S), T.StructField("hh_funnel_stage", S),
    T.StructField("has_card", T.BooleanType()),
])
