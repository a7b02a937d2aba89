"""Literal edge cases of the attribution, course, profile and cleaning rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from profilesync.config import PRODUCT_A_SIGNUP_RULES, PRODUCT_B_SIGNUP_RULES, EXTRACT_COLUMNS
from profilesync.functions.phones import compose_phone, is_international_phone, normalize_phone
from profilesync.functions.stages import stage_object
from profilesync.operators import attribution, cleaning, enrolment, profile
from profilesync.operators.quality import event_duplicates
from profilesync.sources.schemas import APPLICATIONS_A, ENROLMENTS_A, ENROLMENTS_B, EVENT_LOG

D = dt.datetime
AS_OF = dt.date(2025, 10, 28)


def events(spark, rows):
    full = [(None, u, None, t, None, None, None, None, p) for u, t, p in rows]
    return spark.createDataFrame(full, EVENT_LOG)


def test_signup_rules(spark):
    a = events(spark, [
        ("u1", "signup_completed", '{"brand":""}'),
        ("u2", "signup_completed", '{"brand":"kdt","page":"x'),
        ("u3", "signup_completed", '{"brand":" hh"}'),
        ("u4", "signup_completed", '{"brand":"kdt"} trailing'),
        ("u5", "signup_completed", None),
        ("u6", "signup_completed", '{"brand":7}'),
        (None, "nbc_signup_completed", None),
        ("u7", "Signup_Completed", '{"brand":"sc"}'),
        ("u8", "signup_completed ", '{"brand":"sc"}'),
        ("u9", "signup_completed", '{"brand":null}'),
        ("w1", "signup_completed", '{"brand":1.50}'),
        ("w2", "signup_completed", '{"a 7\\\\":"\\"8", "x":{"brand":2.0}, "brand":5, "brand" : -1e3 , "z":1}'),
        ("w3", "signup_completed", '{"brand":"1.50 \\u00e9"}'),
        ("w4", "signup_completed", '{"brand":true}'),
        ("w5", "signup_completed", '{"brand":[1.5,"x"]}'),
        ("w6", "signup_completed", '[{"brand":1.50}]'),
    ])
    b = events(spark, [
        ("v1", "main_signup_join_completed", '{"business":"sc"}'),
        ("v2", "main_signup_join_completed", '{"business":""}'),
        ("v3", "main_signup_join_completed", '{"business":"SC"}'),
    ])
    rows = attribution.attribute_signups([(a, PRODUCT_A_SIGNUP_RULES), (b, PRODUCT_B_SIGNUP_RULES)]).collect()
    got = sorted((r.user_id or "", r.business) for r in rows)
    assert got == sorted([
        ("u1", None), ("u2", None), ("u3", " hh"), ("u4", None), ("u5", None), ("u6", "7"),
        ("", "kdt"), ("u9", None), ("v1", None), ("v2", ""), ("v3", "SC"),
        ("w1", "1.50"), ("w2", "-1e3"), ("w3", "1.50 é"), ("w4", "true"), ("w5", '[1.5,"x"]'), ("w6", None),
    ])


def test_rows_with_nulls_in_other_places_are_no_copies(spark):
    rest = ("signup_completed", None, None, None, None, None)
    rows = [("i", "u", None, *rest), ("i", None, "u", *rest), ("i", None, "u", *rest)]
    row = event_duplicates("log", spark.createDataFrame(rows, EVENT_LOG), PRODUCT_A_SIGNUP_RULES).first()
    assert tuple(row) == ("log", 3, 1, 1, 0, 1)


def test_resolve_channel_string_order(spark):
    rows = spark.createDataFrame(
        [("u", "hh"), ("u", "kdt"), ("u", "sc"), ("u", None), ("w", None), ("x", ""), ("x", "hh"), (None, "sc")],
        "user_id string, business string")
    got = {r.user_id: r.business for r in attribution.resolve_channel(rows).collect()}
    assert got == {"u": "sc", "w": None, "x": "hh"}


def apps_a(spark, rows):
    """Rows: (user, start, title, stage, status, updated)."""
    data = [(f"a{i}", (u,), (s, 1), t, (st, (cs,)), up) for i, (u, s, t, st, cs, up) in enumerate(rows)]
    return spark.createDataFrame(data, APPLICATIONS_A)


def test_applied_programs_fallback(spark):
    a = apps_a(spark, [("u", None, None, None, None, None)])
    b = spark.createDataFrame([("b1", ("u",), None, None), ("b2", None, None, None)],
                              "_id string, user struct<onlineUserId:string>, funnel string, updatedAt timestamp_ntz")
    applied = attribution.applied_programs({"kdt": a, "hh": b}).collect()
    assert [(r.external_id, r.applied_business, r.first_applied) for r in applied] == [("u", '["hh","kdt"]', "hh")]


def test_course_boundaries_and_allow_list(spark):
    joined = "최종합류"
    apps = apps_a(spark, [
        ("u1", D(2025, 1, 1, 9), "T1", None, joined, None),
        ("u2", D(2025, 10, 28, 0), "T2", None, joined, None),
        ("u3", D(2025, 1, 1, 9), "T3", None, joined, None),
        ("u4", D(2025, 1, 5, 9), "T4", None, joined, None),
    ])
    enr = spark.createDataFrame([
        ("u1", D(2025, 1, 1), D(2025, 10, 28, 0, 0), joined, None),
        ("u2", D(2025, 10, 28), D(2026, 1, 1), joined, None),
        ("u3", D(2025, 1, 1), D(2025, 10, 28, 9), joined, None),
        ("u4", D(2025, 1, 2), D(2026, 1, 1), joined, None),
    ], ENROLMENTS_A)
    active = enrolment.active_matched_pairs(apps, enr, AS_OF, ("최종합류", "최종합류 D1"))
    assert sorted(tuple(r) for r in active.collect()) == [("u3", "T3")]
    allowed = enrolment.active_matched_pairs(apps, enr, AS_OF, ("최종합류", "최종합류 D1"), allow_ids=("u4",))
    assert sorted(tuple(r) for r in allowed.collect()) == [("u3", "T3"), ("u4", "T4")]
    done = enrolment.completed_matched_pairs(apps, enr, AS_OF, ("최종합류",), ("최종합류",))
    assert sorted(tuple(r) for r in done.collect()) == []


def test_paid_boundaries(spark):
    paid = "결제완료"
    enr = spark.createDataFrame([
        ("u1", "P", "1기", D(2025, 1, 1), D(2025, 10, 28, 9), paid),
        ("u2", "P", "2기", D(2025, 1, 1), D(2025, 10, 28, 0), paid),
        ("u3", "P", "3기", D(2025, 1, 1), D(2025, 10, 27, 23, 59), paid),
        ("u4", "P", None, D(2025, 1, 1), D(2025, 10, 27), paid),
        ("u5", "P", "5기", D(2025, 1, 1), D(2026, 1, 1), paid + " "),
    ], ENROLMENTS_B)
    active = sorted(tuple(r) for r in enrolment.active_paid_pairs(enr, AS_OF, paid).collect())
    done = sorted(tuple(r) for r in enrolment.completed_paid_pairs(enr, AS_OF, paid).collect())
    assert active == [("u1", "P 1기")]
    assert done == [("u3", "P 3기"), ("u4", None)]


def test_course_list_json(spark):
    pairs = spark.createDataFrame([("u", "A B"), ("u", "A"), ("u", "A"), ("u", None), ("v", 'q"x'), ("w", None)],
                                  "external_id string, course_name string")
    got = {r.external_id: r.c for r in enrolment.course_list([pairs], "c").collect()}
    assert got == {"u": '["A","A B"]', "v": '["q\\"x"]', "w": "[]"}


def test_card_flags(spark):
    enr = spark.createDataFrame([("u1", None, None, None, None), ("u2", None, None, None, "True"),
                                 ("u3", None, None, None, "true")], ENROLMENTS_A)
    reg = spark.createDataFrame([("r1", "u1", "has_card", None), ("r2", "u2", "HAS_CARD", None)],
                                "_id string, user_id string, status string, updated_at timestamp_ntz")
    got = {r.external_id: r.has_card for r in profile.merge_card_flags(enr, reg).collect()}
    assert got == {"u1": True, "u2": False, "u3": True}


def test_latest_stage(spark):
    apps = apps_a(spark, [
        ("u1", None, None, "s", None, D(2025, 1, 1, 3, 4, 5, 900000)),
        ("u2", None, None, "a", None, D(2025, 1, 1)),
        ("u2", None, None, "b", None, D(2025, 1, 1)),
        ("u3", None, None, "late", None, D(2025, 5, 1)),
        ("u3", None, None, "undated", None, None),
        ("u4", None, None, None, None, D(2025, 5, 1)),
        ("u4", None, None, 'q"x', None, D(2025, 4, 1)),
    ])
    got = {r.external_id: r.kdt_funnel_stage for r in profile.latest_stage_a(apps, "Asia/Seoul").collect()}
    assert got["u1"] == '{"funnel_name":"s","funnel_updated_at":"2024-12-31T18:04:05Z"}'
    assert json.loads(got["u2"])["funnel_name"] == "b"
    assert got["u3"] == "{}"
    assert got["u4"] == "{}"


@pytest.mark.parametrize("code,phone,expected", [
    ("+82", "01000000001", "+821000000001"), ("+82", "010-1234-5678", "+8210-1234-5678"),
    ("+1", "0200", "+10200"), ("+82", "", "+82"), ("82", "0101", "820101"), (None, "010", None),
    ("+82", None, None),
])
def test_compose_phone(spark, code, phone, expected):
    df = spark.createDataFrame([(code, phone)], "c string, p string")
    assert df.select(compose_phone(F.col("c"), F.col("p"))).first()[0] == expected


def extract(spark, rows):
    """Rows are dicts of extract cells; absent keys are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in EXTRACT_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))


def records_of(spark, rows):
    bound = cleaning.bind_extract_columns(extract(spark, rows))
    return [json.loads(r.record) for r in cleaning.to_attributes(bound).collect()]


def test_identity_rules(spark):
    rows = [
        {"email": "  a@example.com\t", "first_name": "NA"},
        {"email": "   ", "external_id": " "},
        {"external_id": "12345"},
        {"email": " NA ", "external_id": "NA"},
    ]
    recs = records_of(spark, rows)
    assert {"email": "a@example.com"} in recs
    assert {"external_id": "12345"} in recs
    assert {"email": "NA"} in recs
    assert len(recs) == 3
    bound = cleaning.bind_extract_columns(extract(spark, rows))
    assert cleaning.quarantine_rows(bound).count() == 1


@pytest.mark.parametrize("phone,expected", [
    ("01000000001", "+821000000001"), ("821000000001", "+821000000001"),
    ("010-0000-0001", "+8210-0000-0001"), ("0110000001", "0110000001"), (" 0101", " 0101"),
])
def test_normalize_phone(spark, phone, expected):
    df = spark.createDataFrame([(phone,)], "p string")
    assert df.select(normalize_phone(F.col("p"))).first()[0] == expected


@pytest.mark.parametrize("phone,valid", [
    ("+82", True), ("+1234", True), ("+0123", False), ("+1234567890123456", False),
    ("+82-10-1", False), ("+821\n", False), ("+82１0", False),
])
def test_international_phone(spark, phone, valid):
    df = spark.createDataFrame([(phone,)], "p string")
    assert df.select(is_international_phone(F.col("p"))).first()[0] is valid


@pytest.mark.parametrize("cell,expected", [
    ('["a","b"]', ["a", "b"]), ("[a, b]", ["a", "b"]), ("['a','b']", ["a", "b"]),
    ("[]", []), ("[", []), ("[a,,b]", ["a", "", "b"]), ("[1,2]", [1, 2]),
    ("kdt", "kdt"), (' ["a"]', ' ["a"]'), ('["q\\"x"]', ['q"x']), ('["kdt"] x', ['kdt"] x']),
])
def test_decode_list(spark, cell, expected):
    recs = records_of(spark, [{"external_id": "u", "applied_business": cell}])
    assert recs[0]["applied_business"] == expected


@pytest.mark.parametrize("cell,expected", [
    ("true", True), ("False", False), ("1", True), ("0", False), ("1.0", True), ("0.0", False),
    ("f", False), (" yes ", True), ("maybe", None), ("", None), ("NaN", None),
])
def test_decode_flag(spark, cell, expected):
    recs = records_of(spark, [{"external_id": "u", "is_marketing": cell}])
    assert recs[0].get("is_marketing") == expected


@pytest.mark.parametrize("year,day,expected", [
    ("1990", "0105", "1990-01-05"), ("1990", "105", "1990-10-5"), ("1990", "0230", "1990-02-30"),
    (None, "0105", None),
])
def test_dob(spark, year, day, expected):
    recs = records_of(spark, [{"external_id": "u", "birthyear": year, "birthday": day}])
    assert recs[0].get("dob") == expected
    assert "birthyear" not in recs[0] and "birthday" not in recs[0]


def test_stage_strings_stay_strings(spark):
    recs = records_of(spark, [{"external_id": "u", "kdt_funnel_stage": "{}",
                               "hh_funnel_stage": '{"funnel_name":"x"}'}])
    assert recs[0]["kdt_funnel_stage"] == "{}"
    assert recs[0]["hh_funnel_stage"] == '{"funnel_name":"x"}'


def test_key_order(spark):
    row = {c: "1" for c in EXTRACT_COLUMNS}
    row.update(applied_business="[]", in_progress_business="[]", completed_business="[]")
    rec = cleaning.to_attributes(cleaning.bind_extract_columns(extract(spark, [row]))).first().record
    keys = list(json.loads(rec).keys())
    assert keys == ["email", "external_id", "first_name", "phone", "user_type", "is_marketing", "signup_date",
                    "business", "applied_business", "in_progress_business", "completed_business", "is_test",
                    "kdt_funnel_stage", "hh_funnel_stage", "has_card", "dob"]


def test_stage_object_guards_nulls(spark):
    df = spark.createDataFrame([("s", None), (None, D(2025, 1, 1))], "n string, t timestamp_ntz")
    assert [r[0] for r in df.select(stage_object(F.col("n"), F.col("t"), "Asia/Seoul")).collect()] == ["{}", "{}"]
