"""Business rules as data: event rules, status labels, program tags, dates.

Every rule the jobs apply lives here so that a team can change a label or a
date without touching the operators. Values are exact: labels are compared
with binary (code-point) equality, case and spaces included.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class SignupRule:
    """How one event type of one log names a signup channel.

    Either ``channel`` is a constant, or ``property`` names a key of the
    event's JSON properties whose value is the channel; ``null_if`` turns one
    exact property value into NULL.
    """

    event_type: str
    channel: str | None = None
    property: str | None = None
    null_if: str | None = None


# Signup events of product A's analytics log and the channel each one names.
PRODUCT_A_SIGNUP_RULES: tuple[SignupRule, ...] = (
    SignupRule("signup_completed", property="brand", null_if=""),
    SignupRule("scc_signup_completed", channel="sc"),
    SignupRule("nbc_signup_completed", channel="kdt"),
    SignupRule("hh_signup_completed", channel="hh"),
)

# Signup events of product B's analytics log.
PRODUCT_B_SIGNUP_RULES: tuple[SignupRule, ...] = (
    SignupRule("main_signup_join_completed", property="business", null_if="sc"),
)

# Program tags: applications of program A are tagged kdt, of program B hh.
PROGRAM_A_TAG = "kdt"
PROGRAM_B_TAG = "hh"

# Program A status labels meaning the learner finally joined the course.
JOINED_STATUSES: tuple[str, ...] = ("최종합류", "최종합류 D1")

# Program A enrolment statuses that count a finished round as completed.
COMPLETED_ENROLMENT_STATUSES: tuple[str, ...] = (
    "최종합류", "최종합류 D1", "취업 준비중", "취업 모수 제외",
    "취업포기", "지원중", "취업보류", "취업완료",
)

# Program A application statuses that count a finished round as completed.
COMPLETED_APPLICATION_STATUSES: tuple[str, ...] = (
    "최종합류", "최종합류 D1", "취업 준비중", "취업 모수 제외",
    "취업포기", "지원중", "취업보류", "취업현황제출", "취업완료",
)

# Program B enrolment status meaning the course was paid for.
PAID_STATUS = "결제완료"

# Enrolment value and registry status that mean the user holds a training card.
CARD_YES_ENROLMENT = "true"
CARD_YES_REGISTRY = "has_card"

# Time zone in which application update times are recorded (wall-clock).
SOURCE_TIME_ZONE = "Asia/Seoul"

# The profile build's default reference date.
DEFAULT_AS_OF = _dt.date(2025, 10, 28)

# Missing-value tokens of the extract: a cell equal to one of them is NULL
# (the default token list of pandas' CSV reader).
DEFAULT_NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Columns of a profile extract, in the profile table's order.
EXTRACT_COLUMNS: tuple[str, ...] = (
    "external_id", "email", "first_name", "phone", "user_type",
    "is_marketing", "signup_date", "business", "applied_business",
    "in_progress_business", "completed_business", "is_test",
    "kdt_funnel_stage", "hh_funnel_stage", "has_card", "birthyear",
    "birthday",
)

# Key order of an attribute record as the destination receives it.
ATTRIBUTE_KEYS: tuple[str, ...] = (
    "email", "external_id", "first_name", "phone", "user_type",
    "is_marketing", "signup_date", "business", "applied_business",
    "in_progress_business", "completed_business", "is_test",
    "kdt_funnel_stage", "hh_funnel_stage", "has_card", "dob",
)

# The keys of a record that describe its user.
COMPARED_KEYS: tuple[str, ...] = tuple(key for key in ATTRIBUTE_KEYS if key != "external_id")

LIST_COLUMNS: tuple[str, ...] = ("applied_business", "in_progress_business", "completed_business")
FLAG_COLUMNS: tuple[str, ...] = ("is_marketing", "is_test", "has_card")

# Flag words read as true or false after trimming and lower-casing.
TRUE_WORDS: tuple[str, ...] = ("t", "true", "y", "yes", "1")
FALSE_WORDS: tuple[str, ...] = ("f", "false", "n", "no", "0")


@dataclass(frozen=True)
class ProfileConfig:
    """Parameters of the profile build."""

    as_of: _dt.date = DEFAULT_AS_OF
    allow_ids: tuple[str, ...] = ()
    time_zone: str = SOURCE_TIME_ZONE
    program_a_tag: str = PROGRAM_A_TAG
    program_b_tag: str = PROGRAM_B_TAG
    joined_statuses: tuple[str, ...] = JOINED_STATUSES
    completed_enrolment_statuses: tuple[str, ...] = COMPLETED_ENROLMENT_STATUSES
    completed_application_statuses: tuple[str, ...] = COMPLETED_APPLICATION_STATUSES
    paid_status: str = PAID_STATUS
    signup_rules_a: tuple[SignupRule, ...] = PRODUCT_A_SIGNUP_RULES
    signup_rules_b: tuple[SignupRule, ...] = PRODUCT_B_SIGNUP_RULES


@dataclass(frozen=True)
class DeliveryConfig:
    """Parameters of batch delivery.

    ``max_rate`` is the destination's request budget per second across all
    senders; each of the ``senders`` threads has a turn every
    ``senders / max_rate`` seconds (0.5 s for the defaults). ``max_rate=None``
    turns pacing off; each sender is then a task of its own. With ``resend_limited``, a batch refused because too many
    requests came (429) is sent again until it is taken, which is no attempt;
    all senders wait as long as the destination asks. ``tasks`` spreads the
    senders over tasks that each keep a pace of their own, for destinations
    without a common limit. Payloads are stored, and the ledger is committed, by
    slices of ``batches_per_commit`` batches.
    """

    batch_size: int = 50
    max_rate: float | None = 2.0
    senders: int = 1
    batches_per_commit: int = 2_000
    resend_limited: bool = False
    tasks: int = 1

    def pause_seconds(self) -> float:
        if self.max_rate is None:
            return 0.0
        if self.max_rate <= 0:
            raise ValueError("max_rate must be positive or None")
        return self.senders / self.max_rate
