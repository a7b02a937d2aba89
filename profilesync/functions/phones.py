"""Phone number expressions: profile composition, uploader rewrite, audit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# International (E.164) form: '+', a digit 1-9, then 1 to 14 ASCII digits.
# \A and \z anchor the whole text, so a trailing newline is not accepted.
INTERNATIONAL_PHONE = r"\A\+[1-9][0-9]{1,14}\z"


def _rest(c: Column) -> Column:
    """The text without its first character."""
    return F.substr(c, F.lit(2))


def compose_phone(country_code: Column, phone: Column, domestic_code: str = "+82") -> Column:
    """Full number as the profile stores it.

    For the domestic code, the code followed by the number without one
    leading ``0``; otherwise code and number concatenated. NULL when either
    part is NULL. No trimming or validation.
    """
    national = F.when(F.startswith(phone, F.lit("0")), _rest(phone)).otherwise(phone)
    return F.when(country_code == F.lit(domestic_code), F.concat(F.lit(domestic_code), national)) \
        .otherwise(F.concat(country_code, phone))


def normalize_phone(phone: Column) -> Column:
    """Uploader rewrite: ``010…`` becomes ``+8210…``, ``82…`` becomes ``+82…``."""
    return (
        F.when(F.startswith(phone, F.lit("010")), F.concat(F.lit("+82"), _rest(phone)))
        .when(F.startswith(phone, F.lit("82")), F.concat(F.lit("+"), phone))
        .otherwise(phone)
    )


def is_international_phone(phone: Column) -> Column:
    """True when ``phone`` is in international (E.164) form."""
    return phone.rlike(INTERNATIONAL_PHONE)
