"""JSON object text describing an application's latest stage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_OBJECT = "{}"


def utc_iso_seconds(local_ts: Column, time_zone: str) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` of a zone-less wall-clock time in ``time_zone``."""
    utc = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_ts)
    seconds = F.substring(utc.cast("string"), 1, 19)  # as text, since formatting would apply the session's time zone
    return F.concat(F.replace(seconds, F.lit(" "), F.lit("T")), F.lit("Z"))


def stage_object(name: Column, updated_at: Column, time_zone: str) -> Column:
    """``{"funnel_name":…,"funnel_updated_at":…}``, or ``{}`` if either is NULL."""
    obj = F.to_json(F.struct(
        name.alias("funnel_name"),
        utc_iso_seconds(updated_at, time_zone).alias("funnel_updated_at"),
    ))
    return F.when(name.isNotNull() & updated_at.isNotNull(), obj).otherwise(F.lit(EMPTY_OBJECT))
