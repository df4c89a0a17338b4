"""Time-of-event parts: event timestamp, bands, parts of day, cyclic encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# A clock time as ``HHmmss`` or ``HH:mm:ss``.
CLOCK_TIME = "^([01][0-9]|2[0-3])([0-5][0-9][0-5][0-9]|:[0-5][0-9]:[0-5][0-9])$"


def valid_time_text(col) -> Column:
    """True when the text is ``HHmmss`` or ``HH:mm:ss`` with a real clock time."""
    return F.coalesce(_c(col).rlike(CLOCK_TIME), F.lit(False))


def event_timestamp(date_col, time_col) -> Column:
    """Zone-less timestamp from a date and an ``HHmmss`` / ``HH:mm:ss`` text.

    Null when either part is missing or the time is not a valid clock time.
    """
    d = _c(date_col)
    digits = F.replace(_c(time_col), F.lit(":"), F.lit(""))
    hours, minutes, seconds = (F.substring(digits, at, 2).try_cast("int") for at in (1, 3, 5))
    since_midnight = F.make_dt_interval(F.lit(0), hours, minutes, seconds.cast("decimal(18,6)"))
    return F.when(valid_time_text(time_col) & d.isNotNull(), d.cast("date").cast("timestamp_ntz") + since_midnight)


# Labels of the eight three-hour bands, midnight first.
HOUR_BANDS = ["00 to 03", "03 to 06", "06 to 09", "09 to 12",
              "12 to 15", "15 to 18", "18 to 21", "21 to 00"]
# Labels of the four six-hour parts of the day, midnight first.
DAY_PARTS = ["early morning", "morning", "afternoon", "evening"]


def hour_band(ts) -> Column:
    return F.element_at(F.array(*[F.lit(b) for b in HOUR_BANDS]), (F.hour(_c(ts)) / 3).cast("int") + 1)


def day_part(ts) -> Column:
    return F.element_at(F.array(*[F.lit(b) for b in DAY_PARTS]), (F.hour(_c(ts)) / 6).cast("int") + 1)


def weekday_monday0(ts) -> Column:
    return F.weekday(_c(ts))


CYCLES = {
    "hour": (F.hour, 24.0),
    "day_of_year": (F.dayofyear, 365.0),
    "day": (F.dayofmonth, 31.0),
    "weekday": (F.weekday, 7.0),
    "month": (F.month, 12.0),
}


def cyclic_columns(ts, parts=("hour", "day_of_year", "day", "weekday", "month")) -> list[Column]:
    """``{part}_sin`` and ``{part}_cos`` of 2π·x/P for each calendar part."""
    out = []
    for p in parts:
        fn, period = CYCLES[p]
        angle = F.lit(2 * math.pi) * fn(_c(ts)) / F.lit(period)
        out += [F.sin(angle).alias(f"{p}_sin"), F.cos(angle).alias(f"{p}_cos")]
    return out
