"""Scalar column functions.

Every function returns a ``Column`` built from Spark built-ins, so expressions stay JVM-side
and inside whole-stage code generation. Nothing here depends on the session time zone: times
are handled as epoch numbers and UTC instants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# A plain decimal number, optionally signed, with optional fraction and exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(text: str | Column) -> Column:
    """Text of a decimal number to double; the text ``NaN`` to NaN; anything else to NULL.

    Never raises, whatever the session's ANSI setting: words, empty text, ``1.2.3`` or ``-``
    give NULL.
    """
    t = F.trim(_col(text))
    return (
        F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))
        .when(t == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def digits_to_long(text: str | Column) -> Column:
    """Text of an integer (epoch milliseconds) to bigint, NULL if it is not one."""
    return F.trim(_col(text)).try_cast("long")


def epoch_ms_to_ts(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds (10:00:59.999 becomes 10:00:59)."""
    m = _col(ms)
    return F.timestamp_seconds(F.floor(m / F.lit(1000)))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator; NULL when the denominator is 0 or either side is NULL.

    NaN on either side gives NaN (unless the denominator is 0). Never raises and never gives
    infinity from a zero divisor.
    """
    return F.try_divide(_col(numerator), _col(denominator))


def percent_change(current: str | Column, base: str | Column) -> Column:
    """(current - base) / base * 100, NULL when base is 0."""
    return F.try_divide(_col(current) - _col(base), _col(base)) * F.lit(100.0)


def finite_number(x: str | Column) -> Column:
    """True when x is a number that is neither NULL, NaN nor infinite."""
    c = _col(x)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """UTC hour (0-23), minute (0-59) and day of week (1 = Sunday .. 7 = Saturday).

    Computed from epoch seconds so that the session time zone plays no part.
    1970-01-01 was a Thursday, day 5 in Sunday-first numbering.
    """
    secs = F.unix_seconds(_col(ts))
    days = F.floor(secs / F.lit(86_400))
    return {
        "hour": F.pmod(F.floor(secs / F.lit(3_600)), F.lit(24)).cast("int"),
        "day_of_week": (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int"),
        "minute": F.pmod(F.floor(secs / F.lit(60)), F.lit(60)).cast("int"),
    }


def utc_timestamp(value: dt.datetime | str | None) -> Column:
    """A timestamp literal for an instant given in UTC.

    Accepts an aware datetime, a naive datetime (read as UTC) or ISO text (read as UTC when
    it has no offset). ``None`` means the current time.
    """
    if value is None:
        value = dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
