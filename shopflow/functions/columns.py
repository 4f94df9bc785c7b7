"""Scalar column expressions shared by the batch and streaming jobs.

Every function here builds a native Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

# The mask put in front of a phone number: seven asterisks.
PHONE_MASK = "*******"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of_epoch_ms(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant, as ``yyyy-MM-dd``.

    Computed arithmetically so the result does not depend on the session
    time zone; negative instants (clocks before 1970) floor correctly, and an
    instant beyond the date range gives null instead of failing the job.
    """
    days = F.floor(_col(ts_ms) / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days).cast("string")


def hour_of_epoch_ms(ts_ms: Column | str) -> Column:
    """Two-digit UTC hour of an epoch-millisecond instant."""
    hour = F.floor(F.pmod(_col(ts_ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def split_date(text: Column | str) -> Column:
    """Text before the first space of a ``date time`` string (whole text when
    there is no space); nothing is validated."""
    return F.substring_index(_col(text), " ", 1)


def split_hour(text: Column | str) -> Column:
    """Text after the first space up to the next ``:``; empty when there is no
    space, null when the input is null."""
    t = _col(text)
    pos = F.instr(t, " ")
    after_space = t.substr(pos + 1, F.length(t))
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(pos > 0, F.substring_index(after_space, ":", 1))
            .otherwise(F.lit("")))


def mask_phone(tel: Column | str) -> Column:
    """Seven asterisks followed by the number's characters from the eighth on;
    a null number stays null."""
    t = _col(tel)
    return F.concat(F.lit(PHONE_MASK), t.substr(F.lit(8), F.greatest(F.length(t), F.lit(0))))


def age_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Whole years between two dates counted as elapsed days divided by 365,
    floored. Null when either date is null."""
    return F.floor(F.datediff(_col(as_of), _col(birthday)) / F.lit(365)).cast("int")


def minute_key(key: Column | str, ts_ms: Column | str) -> Column:
    """Composite id ``<key>-<epoch minute>`` used to keep one record per key
    and minute."""
    minute = F.floor(_col(ts_ms) / F.lit(MS_PER_MINUTE)).cast("bigint")
    return F.concat_ws("-", _col(key), minute.cast("string"))


def string_length(text: Column | str) -> Column:
    """Number of Unicode code points of a value's text form; 0 for null."""
    return F.coalesce(F.length(_col(text).cast("string")), F.lit(0))
