"""Expressions over phone numbers and call times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_section(number) -> Column:
    """Number block of a phone number: the first 7 of its last 11 characters.

    Dialling prefixes (``86``, ``+86``, ``17951``) fall away. A shorter number of length L
    gives its first L-4 characters (empty when L <= 4); NULL stays NULL.
    """
    return F.substring(_col(number), -11, 7)


def number_tail(number, n: int = 11) -> Column:
    """The last ``n`` characters of a number, or all of it when shorter."""
    return F.substring(_col(number), -n, n)


def ceil_seconds(epoch_ms) -> Column:
    """Epoch milliseconds rounded up to whole seconds."""
    return F.ceil(_col(epoch_ms) / F.lit(1000))


def _utc_day_of_seconds(seconds: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour_label(epoch_ms) -> Column:
    """UTC hour of a call start as ``yyyy-MM-dd-HH``, after rounding up to the second.

    Rounding first puts the last 999 ms of an hour into the next hour. The label is
    computed with date arithmetic, so it does not depend on the session time zone.
    """
    secs = ceil_seconds(epoch_ms)
    day = _utc_day_of_seconds(secs)
    hour = F.pmod(F.floor(secs / F.lit(3600)), F.lit(24))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("-"), F.lpad(hour.cast("string"), 2, "0"))


def utc_day_label(epoch_ms) -> Column:
    """UTC calendar day of an epoch-millisecond time as ``yyyyMMdd``."""
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(_col(epoch_ms) / F.lit(86400000)).cast("int"))
    return F.date_format(day, "yyyyMMdd")


def ceil_div(a, b) -> Column:
    """``ceil(a / b)`` as a whole number; NULL when ``b`` is zero or NULL."""
    return F.ceil(F.try_divide(_col(a).cast("double"), _col(b).cast("double")))
