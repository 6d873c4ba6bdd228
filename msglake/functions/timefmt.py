"""Time formatting in UTC: ISO-8601 text, day keys and compact stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_AND_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?\s*([Zz]|[+-]\d{2}(:?\d{2}){0,2})?\s*$"


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``, without the fraction when it is zero.

    This is the text Python's ``datetime.isoformat()`` gives for an aware UTC
    time. The session time zone must be UTC.
    """
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def day_key(ts: Column) -> Column:
    """UTC day key ``yyyyMMdd``."""
    return F.date_format(ts, "yyyyMMdd")


def compact_stamp(ts: Column) -> Column:
    """``yyyyMMddTHHmmssZ``, as used in raw object names."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmss'Z'")


def period_start(ts: Column, period_s) -> Column:
    """Start of the epoch-aligned period holding ``ts``; an edge opens the later period.

    ``period_s`` is an int or a column of seconds.
    """
    micros = F.unix_micros(ts)
    width = (F.lit(period_s) if not isinstance(period_s, Column) else period_s).cast("bigint") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant text to a timestamp; offsets honoured, a space for T accepted.

    Null when the text is not a full date and time: a date or a time of day
    alone names no instant.
    """
    return F.when(text.rlike(_DATE_AND_TIME), F.try_to_timestamp(text))
