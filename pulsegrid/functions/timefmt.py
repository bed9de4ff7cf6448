"""Time expressions that do not depend on the session time zone.

UTC dates and clock times are computed from epoch seconds, never by
rendering an instant in the session zone, so a session in a zone with
daylight-saving gaps gives the same results as a UTC session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _secs(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(_secs(ts) / _DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour (epoch-aligned)."""
    return F.timestamp_seconds(F.floor(_secs(ts) / 3600) * 3600)


def stats_time_text(ts: Column) -> Column:
    """An instant as 'Mon Mar 02 00:00:02 UTC 2026' (UTC, English names).

    Names come from the UTC date alone (a date has no time of day to
    shift); the clock time is plain arithmetic on the epoch seconds.
    """
    secs = _secs(ts)
    day = utc_date(ts)
    in_day = secs - F.floor(secs / _DAY) * _DAY
    clock = F.format_string("%02d:%02d:%02d", F.floor(in_day / 3600),
                            F.floor(in_day / 60) % 60, in_day % 60)
    return F.concat(F.date_format(day, "EEE MMM dd"), F.lit(" "), clock,
                    F.lit(" UTC "), F.date_format(day, "yyyy"))


# Month abbreviations in calendar order, as the stats time text writes them.
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def parse_stats_time(text: Column) -> Column:
    """Inverse of `stats_time_text`: the instant of 'Mon Mar 02 00:00:02 UTC 2026'."""
    pattern = r"\A[A-Z][a-z]{2} ([A-Z][a-z]{2}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})\z"
    part = lambda i: F.regexp_extract(text, pattern, i)
    month = (F.instr(F.lit(_MONTHS), part(1)) + 2) / 3
    return F.make_timestamp(part(6).cast("int"), month.cast("int"), part(2).cast("int"),
                            part(3).cast("int"), part(4).cast("int"), part(5).cast("decimal(8,6)"),
                            F.lit("UTC"))
