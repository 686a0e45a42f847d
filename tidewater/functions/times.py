"""Timestamp parsing and rounding, free of any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import strip

# English month abbreviations, January first; matched case-insensitively.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# 2031-03-01 04:15:00 (seconds required)
ISO_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)$"
# 01 Mar 2031 04:15
DMY_PATTERN = r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{1,2}):(\d{1,2})$"


def parse_timestamp(raw: Column, stripped: bool = False) -> Column:
    """Text read in either log format as a zone-less timestamp.

    The text is stripped first unless ``stripped`` says it already is, which
    saves time where it is a column. Blank, junk and impossible dates give null.
    No session time zone or daylight-saving gap can shift the value.
    """
    s = raw if stripped else strip(raw)
    month = F.lower(F.substring_index(F.substring_index(s, " ", 2), " ", -1))
    number = F.floor((F.instr(F.lit(" ".join(MONTH_ABBREVIATIONS)), month) + 3) / 4)
    end = F.substring_index(s, " ", -2)
    written = F.concat(F.substring(end, 1, 4), F.lit("-"), number.cast("string"), F.lit("-"),
                       F.substring_index(s, " ", 1), F.substring(end, 5, 6), F.lit(":00"))
    return (F.when(s.rlike(ISO_PATTERN), s.try_cast("timestamp_ntz"))
            .when(s.rlike(DMY_PATTERN), written.try_cast("timestamp_ntz")))


def add_hours(ts: Column, hours: Column) -> Column:
    """Shift a zone-less timestamp by a whole number of hours."""
    return ts + F.make_dt_interval(F.lit(0), hours.cast("int"))


def round_to_hour(ts: Column) -> Column:
    """Truncate to the hour, plus one hour when the minute is 30 or more.

    Seconds are ignored; the extra hour carries into the next day, month or year.
    """
    return date_hour_timestamp(F.to_date(ts), F.hour(ts) + F.when(F.minute(ts) >= 30, 1).otherwise(0))


def elapsed_whole_hours(start: Column, end: Column) -> Column:
    """(end - start) in hours from unrounded times, rounded half to even.

    Negative values pass through; a null end point gives null.
    """
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.rint(seconds / F.lit(3600.0)).cast("bigint")


def date_hour_timestamp(day: Column, hour: Column) -> Column:
    """The timestamp of a date at a whole hour."""
    return add_hours(day.cast("timestamp_ntz"), hour)


def hour_index(day: Column, hour: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 for a date and hour of day."""
    return F.datediff(day, F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + hour.cast("bigint")


def hour_timestamp(index: Column) -> Column:
    """The timestamp of an hour index, the inverse of ``hour_index``."""
    return add_hours(F.lit("1970-01-01").cast("timestamp_ntz"), index)
