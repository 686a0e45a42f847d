"""Free-text measures of a log line: duration, draught, supplier, operation flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import read_decimal, strip

# Operation labels of the log, exact and case-sensitive.
ANCHORAGE = "Anchorage"
TRANSFER = "STS - Bunkering"
# A whole-value typo of the transfer label, recoded to it.
TRANSFER_TYPO = "TS - Bunkering"

_DAYS = r"(?U)(\d+)\s*day"
_HOURS = r"(?U)(\d+)\s*h"
_MINUTES = r"(?U)(\d+)\s*min"


def recode_operation(op: Column) -> Column:
    """Replace the whole value of the typo; no trimming, no substring replace."""
    return F.when(op == F.lit(TRANSFER_TYPO), F.lit(TRANSFER)).otherwise(op)


def is_operation(op: Column, label: str) -> Column:
    """1 on exact equality with ``label``, else 0 (null included)."""
    return op.eqNullSafe(F.lit(label)).cast("int")


def duration_units(s: Column) -> dict[str, Column]:
    """The days, hours and minutes named in a stripped text; null where a unit is missing."""
    return {unit: F.when(s.contains(word), F.nullif(F.regexp_extract(s, pattern, 1), F.lit("")).try_cast("double"))
            for unit, word, pattern in (("days", "day", _DAYS), ("hours", "h", _HOURS), ("minutes", "min", _MINUTES))}


def duration_from_units(s: Column, days: Column, hours: Column, minutes: Column) -> Column:
    """Hours of the stripped text ``s`` with the values of ``duration_units``."""
    combined = (F.coalesce(days, F.lit(0.0)) * 24 + F.coalesce(hours, F.lit(0.0))
                + F.coalesce(minutes, F.lit(0.0)) / 60.0)
    return (F.when(s.isNull(), F.lit(None).cast("double"))
            .when(s == "-", F.lit(0.0))
            .when(F.coalesce(days, hours, minutes).isNotNull(), combined)
            .otherwise(read_decimal(s)))


def parse_duration(raw: Column) -> Column:
    """Free-text duration in hours.

    ``-`` is 0. Otherwise the digits right before ``day``, ``h`` and ``min``
    are found independently (first occurrence each) and combined as
    24*days + hours + minutes/60. Without any unit the text must be a plain
    decimal number of hours, else null.
    """
    s = strip(raw)
    return duration_from_units(s, **duration_units(s))


def draught_number(s: Column) -> Column:
    """A stripped draught text without every ' m', then without every lower-case 'm'."""
    return strip(F.replace(F.replace(s, F.lit(" m"), F.lit("")), F.lit("m"), F.lit("")))


def parse_draught(raw: Column) -> Column:
    """Draught in metres: every ' m' and then every lower-case 'm' removed, read as a number."""
    return read_decimal(draught_number(strip(raw)))


def extract_supplier(details: Column, operation: Column, stripped: bool = False) -> Column:
    """On transfer lines, the stripped text after a leading 'with ' (any case)."""
    s = details if stripped else strip(details)
    has_with = s.rlike("^(?i)with ")
    return F.when((operation == F.lit(TRANSFER)) & has_with, strip(F.substring(s, 6, 1 << 30)))
