"""Text helpers that behave like Unicode-aware stripping and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode counts as white space, the no-break space included.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, the no-break space included."""
    return F.trim(col, F.lit(WHITE_SPACE))


def strip_cells(cells: Column) -> Column:
    """``strip`` for a plain column, most of whose texts have no white space around them.

    Looking at both ends first takes a fraction of the time of a trim.
    """
    visible = [F.ascii(end).between(33, 126) for end in (cells, F.substring(cells, -1, 1))]
    return F.when(visible[0] & visible[1], cells).otherwise(strip(cells))


def blank_to_null(col: Column) -> Column:
    """Empty text becomes null."""
    return F.nullif(col, F.lit(""))


def read_decimal(col: Column) -> Column:
    """Text read as a plain decimal number, else null.

    ``try_cast`` alone would accept ``2d``, ``2f`` or ``nan``, so the text is
    checked against a numeric pattern first.
    """
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def normalize_location(col: Column) -> Column:
    """Remove every space and no-break space, then lower-case; null gives ''.

    Tabs, other white space and punctuation stay.
    """
    return F.lower(F.translate(F.coalesce(col, F.lit("")), "  ", ""))
