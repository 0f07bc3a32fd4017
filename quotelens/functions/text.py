"""Exact text-to-value conversions and time helpers, all as built-in Spark expressions.

Numbers in messages are judged by their text, so every conversion first checks the
text against a pattern (``\\z`` is the very end, ``$`` would allow a line break) and only then casts. Casting alone would accept padded or
fractional text, and a cast through double would merge 19-digit ids that differ
in their last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
FIX_TIME_PATTERN = r"^[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip white space of any kind (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def exact_long(c: Column | str) -> Column:
    """An optional minus and digits that fit in 64 bits, read exactly; otherwise null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def integer_text(c: Column | str) -> Column:
    """True when the text is an optional minus and digits."""
    return F.coalesce(_col(c).rlike(INTEGER_PATTERN), F.lit(False))


def decimal_number(c: Column | str) -> Column:
    """A decimal number (sign, digits, optional fraction and exponent) as double; else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def java_double_text(x: Column) -> Column:
    """A double as text: the shortest decimal that reads back to it, with at least one
    fraction digit, in plain notation for 0.001 <= |x| < 1e7 and scientific (1.0E7,
    5.0E-4) outside. Infinity and NaN are spelled out.
    """
    return x.cast("string")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_time_from_fix(c: Column | str) -> Column:
    """Parse a FIX `yyyyMMdd-HH:mm:ss` UTC time; null when the text is not a valid time."""
    c = _col(c)
    return F.when(
        c.rlike(FIX_TIME_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyyMMdd-HH:mm:ssX")),
    )
