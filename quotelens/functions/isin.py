"""ISIN format and check-digit validation as a built-in Spark expression.

An ISIN is two letters, nine letters or digits, and a check digit. The check digit
comes from the Luhn algorithm over the digit string in which each letter becomes
its two-digit value (A=10 ... Z=35).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISIN_PATTERN = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def _expanded_digits(body: Column) -> Column:
    """The first eleven characters with letters spelled as their values 10..35."""
    chars = F.split(body, "")
    as_values = F.transform(
        chars,
        lambda ch: F.when(ch.rlike("^[0-9]$"), ch).otherwise(
            (F.ascii(ch) - F.lit(55)).cast("string")
        ),
    )
    return F.array_join(as_values, "")


def isin_check_digit(isin: Column) -> Column:
    """The check digit (0..9) that the first eleven characters call for."""
    digits = F.reverse(_expanded_digits(F.substring(isin, 1, 11)))
    # Luhn: from the right, double every first, third, ... digit of the payload.
    values = F.transform(
        F.split(digits, ""),
        lambda ch, i: F.when(
            i % 2 == 0,
            F.floor(ch.cast("int") * 2 / 10) + (ch.cast("int") * 2) % 10,
        ).otherwise(ch.cast("int")),
    )
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v)
    return ((F.lit(10) - total % 10) % 10).cast("int")


def isin_status(isin: Column) -> Column:
    """'bad_format', 'bad_check_digit' or 'valid' for exact text (not trimmed)."""
    last = F.substring(isin, 12, 1).cast("int")
    return (
        F.when(isin.isNull() | ~isin.rlike(ISIN_PATTERN), F.lit("bad_format"))
        .when(isin_check_digit(isin) != last, F.lit("bad_check_digit"))
        .otherwise(F.lit("valid"))
    )
