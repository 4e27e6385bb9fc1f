"""Strict parsing of integer sample lines and whitespace-separated readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of an integer line before it is checked.
INTEGER_TRIM = " \t\r"

# An optional sign and one or more ASCII digits; leading zeros are allowed.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Fields of a reading line are separated by runs of spaces, tabs and CRs.
FIELD_SEPARATOR = r"[ \t\r]+"

# A finite decimal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def parse_integer_line(line: Column) -> Column:
    """The 64-bit integer on ``line``, or null when the line is not exactly one integer.

    Spaces, tabs and CRs around the number are ignored; anything else (decimals, thousands
    separators, hex, full-width digits, values beyond 64 bits, blank lines) gives null.
    """
    trimmed = F.btrim(line, F.lit(INTEGER_TRIM))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def split_fields(line: Column) -> Column:
    """Fields of a reading line; a leading separator yields an empty first field."""
    return F.split(line, FIELD_SEPARATOR, -1)


def parse_decimal_field(field: Column) -> Column:
    """``field`` as a finite double, or null when it is not a plain decimal number.

    NaN, infinities, comma decimals, hex and exponents that overflow a double give null.
    """
    value = field.try_cast("double")
    return F.when(
        field.rlike(DECIMAL_PATTERN)
        & value.isNotNull()
        & ~F.isnan(value)
        & (F.abs(value) != F.lit(float("inf"))),
        value,
    )
