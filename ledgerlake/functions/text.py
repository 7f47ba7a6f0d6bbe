"""Text rules: trimming, names, number recognition and money rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim outer white space": space, tab, newline,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# An optional sign and digits, leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?\d+$"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A plain decimal number with an optional exponent.
DECIMAL_EXPONENT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove outer white space (not only blanks) from text."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, exactly as stored; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def parse_long(c: Column | str) -> Column:
    """The trimmed text as ``bigint`` if it is an optional sign and digits, else NULL."""
    t = trim_space(_col(c))
    return F.when(F.regexp_like(t, F.lit(INTEGER_PATTERN)), t.try_cast("bigint"))


def parse_decimal(c: Column | str, allow_exponent: bool = False) -> Column:
    """The trimmed text as ``double`` if it is a plain decimal number, else NULL.

    ``$12.00``, ``n/a`` and ``1d`` are rejected; with ``allow_exponent`` a
    trailing exponent such as ``1.5e3`` is accepted.
    """
    t = trim_space(_col(c))
    pattern = DECIMAL_EXPONENT_PATTERN if allow_exponent else DECIMAL_PATTERN
    return F.when(F.regexp_like(t, F.lit(pattern)), t.try_cast("double"))


def format_amount(c: Column | str) -> Column:
    """Money as plain text with exactly two decimals, as the raw files carry it.

    Rounds half up to cents; a leading minus for negatives, no grouping
    separators, ``0`` before the point for amounts below one.
    """
    return _col(c).try_cast("decimal(38,2)").cast("string")
