"""Scalar column functions: dates, text, numbers and money."""

from ledgerlake.functions.dates import (
    date_parts,
    iso_date,
    parse_free_date,
    parse_timestamp,
    part_at,
    with_date_parts,
)
from ledgerlake.functions.money import money
from ledgerlake.functions.text import (
    format_amount,
    full_name,
    parse_decimal,
    parse_long,
    trim_space,
)

__all__ = [
    "date_parts",
    "format_amount",
    "full_name",
    "iso_date",
    "money",
    "parse_decimal",
    "parse_free_date",
    "parse_long",
    "parse_timestamp",
    "part_at",
    "trim_space",
    "with_date_parts",
]
