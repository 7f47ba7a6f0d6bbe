"""Date and time rules as native column expressions.

Every parser here is a composition of built-in functions, so it stays inside
whole-stage code generation and never raises on bad text: a value that does
not name a real calendar time becomes NULL. Results are zone-less
(``timestamp_ntz``), so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import trim_space

# The canonical ledger form: yyyy-MM-dd, optionally followed by a space or T,
# HH:mm:ss and a fraction of a second.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"
US_DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"
MONTH_NAME_DATE_PATTERN = r"^([A-Za-z]{3}) (\d{1,2}) (\d{4})$"

# English month abbreviations, January to December, for the "MMM d yyyy" form.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _month_numbers() -> Column:
    """Map from lower-case month abbreviation to two-digit month number."""
    return F.create_map(
        *[v for i, name in enumerate(MONTH_ABBREVIATIONS, start=1) for v in (F.lit(name), F.lit(f"{i:02d}"))]
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse ledger time text into ``timestamp_ntz``.

    Valid text, after trimming outer white space, reads ``yyyy-MM-dd`` with an
    optional space-or-T ``HH:mm:ss`` and optional fraction, and names a real
    calendar time. Anything else (``2017-02-30``, ``MM/dd/yyyy``, empty text)
    gives NULL.
    """
    t = trim_space(_col(c))
    return F.when(F.regexp_like(t, F.lit(ISO_TIMESTAMP_PATTERN)), t.try_cast("timestamp_ntz"))


def parse_free_date(c: Column | str) -> Column:
    """Parse free-form backfill date text into ``timestamp_ntz``.

    Forms are tried in order: the ledger form of :func:`parse_timestamp`,
    ``MM/dd/yyyy`` and ``MMM d yyyy`` with English month abbreviations.
    Date-only forms mean midnight. The other forms are rewritten to ISO text
    and cast, so no locale or time zone is involved.
    """
    t = trim_space(_col(c))
    us = F.regexp_replace(t, F.lit(US_DATE_PATTERN), F.lit("$3-$1-$2"))
    named_month = F.try_element_at(_month_numbers(), F.lower(F.regexp_extract(t, MONTH_NAME_DATE_PATTERN, 1)))
    named = F.concat_ws(
        "-",
        F.regexp_extract(t, MONTH_NAME_DATE_PATTERN, 3),
        named_month,
        F.lpad(F.regexp_extract(t, MONTH_NAME_DATE_PATTERN, 2), 2, "0"),
    )
    return F.coalesce(
        parse_timestamp(t),
        F.when(F.regexp_like(t, F.lit(US_DATE_PATTERN)), us.try_cast("timestamp_ntz")),
        F.when(
            F.regexp_like(t, F.lit(MONTH_NAME_DATE_PATTERN)) & named_month.isNotNull(),
            named.try_cast("timestamp_ntz"),
        ),
    )


def seconds_of(interval: Column) -> Column:
    """The length of a day-time interval in seconds with its fraction; no time zone is involved."""
    return interval.cast("interval second").cast("decimal(24,6)")


def date_parts(ts: Column | str) -> Column:
    """``[year, month, day]`` of a timestamp as ``array<int>``; NULL for a NULL time."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.array(F.year(ts), F.month(ts), F.dayofmonth(ts)))


def part_at(parts: Column | str, i: int | Column) -> Column:
    """Element ``i`` (0-based) of an array; NULL when the array is NULL or ``i`` is out of range."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.get(_col(parts), idx)


def iso_date(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def with_date_parts(df, ts: str = "tran_date", parts=("Year", "Month", "Day")):
    """Append the chosen calendar parts (``Year``, ``Month``, ``Day``) of ``ts`` as int columns.

    All parts are NULL when the time is NULL, so such rows land in the NULL
    partition of a partitioned write instead of being dropped.
    """
    ts_col = F.col(ts)
    exprs = {"Year": F.year(ts_col), "Month": F.month(ts_col), "Day": F.dayofmonth(ts_col)}
    return df.withColumns({p: exprs[p].cast("int") for p in parts})
