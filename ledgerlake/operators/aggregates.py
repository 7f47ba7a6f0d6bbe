"""Per-code aggregates over transactions, each computed in a single pass.

All codes of one aggregate share one ``groupBy``, so Spark plans one partial
aggregate before the shuffle and one final aggregate after it; a hot account
is combined map-side and never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.money import money

# Default output names of the per-code totals, in report order.
TOTAL_LABELS = {
    schemas.DEBIT: "debits",
    schemas.CREDIT: "credits",
    schemas.LATE_FEE: "late_fees",
    schemas.SERVICE_CHARGE: "service_charges",
}


def code_amount(code: str, code_col: str = "tran_code", amount_col: str = "tran_amount") -> Column:
    """The amount when the code matches exactly, else 0.0 (a NULL amount stays NULL)."""
    return F.when(F.col(code_col) == code, F.col(amount_col)).otherwise(F.lit(0.0))


def split_by_code(df: DataFrame, labels: Mapping[str, str], code_col="tran_code", amount_col="tran_amount"):
    """Append one amount column per code, zero where the code differs."""
    return df.withColumns({label: code_amount(code, code_col, amount_col) for code, label in labels.items()})


def sum_by_code(
    df: DataFrame,
    keys: Sequence[str | Column],
    labels: Mapping[str, str] = TOTAL_LABELS,
    precision: int | None = 10,
    code_col: str = "tran_code",
    amount_col: str = "tran_amount",
) -> DataFrame:
    """Totals of the amount per code and group, rounded to ``decimal(precision, 2)``.

    An absent code totals 0.00; a total is NULL only when every row of the
    group has that code and a NULL amount. Doubles are summed and rounded
    once at the end; a total that does not fit fails the job. With
    ``precision=None`` the totals stay double (used for running state).
    """
    aggs = []
    for code, label in labels.items():
        total = F.sum(code_amount(code, code_col, amount_col))
        aggs.append((money(total, precision) if precision else total).alias(label))
    return df.groupBy(*keys).agg(*aggs)


def latest_key(
    code: str,
    code_col: str = "tran_code",
    ts_col: str = "tran_date",
    tiebreak: Sequence[str] = ("tran_id", "tran_amount"),
) -> Column:
    """Ordering key of a row among rows of one code: time, then the tie-breakers.

    NULL for rows of another code or without a time, so they never win.
    Struct comparison puts NULL fields lowest.
    """
    return F.when(
        (F.col(code_col) == code) & F.col(ts_col).isNotNull(),
        F.struct(F.col(ts_col).alias("ts"), *[F.col(c).alias(f"t{i}") for i, c in enumerate(tiebreak)]),
    )


def latest_by_code(
    df: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, tuple[str | None, str | None]],
    code_col: str = "tran_code",
    ts_col: str = "tran_date",
    amount_col: str = "tran_amount",
    tiebreak: Sequence[str] = ("tran_id", "tran_amount"),
) -> DataFrame:
    """Time and amount of the latest row of each code per group.

    ``outputs`` maps a code to the names of its time and amount columns
    (either may be ``None`` to leave it out). Ties on time go to the highest
    ``tran_id``, then the largest amount, NULLs lowest. A code without rows
    gives NULL for both.
    """
    aggs = []
    helper = []
    for code, (ts_name, amount_name) in outputs.items():
        name = f"_latest_{code}"
        helper.append((name, ts_name, amount_name))
        aggs.append(F.max_by(F.col(amount_col), latest_key(code, code_col, ts_col, tiebreak)).alias(name))
        aggs.append(F.max(F.when(F.col(code_col) == code, F.col(ts_col))).alias(f"{name}_ts"))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name, ts_name, amount_name in helper:
        if ts_name:
            out.append(F.col(f"{name}_ts").alias(ts_name))
        if amount_name:
            out.append(F.col(name).alias(amount_name))
    return grouped.select(*out)


def last_activity(df: DataFrame, key: str = "acct_id", ts_col: str = "tran_date", name: str = "max_tran_date"):
    """Latest time per key over all codes; NULL when every time is NULL."""
    return df.groupBy(key).agg(F.max(ts_col).alias(name))


def latest_by_code_time(
    df: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, str],
    code_col: str = "tran_code",
    ts_col: str = "tran_date",
) -> DataFrame:
    """Latest time of each code per group; NULL when the code has no dated row."""
    return df.groupBy(*keys).agg(
        *[F.max(F.when(F.col(code_col) == code, F.col(ts_col))).alias(label) for code, label in labels.items()]
    )
