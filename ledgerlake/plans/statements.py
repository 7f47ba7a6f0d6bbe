"""Bank statements: every posting of an account with the balance after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.money import money
from ledgerlake.operators.running import running_totals
from ledgerlake.plans import duckdb_sql as dq


def statement_lines(transactions: DataFrame, latest_accounts: DataFrame) -> DataFrame:
    """Every dated posting of every known account in time order, with the balance after it.

    The stored balance is the balance after the last line; earlier balances follow
    from it by taking the later movements back. Credits count as they are, all
    other codes reversed. ``transactions`` has one row per id, ``latest_accounts``
    one per account. Without a stored balance all balances are NULL.
    """
    valid = transactions.where(
        F.col("acct_id").isNotNull()
        & F.col("tran_date").isNotNull()
        & F.col("tran_amount").isNotNull()
        & F.col("tran_code").isin(*schemas.CODES)
    )
    amount = money("tran_amount", 18)
    movement = F.when(F.col("tran_code") == schemas.CREDIT, amount).otherwise(-amount).cast("decimal(18,2)")
    lines = valid.select("acct_id", "tran_date", "tran_id", "tran_code", movement.alias("movement"))
    rows, starts = running_totals(lines, "acct_id", ["tran_date", "tran_id"], ["movement"])
    balances = latest_accounts.select(F.col("account_id").alias("acct_id"), money("acct_balance", 18).alias("stored"))
    opened = starts.join(balances, "acct_id").select(
        "acct_id", "slice", "lines_before", (F.col("stored") - F.col("movement_total") + F.col("movement_before")).alias("opening")
    )
    return rows.join(opened, ["acct_id", "slice"]).select(
        "acct_id",
        (F.col("lines_before") + F.col("line")).cast("long").alias("line_number"),
        "tran_id",
        "tran_date",
        "tran_code",
        "movement",
        (F.col("opening") + F.col("movement_moved")).cast("decimal(18,2)").alias("balance_after"),
    )


def month_balances(lines: DataFrame, first_month: str = "2025-07", last_month: str = "2026-06") -> DataFrame:
    """Closing, lowest and average daily balance per account and calendar month, months without postings included.

    ``lines`` are those of :func:`statement_lines`. The last line of a day gives
    its balance, which holds until the next day with lines; days before an account's
    first line have the balance before it. Lines are reduced to one per account and day (one for all days before the span)
    before accounts are looked at as a whole.
    """
    start, end = (F.lit(f"{m}-01").cast("date") for m in (first_month, last_month))
    end = F.last_day(end)
    day = F.greatest(F.col("tran_date").cast("date"), F.date_sub(start, 1))
    opening = F.when(F.col("line_number") == 1, F.struct((F.col("balance_after") - F.col("movement")).alias("balance")))
    days = lines.where(F.col("tran_date").cast("date") <= end).groupBy("acct_id", day.alias("day")).agg(
        F.max_by("balance_after", "line_number").alias("balance"), F.max(opening).alias("opening")
    )
    # The month of the first line begins with the balance before that line.
    month_start = F.trunc("day", "month")
    begun = days.where(F.col("opening").isNotNull() & (F.col("day") >= start) & (F.col("day") > month_start))
    known = days.select("acct_id", "day", "balance").unionByName(
        begun.select("acct_id", month_start.alias("day"), F.col("opening.balance").alias("balance"))
    )
    following = F.lead("day", 1).over(Window.partitionBy("acct_id").orderBy("day"))
    held = known.select(
        "acct_id", F.greatest("day", start).alias("day"), "balance", F.coalesce(F.date_sub(following, 1), end).alias("until")
    ).where("day <= until")
    months = F.explode(F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("interval 1 month")))
    parts = held.withColumn("month", months).withColumn(
        "days", F.datediff(F.least("until", F.last_day("month")), F.greatest("day", "month")) + 1
    )
    balance, length = F.col("balance"), F.dayofmonth(F.last_day("month"))
    average = F.sum(balance * F.col("days")).cast("decimal(28,2)") / length
    return parts.groupBy("acct_id", "month").agg(
        F.max_by("balance", "day").alias("closing_balance"), F.min("balance").alias("lowest_balance"), average.cast("decimal(18,2)").alias("average_balance")
    ).select(
        "acct_id", F.year("month").alias("Year"), F.month("month").alias("Month"), "closing_balance", "lowest_balance", "average_balance"
    )


# Expected results as DuckDB SQL over the raw tables.
STATEMENT_LINES_SQL = f"""
WITH {dq.LATEST_TRANSACTIONS},
balances AS (
  SELECT account_id, CAST(acct_balance AS DECIMAL(18,2)) AS stored FROM raw_account
  WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id
    ORDER BY TRY_CAST(regexp_extract(src_file, '\\.(\\d+)\\.csv$', 1) AS BIGINT) DESC NULLS LAST,
    acct_balance DESC NULLS LAST) = 1
),
lines AS (
  SELECT acct_id, tran_id, tran_date, tran_code, stored,
         CAST(CASE WHEN tran_code = 'C' THEN 1 ELSE -1 END * CAST(tran_amount AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS movement
  FROM curated_transactions JOIN balances ON acct_id = account_id
  WHERE tran_date IS NOT NULL AND tran_amount IS NOT NULL AND tran_code IN ('D', 'C', 'L', 'S')
)
SELECT acct_id, row_number() OVER (PARTITION BY acct_id ORDER BY tran_date, tran_id) AS line_number,
       tran_id, tran_date, tran_code, movement,
       stored - coalesce(sum(movement) OVER (PARTITION BY acct_id ORDER BY tran_date, tran_id
                                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS balance_after
FROM lines
"""

MONTH_BALANCES_SQL = f"""
WITH statement AS ({STATEMENT_LINES_SQL}),
firsts AS (SELECT acct_id, tran_date AS first_time, balance_after - movement AS opening FROM statement WHERE line_number = 1),
calendar AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY) t(d)),
wanted AS (SELECT acct_id, opening, day, day + INTERVAL 1 DAY AS midnight FROM firsts, calendar WHERE last_day(day) >= CAST(first_time AS DATE)),
closing AS (
  SELECT acct_id, CAST(tran_date AS DATE) + INTERVAL 1 DAY AS midnight, arg_max(struct_pack(b := balance_after), line_number).b AS balance
  FROM statement GROUP BY 1, 2
),
daily AS (
  SELECT w.acct_id, w.day, CASE WHEN c.acct_id IS NULL THEN w.opening ELSE c.balance END AS balance
  FROM wanted w ASOF LEFT JOIN closing c ON w.acct_id = c.acct_id AND w.midnight >= c.midnight
)
SELECT acct_id, CAST(year(day) AS INTEGER) AS "Year", CAST(month(day) AS INTEGER) AS "Month",
       arg_max(struct_pack(b := balance), day).b AS closing_balance, min(balance) AS lowest_balance,
       CAST(sign(sum(balance)) * ((2 * abs(CAST(sum(balance) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(18,2)) / 100 AS average_balance
FROM daily GROUP BY 1, 2, 3
"""
