"""Account reviews: dormant stretches and unusual debits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.dates import seconds_of
from ledgerlake.functions.money import money
from ledgerlake.operators.running import running_totals
from ledgerlake.plans import duckdb_sql as dq


def dormant_periods(
    transactions: DataFrame, latest_accounts: DataFrame, min_days: int = 365, as_of: str = "2026-06-30 23:59:59"
) -> DataFrame:
    """Stretches of at least ``min_days`` without a posting per account, ended by one or still running at ``as_of``.

    Time is cut into blocks of ``min_days``. So long a stretch can only lie between the
    last posting of one block and the first of the next that has any, so each account is reduced
    to one row per block first.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    length = F.lit(min_days * 86400)
    dated = transactions.where(F.col("acct_id").isNotNull() & (F.col("tran_date") <= now))
    block = F.floor(seconds_of(F.col("tran_date") - F.lit("1970-01-01").cast("timestamp_ntz")) / length)
    blocks = dated.groupBy("acct_id", block.alias("block")).agg(
        F.min(F.struct("tran_date", "tran_id")).alias("first"), F.max("tran_date").alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("acct_id").orderBy("block"))
    stretches = blocks.select("acct_id", F.col("last").alias("dormant_from"), following.alias("next"))
    between = seconds_of(F.coalesce("next.tran_date", now) - F.col("dormant_from"))
    found = stretches.withColumn("seconds", between).where(F.col("seconds") >= length)
    balances = latest_accounts.select(F.col("account_id").alias("acct_id"), "acct_balance")
    return found.join(balances, "acct_id", "left").select(
        "acct_id",
        "dormant_from",
        F.col("next.tran_date").alias("dormant_until"),
        F.floor(F.col("seconds") / 86400).cast("int").alias("days"),
        F.col("next.tran_id").alias("woken_by"),
        "acct_balance",
    )


def unusual_debits(transactions: DataFrame, days: int = 90, factor: int = 3, min_history: int = 5) -> DataFrame:
    """Debits of more than ``factor`` times the mean of the account's debits in the ``days`` before them.

    A debit joins the running count and sum of its account right after its own time,
    and leaves them after ``days``. The totals just before a debit are its history. They are computed
    in slices, so no task holds all debits of a busy account.
    """
    debits = transactions.where(
        (F.col("tran_code") == schemas.DEBIT) & F.col("acct_id").isNotNull() & F.col("tran_date").isNotNull()
    ).select("tran_id", "acct_id", "tran_date", money("tran_amount", 18).alias("amount")).where("amount > 0")
    nothing, amount = F.lit(0).cast("decimal(18,2)"), F.col("amount")
    later = F.col("tran_date") + F.expr(f"interval {int(days)} days")

    def event(at, kind: int, debits: int, changed):
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.lit(debits).alias("debits"), changed.cast("decimal(18,2)").alias("sum"))

    # At the same time, what a debit sees comes before what debits change.
    events = F.array(event(F.col("tran_date"), 0, 0, nothing), event(F.col("tran_date"), 1, 1, amount), event(later, 2, -1, -amount))
    changes = debits.select("*", F.explode(events).alias("e")).select("tran_id", "acct_id", "tran_date", "amount", "e.*")
    rows, starts = running_totals(changes, "acct_id", ["at", "kind", "tran_id"], ["debits", "sum"])
    seen = rows.where("kind = 0").join(starts, ["acct_id", "slice"]).select(
        "tran_id",
        "acct_id",
        "tran_date",
        "amount",
        (F.col("debits_before") + F.col("debits_moved")).cast("long").alias("history_count"),
        (F.col("sum_before") + F.col("sum_moved")).cast("decimal(28,2)").alias("history"),
    )
    unusual = seen.where(
        (F.col("history_count") >= max(min_history, 1)) & (F.col("amount") * F.col("history_count") > F.col("history") * factor)
    )
    # Half up in whole cents: no rounding of the mean before.
    usual = F.expr("cast((2 * history * 100 + history_count) div (2 * history_count) as decimal(20,0)) / 100")
    return unusual.select(
        "tran_id", "acct_id", "tran_date", "amount", "history_count", usual.cast("decimal(18,2)").alias("usual_amount")
    )


# Expected results as DuckDB SQL over the raw tables.
DORMANT_PERIODS_SQL = f"""
WITH {dq.LATEST_TRANSACTIONS},
balances AS (
  SELECT account_id, acct_balance FROM raw_account WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id
    ORDER BY TRY_CAST(regexp_extract(src_file, '\\.(\\d+)\\.csv$', 1) AS BIGINT) DESC NULLS LAST, acct_balance DESC NULLS LAST) = 1
),
times AS (
  SELECT acct_id, tran_date, min(tran_id) AS tran_id FROM curated_transactions
  WHERE acct_id IS NOT NULL AND tran_date <= TIMESTAMP '2026-06-30 23:59:59' GROUP BY 1, 2
),
stretches AS (
  SELECT acct_id, tran_date AS dormant_from, lead(tran_date) OVER w AS dormant_until, lead(tran_id) OVER w AS woken_by,
         epoch_us(coalesce(lead(tran_date) OVER w, TIMESTAMP '2026-06-30 23:59:59')) - epoch_us(tran_date) AS us
  FROM times WINDOW w AS (PARTITION BY acct_id ORDER BY tran_date)
)
SELECT acct_id, dormant_from, dormant_until, us // 86400000000 AS days, woken_by, acct_balance
FROM stretches LEFT JOIN balances ON acct_id = account_id WHERE us >= 365 * 86400000000
"""

UNUSUAL_DEBITS_SQL = f"""
WITH {dq.LATEST_TRANSACTIONS},
debits AS (
  SELECT tran_id, acct_id, tran_date, CAST(tran_amount AS DECIMAL(18,2)) AS amount FROM curated_transactions
  WHERE tran_code = 'D' AND acct_id IS NOT NULL AND tran_date IS NOT NULL AND CAST(tran_amount AS DECIMAL(18,2)) > 0
),
seen AS (
  SELECT *, count(*) OVER w AS history_count, CAST(sum(amount) OVER w * 100 AS HUGEINT) AS cents FROM debits
  WINDOW w AS (PARTITION BY acct_id ORDER BY tran_date
               RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT tran_id, acct_id, tran_date, amount, history_count,
       CAST((2 * cents + history_count) // (2 * history_count) AS DECIMAL(20,2)) / 100 AS usual_amount
FROM seen WHERE history_count >= 5 AND CAST(amount * 100 AS HUGEINT) * history_count > 3 * cents
"""
