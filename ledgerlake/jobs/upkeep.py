"""Upkeep jobs: erase customers and repair the quarantine, on tables curated from the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas
from ledgerlake.jobs.catalog import write_curated_tables
from ledgerlake.jobs.inputs import raw
from ledgerlake.plans import curation, upkeep
from ledgerlake.plans import duckdb_sql as dq
from ledgerlake.session import new_work_dir


def erase_customers(spark: SparkSession, source_dir: str, customer_ids: Sequence[int] = range(1001, 1011)) -> DataFrame:
    """Curate the feeds, erase the customers from all three tables and return the transactions left."""
    tables = write_curated_tables(spark, source_dir)
    upkeep.erase_customers(spark, tables.root, customer_ids)
    return spark.read.schema(schemas.CURATED_TRANSACTIONS).parquet(tables.transactions)


def repair_quarantined_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine bad postings, return the repairable ones to the curated table, and list all with what still fails."""
    root, accounts = new_work_dir(spark, "repair"), raw(spark, source_dir, "raw_account", False)
    curation.quarantine_split(raw(spark, source_dir, "raw_transactions"), accounts, root)
    return upkeep.repair_quarantine(spark, curation.quarantined_rows_path(root), curation.passed_rows_path(root), accounts)


def withdraw_landing_files(
    spark: SparkSession, source_dir: str, files: Sequence[str] = ("transactions.5.csv",)
) -> DataFrame:
    """Deduplicate the feed into a table, take the landing files back and return the table."""
    path, feed = new_work_dir(spark, "withdraw"), raw(spark, source_dir, "raw_transactions")
    curation.write_transactions_table(upkeep.numbered_copies(feed), path)
    upkeep.withdraw_files(spark, path, feed, files)
    return spark.read.schema(schemas.NUMBERED_TRANSACTIONS).parquet(path).drop("file_n")


# Expected results as DuckDB SQL over the raw tables.
KEPT_TRANSACTIONS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS},
gone AS (
  SELECT account_id FROM raw_account GROUP BY 1
  HAVING bool_and(coalesce(customer_id BETWEEN 1001 AND 1010, false)) AND account_id IS NOT NULL
)
SELECT * FROM curated_transactions
WHERE acct_id IS NULL OR acct_id NOT IN (SELECT account_id FROM gone)
"""


def _reasons(code: str, time: str) -> str:
    return f"""list_filter([
        CASE WHEN coalesce({code} IN ('D', 'C', 'L', 'S'), false) THEN NULL ELSE 'bad_code' END,
        CASE WHEN {time} IS NULL THEN 'bad_date' END,
        CASE WHEN tran_amount IS NULL THEN 'missing_amount' END,
        CASE WHEN account_id IS NULL THEN 'unknown_account' END
      ], lambda x: x IS NOT NULL)"""


REPAIRED_TRANSACTIONS_SQL = f"""
WITH known AS (SELECT DISTINCT account_id FROM raw_account WHERE account_id IS NOT NULL),
read AS (
  SELECT *, {dq.free_date('tran_date')} AS ts, upper({dq.trimmed('tran_code')}) AS code
  FROM raw_transactions LEFT JOIN known ON acct_id = account_id
),
mended AS (SELECT *, CASE WHEN code IN ('D', 'C', 'L', 'S') THEN code ELSE tran_code END AS new_code FROM read)
SELECT tran_id, acct_id, new_code AS tran_code, ts AS tran_date, tran_amount, src_file,
       {_reasons('new_code', 'ts')} AS reasons
FROM mended WHERE len({_reasons('tran_code', dq.ledger_timestamp('tran_date'))}) > 0
"""

REMAINING_TRANSACTIONS_SQL = f"""
WITH {dq.LATEST_TRANSACTIONS.replace("FROM raw_transactions)", "FROM raw_transactions WHERE src_file <> 'transactions.5.csv')")}
SELECT * FROM curated_transactions
"""
