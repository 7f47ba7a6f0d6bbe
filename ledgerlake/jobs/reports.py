"""Report jobs over the raw feeds of one ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.text import full_name
from ledgerlake.jobs.catalog import named_tables
from ledgerlake.jobs.inputs import curated, raw
from ledgerlake.operators.aggregates import last_activity, latest_by_code
from ledgerlake.operators.layout import narrow_to, spread_evenly
from ledgerlake.plans import duckdb_sql as dq
from ledgerlake.plans import reports, reviews
from ledgerlake.plans.curation import deduplicated_transactions, latest_accounts
from ledgerlake.plans.statements import month_balances, statement_lines
from ledgerlake.session import new_work_dir
from ledgerlake.sources.sinks import read_csv, write_csv, write_parquet


def report_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: per account and month of year, the four code totals with the customer's name."""
    c = curated(spark, source_dir)
    return reports.monthly_totals(c.transactions, c.accounts, c.customers)


def report_monthly_totals_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals per account by calendar year and month."""
    c = curated(spark, source_dir)
    return reports.monthly_totals_by_year(c.transactions, c.accounts, c.customers)


def report_latest_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month of year, the latest debit, credit and service charge."""
    c = curated(spark, source_dir)
    return reports.latest_by_type(c.transactions, c.accounts, c.customers)


def report_latest_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account, the stored balance and the time of the latest transaction."""
    c = curated(spark, source_dir)
    return reports.latest_balance(c.transactions, c.accounts, c.customers)


def report_monthly_balance_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and calendar month, the code totals, net balance movement and running net."""
    return reports.monthly_movement(deduplicated_transactions(raw(spark, source_dir, "raw_transactions")))


def customer_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and calendar month, the code totals over the customer's accounts (latest owners)."""
    postings = deduplicated_transactions(raw(spark, source_dir, "raw_transactions"))
    return reports.customer_monthly_totals(postings, latest_accounts(raw(spark, source_dir, "raw_account")))


def account_statement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account's postings in time order with the balance after each, ending at the stored balance."""
    postings = deduplicated_transactions(raw(spark, source_dir, "raw_transactions"))
    return statement_lines(postings, latest_accounts(raw(spark, source_dir, "raw_account")))


def account_month_balances(
    spark: SparkSession, source_dir: str, first_month: str = "2025-07", last_month: str = "2026-06"
) -> DataFrame:
    """Closing, lowest and average daily balance per account and month of a span, quiet months included."""
    return month_balances(account_statement_lines(spark, source_dir), first_month, last_month)


def dormant_account_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of a year or more without a posting per account, ended or still running."""
    postings = deduplicated_transactions(raw(spark, source_dir, "raw_transactions"))
    return reviews.dormant_periods(postings, latest_accounts(raw(spark, source_dir, "raw_account")))


def unusual_debits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debits far above what their account was debited in the three months before."""
    return reviews.unusual_debits(deduplicated_transactions(raw(spark, source_dir, "raw_transactions")))


def account_month_code_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account id and month of year, the four code totals before any join."""
    return reports.account_month_totals(curated(spark, source_dir).transactions)


def account_month_latest_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account id and month of year, time and amount of the latest D, C and S rows."""
    outputs = {
        schemas.DEBIT: ("d_tran_date", "debit_amt"),
        schemas.CREDIT: ("c_tran_date", "credit_amt"),
        schemas.SERVICE_CHARGE: ("s_tran_date", "service_amt"),
    }
    return latest_by_code(reports.with_month(curated(spark, source_dir).transactions), ["acct_id", "month"], outputs)


def account_last_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account id, the time of its latest transaction before any join."""
    return last_activity(curated(spark, source_dir).transactions)


def report_monthly_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the monthly export as 100 Parquet files under display headers; return it read back."""
    c = curated(spark, source_dir)
    path = new_work_dir(spark, "monthly-export")
    reports.write_monthly_export(reports.monthly_export(c.transactions, c.accounts, c.customers), path, files=100)
    back = spark.read.parquet(path)
    return back.withColumnsRenamed({v: k for k, v in schemas.MONTHLY_EXPORT_HEADERS.items()})


def report_period_totals(spark: SparkSession, source_dir: str, year: int | str = 2017, month: int | str = 4):
    """Write one period's export report as CSV with a header in at most 10 files; return it read back.

    The report reads the named curated tables, of the transactions only the period's partition.
    """
    named = named_tables(spark, source_dir)
    path = new_work_dir(spark, "period-totals")
    df = reports.period_totals(named["transactions"], named["accounts"], named["customers"], year, month)
    reports.write_period_csv(df, path, files=10)
    back = read_csv(spark, path, schemas.MONTHLY_EXPORT_FILE, header=True)
    return back.withColumnsRenamed({v: k for k, v in schemas.MONTHLY_EXPORT_HEADERS.items()})


def coalesce_files(spark: SparkSession, source_dir: str, year: int | str = 2017, month: int | str = 4):
    """Write the period report as at most ten Parquet files by merging partitions; return it read back."""
    c = curated(spark, source_dir)
    path = new_work_dir(spark, "period-compact")
    df = reports.period_totals(c.transactions, c.accounts, c.customers, year, month)
    write_parquet(narrow_to(df, 10), path)
    return spark.read.parquet(path)


def repartition_count(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Write the export report spread evenly over ``n`` Parquet files; return it read back."""
    c = curated(spark, source_dir)
    path = new_work_dir(spark, "export-spread")
    df = reports.monthly_export(c.transactions, c.accounts, c.customers)
    write_parquet(spread_evenly(df, n), path)
    return spark.read.parquet(path)


def sink_parquet(spark: SparkSession, source_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write the monthly totals under display headers as unpartitioned Parquet; return it read back."""
    c = curated(spark, source_dir)
    path = new_work_dir(spark, "monthly-totals")
    df = reports.with_headers(
        reports.monthly_totals(c.transactions, c.accounts, c.customers), schemas.MONTHLY_TOTALS_HEADERS
    )
    write_parquet(df, path, mode)
    return spark.read.parquet(path)


def sink_csv_gzip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the export report as gzip-compressed CSV with a header; return it read back with its types."""
    c = curated(spark, source_dir)
    path = new_work_dir(spark, "export-csv-gzip")
    df = reports.with_headers(
        reports.monthly_export(c.transactions, c.accounts, c.customers), schemas.MONTHLY_EXPORT_HEADERS
    )
    write_csv(df, path, header=True, compression="gzip")
    return read_csv(spark, path, schemas.MONTHLY_EXPORT_FILE, header=True)


def select_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join per-account totals to accounts and customers and keep the report's fields in order."""
    c = curated(spark, source_dir)
    joined = reports.attach_owner(reports.account_month_totals(c.transactions), c.accounts, c.customers)
    return joined.select(
        "first_name", "last_name", "account_name", "month", *reports.ACCOUNT_MONTH_TOTALS.values()
    )


def rename_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename the selected report fields to export headers, keeping positions."""
    fields = select_fields(spark, source_dir)
    named = fields.select(
        full_name("first_name", "last_name").alias("Customer Name"),
        *[F.col(c) for c in fields.columns if c not in ("first_name", "last_name")],
    )
    return named.withColumnsRenamed(
        {
            "account_name": "Account Number",
            "month": "Transaction Month",
            "service_charges": "Sum of Service Charges",
            "debit_charges": "Sum of Debit Charges",
            "credit_charges": "Sum of Credit Charges",
            "late_fees": "Sum Of Late_fees",
        }
    )


def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """The balance report projected under display names that contain spaces."""
    c = curated(spark, source_dir)
    joined = reports.attach_owner(last_activity(c.transactions), c.accounts, c.customers, ("acct_balance",))
    return joined.select(
        full_name("first_name", "last_name").alias("Customers"),
        F.col("acct_id").alias("Account Name"),
        F.col("max_tran_date").alias("Latest Balance Date"),
        F.col("acct_balance").alias("Account Balance"),
    )


# Expected results as DuckDB SQL over the raw tables, used by the tests.
ACCOUNT_MONTH_TOTALS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT acct_id, CAST(month(tran_date) AS INTEGER) AS month,
       {dq.code_total('S')} AS service_charges, {dq.code_total('D')} AS debit_charges,
       {dq.code_total('C')} AS credit_charges, {dq.code_total('L')} AS late_fees
FROM curated_transactions GROUP BY 1, 2
"""

ACCOUNT_MONTH_LATEST_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT acct_id, CAST(month(tran_date) AS INTEGER) AS month,
       {dq.latest_time('D')} AS d_tran_date, {dq.latest_amount('D')} AS debit_amt,
       {dq.latest_time('C')} AS c_tran_date, {dq.latest_amount('C')} AS credit_amt,
       {dq.latest_time('S')} AS s_tran_date, {dq.latest_amount('S')} AS service_amt
FROM curated_transactions GROUP BY 1, 2
"""

ACCOUNT_LAST_ACTIVITY_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT acct_id, max(tran_date) AS max_tran_date FROM curated_transactions GROUP BY 1
"""

SELECTED_FIELDS_SQL = f"""
WITH {dq.CURATED_ALL},
t AS (
  SELECT acct_id, CAST(month(tran_date) AS INTEGER) AS month,
         {dq.code_total('S')} AS s, {dq.code_total('D')} AS d, {dq.code_total('C')} AS c, {dq.code_total('L')} AS l
  FROM curated_transactions GROUP BY 1, 2
)
SELECT c.first_name, c.last_name, a.account_name, t.month, t.s AS service_charges, t.d AS debit_charges,
       t.c AS credit_charges, t.l AS late_fees
FROM t JOIN curated_accounts a ON t.acct_id = a.account_id JOIN curated_customers c ON a.customer_id = c.customer_id
"""
