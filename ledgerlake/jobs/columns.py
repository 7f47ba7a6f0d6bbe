"""Per-row column function jobs and the customer and feed CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.dates import date_parts, iso_date, parse_free_date, parse_timestamp, part_at
from ledgerlake.functions.money import money
from ledgerlake.functions.text import format_amount, full_name
from ledgerlake.jobs.inputs import curated, raw
from ledgerlake.plans import duckdb_sql as dq
from ledgerlake.session import new_work_dir
from ledgerlake.sources.readers import read_raw_csv
from ledgerlake.sources.sinks import read_csv, write_csv, write_feed_csv


def fn_full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first name, one space and last name, exactly as stored."""
    c = raw(spark, source_dir, "raw_customer", False)
    return c.select("customer_id", full_name("first_name", "last_name").alias("full_name"))


def fn_money_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored balances rounded half up to cents as ``decimal(10,2)``."""
    a = raw(spark, source_dir, "raw_account", False)
    return a.select("account_id", money("acct_balance", 10).alias("balance"))


def fn_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw posting time text and its parse as a zone-less timestamp."""
    t = raw(spark, source_dir, "raw_transactions", False)
    return t.select("tran_id", F.col("tran_date").alias("tran_date_text"), parse_timestamp("tran_date").alias("tran_ts"))


def fn_date_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each curated posting time as ``yyyy-MM-dd`` text."""
    tx = curated(spark, source_dir).transactions
    return tx.select("tran_id", iso_date("tran_date").alias("tran_day"))


def fn_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar year, month and day of each curated posting time."""
    tx = curated(spark, source_dir).transactions
    ts = F.col("tran_date")
    return tx.select(
        "tran_id",
        F.year(ts).cast("int").alias("year"),
        F.month(ts).cast("int").alias("month"),
        F.dayofmonth(ts).cast("int").alias("day"),
    )


def fn_array_index(spark: SparkSession, source_dir: str, i: int = 1) -> DataFrame:
    """``[year, month, day]`` of each posting time and its element at 0-based position ``i``."""
    tx = curated(spark, source_dir).transactions
    return tx.select("tran_id", date_parts("tran_date").alias("parts")).withColumn("part", part_at("parts", i))


def fn_format_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw amounts as plain text with exactly two decimals."""
    t = raw(spark, source_dir, "raw_transactions", False)
    return t.select("tran_id", format_amount("tran_amount").alias("amount_text"))


def udf_timestamp_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``[year, month, day]`` of each curated posting time; NULL time gives a NULL array."""
    tx = curated(spark, source_dir).transactions
    return tx.select("tran_id", date_parts("tran_date").alias("parts"))


def udf_text_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``[year, month, day]`` of free-form backfill date text, trying the known forms in order."""
    b = raw(spark, source_dir, "raw_tran_files")
    return b.select("src_file", "col3", date_parts(parse_free_date("col3")).alias("parts"))


def sink_csv_header(spark: SparkSession, source_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Write customers as CSV files of bounded size with a header and read them back with every value intact."""
    path = new_work_dir(spark, "customers-csv")
    customers = raw(spark, source_dir, "raw_customer", False)
    write_csv(customers, path, header=True, target_bytes=target_bytes)
    return read_csv(spark, path, schemas.RAW_CUSTOMER, header=True)


def sink_csv_bounded(spark: SparkSession, source_dir: str, target_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Write the raw postings as headerless feed CSV files of bounded size and read them back."""
    path = new_work_dir(spark, "feed-csv")
    feed = raw(spark, source_dir, "raw_transactions", False)
    write_feed_csv(feed, path, target_bytes, money_columns=["tran_amount"])
    return read_raw_csv(spark, path, schemas.RAW_TRANSACTIONS)


# Expected results as DuckDB SQL over the raw tables, used by the tests.
FULL_NAMES_SQL = "SELECT customer_id, first_name || ' ' || last_name AS full_name FROM raw_customer"

BALANCES_AS_MONEY_SQL = f"SELECT account_id, {dq.money('acct_balance')} AS balance FROM raw_account"

PARSED_TIMES_SQL = f"""
SELECT tran_id, tran_date AS tran_date_text, {dq.ledger_timestamp('tran_date')} AS tran_ts FROM raw_transactions
"""

ISO_DAYS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT tran_id, strftime(tran_date, '%Y-%m-%d') AS tran_day FROM curated_transactions
"""

CALENDAR_PARTS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT tran_id, CAST(year(tran_date) AS INTEGER) AS year, CAST(month(tran_date) AS INTEGER) AS month,
       CAST(day(tran_date) AS INTEGER) AS day
FROM curated_transactions
"""

_PARTS = "CASE WHEN tran_date IS NOT NULL THEN [CAST(year(tran_date) AS INTEGER), CAST(month(tran_date) AS INTEGER), CAST(day(tran_date) AS INTEGER)] END"

PART_AT_INDEX_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT tran_id, {_PARTS} AS parts, CAST(month(tran_date) AS INTEGER) AS part FROM curated_transactions
"""

AMOUNT_TEXT_SQL = "SELECT tran_id, CAST(CAST(tran_amount AS DECIMAL(38,2)) AS VARCHAR) AS amount_text FROM raw_transactions"

TIMESTAMP_PARTS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT tran_id, {_PARTS} AS parts FROM curated_transactions
"""

TEXT_DATE_PARTS_SQL = f"""
SELECT src_file, col3,
       CASE WHEN d IS NOT NULL THEN [CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER), CAST(day(d) AS INTEGER)] END AS parts
FROM (SELECT src_file, col3, {dq.free_date('col3')} AS d FROM raw_tran_files)
"""

CUSTOMERS_SQL = "SELECT customer_id, first_name, last_name FROM raw_customer"

FEED_ROUND_TRIP_SQL = """
SELECT tran_id, acct_id, nullif(tran_code, '') AS tran_code, nullif(tran_date, '') AS tran_date, tran_amount
FROM raw_transactions
"""
