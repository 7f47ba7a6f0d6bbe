"""Shared pieces of the DuckDB SQL that states the jobs' expected results.

The expected-result queries run in DuckDB over the raw tables registered as
views under their own names. They restate each job's result independently
of Spark; these fragments restate the curation rules once so every such
query types the raw feeds the same way.
"""

from __future__ import annotations

# Outer white space: space, tab, newline, carriage return, form feed, vertical tab.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def trimmed(expr: str) -> str:
    """DuckDB text with outer white space removed."""
    return f"trim({expr}, {_WS})"


def ledger_timestamp(expr: str) -> str:
    """DuckDB form of the ledger time rule: yyyy-MM-dd[ |T]HH:mm:ss[.f] naming a real time, else NULL."""
    t = trimmed(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?') "
        f"THEN try_cast(replace({t}, 'T', ' ') AS TIMESTAMP) END"
    )


def free_date(expr: str) -> str:
    """DuckDB form of the backfill date rule: ledger form, then MM/dd/yyyy, then 'MMM d yyyy'."""
    t = trimmed(expr)
    return (
        f"coalesce({ledger_timestamp(expr)}, "
        f"CASE WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y') END, "
        f"CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}} \\d{{1,2}} \\d{{4}}') "
        f"AND lower(substr({t}, 1, 3)) IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec') "
        f"THEN try_strptime({t}, '%b %d %Y') END)"
    )


def integer_text(expr: str) -> str:
    """DuckDB: the trimmed text as BIGINT if it is an optional sign and digits, else NULL."""
    t = trimmed(expr)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?\\d+') THEN try_cast({t} AS BIGINT) END"


def decimal_text(expr: str, exponent: bool = False) -> str:
    """DuckDB: the trimmed text as DOUBLE if it is a plain decimal number, else NULL."""
    t = trimmed(expr)
    exp = "([eE][+-]?\\d+)?" if exponent else ""
    return f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+){exp}') THEN try_cast({t} AS DOUBLE) END"


def money(expr: str, precision: int = 10) -> str:
    """DuckDB: a double rounded to DECIMAL(precision, 2)."""
    return f"CAST({expr} AS DECIMAL({precision},2))"


# Curated views of the raw feeds, as the curation jobs type them.
CURATED_TRANSACTIONS = f"""
curated_transactions AS (
  SELECT tran_id, acct_id, tran_code, ts AS tran_date, tran_amount,
         CAST(year(ts) AS INTEGER) AS "Year", CAST(month(ts) AS INTEGER) AS "Month"
  FROM (SELECT *, {ledger_timestamp('tran_date')} AS ts FROM raw_transactions)
)"""

# The same, with re-sent and corrected postings reduced to the copy of the latest landing file.
LATEST_TRANSACTIONS = f"""
curated_transactions AS (
  SELECT tran_id, acct_id, tran_code, ts AS tran_date, tran_amount,
         CAST(year(ts) AS INTEGER) AS "Year", CAST(month(ts) AS INTEGER) AS "Month"
  FROM (SELECT *, {ledger_timestamp('tran_date')} AS ts FROM raw_transactions)
  QUALIFY row_number() OVER (PARTITION BY tran_id
    ORDER BY TRY_CAST(regexp_extract(src_file, '\\.(\\d+)\\.csv$', 1) AS BIGINT) DESC NULLS LAST,
    tran_amount DESC NULLS LAST, acct_id ASC NULLS FIRST, tran_code ASC NULLS FIRST, ts ASC NULLS FIRST) = 1
)"""

CURATED_ACCOUNTS = f"""
curated_accounts AS (
  SELECT account_id, account_name, {ledger_timestamp('acct_open_date')} AS acct_open_date,
         acct_balance, customer_id
  FROM raw_account
)"""

CURATED_CUSTOMERS = """
curated_customers AS (
  SELECT customer_id, first_name, last_name FROM raw_customer
)"""

CURATED_BACKFILL = f"""
curated_backfill AS (
  SELECT tran_id, acct_id, tran_code, ts AS tran_date, tran_amount,
         CAST(year(ts) AS INTEGER) AS "Year", CAST(month(ts) AS INTEGER) AS "Month",
         CAST(day(ts) AS INTEGER) AS "Day"
  FROM (SELECT {integer_text('col0')} AS tran_id, {integer_text('col1')} AS acct_id, col2 AS tran_code,
               {free_date('col3')} AS ts, {decimal_text('col4')} AS tran_amount
        FROM raw_tran_files)
)"""

CURATED_ALL = ",".join([CURATED_TRANSACTIONS, CURATED_ACCOUNTS, CURATED_CUSTOMERS])


def code_total(code: str, precision: int = 10) -> str:
    """DuckDB: total of amounts with exactly ``code``, 0 for other rows, as money."""
    return money(f"sum(CASE WHEN tran_code = '{code}' THEN tran_amount ELSE 0 END)", precision)


def latest_amount(code: str) -> str:
    """DuckDB: amount of the latest dated row of ``code``, ties to the highest id then largest amount."""
    return (
        f"first(tran_amount ORDER BY tran_date DESC, tran_id DESC NULLS LAST, tran_amount DESC NULLS LAST) "
        f"FILTER (WHERE tran_code = '{code}' AND tran_date IS NOT NULL)"
    )


def latest_time(code: str) -> str:
    """DuckDB: latest time of rows with exactly ``code``."""
    return f"max(CASE WHEN tran_code = '{code}' THEN tran_date END)"
