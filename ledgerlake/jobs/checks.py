"""Inspection and quality jobs: counts, profiles, skew, duplicates and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.jobs.inputs import backfill, curated, raw
from ledgerlake.operators import quality
from ledgerlake.operators.aggregates import latest_by_code, latest_by_code_time, split_by_code, sum_by_code
from ledgerlake.operators.layout import rows_per_hash_partition, rows_per_partition, with_write_bucket
from ledgerlake.operators.profile import profile_schema as profile_columns
from ledgerlake.operators.profile import rows_per_value
from ledgerlake.plans import curation, reports
from ledgerlake.plans import duckdb_sql as dq
from ledgerlake.session import new_work_dir
from ledgerlake.sources.readers import source_file_number

D, C, L, S = schemas.DEBIT, schemas.CREDIT, schemas.LATE_FEE, schemas.SERVICE_CHARGE
RAW_TABLES = ("raw_customer", "raw_account", "raw_transactions", "raw_tran_files")


def agg_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw table, repeated rows counted."""
    out = None
    for name in RAW_TABLES:
        part = raw(spark, source_dir, name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def agg_group_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and total amount per account and month of year (NULL keys form groups)."""
    tx = reports.with_month(curated(spark, source_dir).transactions)
    return tx.groupBy("acct_id", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("tran_amount").alias("total_amount")
    )


def agg_conditional_sum(spark: SparkSession, source_dir: str, precision: int = 18) -> DataFrame:
    """Per account over its whole history, the four code totals as ``decimal(precision, 2)``."""
    labels = {D: "debits", C: "credits", L: "late_fees", S: "service_charges"}
    return sum_by_code(curated(spark, source_dir).transactions, ["acct_id"], labels, precision)


def agg_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the opening time of the newest account."""
    accounts = curated(spark, source_dir).accounts
    return accounts.groupBy("customer_id").agg(F.max("acct_open_date").alias("latest_open_date"))


def agg_conditional_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account over its whole history, the latest time of each code."""
    labels = {D: "last_debit", C: "last_credit", L: "last_late_fee", S: "last_service"}
    return latest_by_code_time(curated(spark, source_dir).transactions, ["acct_id"], labels)


def agg_conditional_max_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account over its whole history, the amount of the latest row of each code."""
    outputs = {
        D: (None, "debit_amt"),
        C: (None, "credit_amt"),
        L: (None, "late_fee_amt"),
        S: (None, "service_amt"),
    }
    return latest_by_code(curated(spark, source_dir).transactions, ["acct_id"], outputs)


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each curated posting's amount split into debit, credit, late fee and service charge columns."""
    labels = {D: "debit_amt", C: "credit_amt", L: "late_fee_amt", S: "service_amt"}
    tx = curated(spark, source_dir).transactions.select("tran_id", "tran_code", "tran_amount")
    return split_by_code(tx, labels).drop("tran_amount")


def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the raw postings with type names and non-null counts, from one pass."""
    return profile_columns(raw(spark, source_dir, "raw_transactions"))


def profile_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in each non-empty (Year, Month) folder of the written curated table, and its share."""
    path = new_work_dir(spark, "transactions")
    curation.curate_transactions(raw(spark, source_dir, "raw_transactions", False), path)
    table = spark.read.schema(schemas.CURATED_TRANSACTIONS).parquet(path)
    return rows_per_value(table.select(*schemas.PARTITION_COLUMNS), schemas.PARTITION_COLUMNS)


def profile_task_partitions(spark: SparkSession, source_dir: str, max_rows: int = 1_000_000) -> DataFrame:
    """Rows per task of curated postings: as scanned, if clustered by period, and with hot periods split.

    ``scan`` counts the rows of each input partition. ``by_period`` and
    ``balanced`` count, without moving any row, what each of the session's
    shuffle partitions would receive from a plain repartition by Year and
    Month and from the salted clustering used before partitioned writes.
    """
    tx = curated(spark, source_dir).transactions
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = schemas.PARTITION_COLUMNS
    stages = [
        rows_per_partition(tx, "scan"),
        rows_per_hash_partition(tx, partitions, keys, "by_period"),
        rows_per_hash_partition(with_write_bucket(tx, keys, max_rows), partitions, [*keys, "_bucket"], "balanced"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw postings whose account is NULL or unknown."""
    tx = raw(spark, source_dir, "raw_transactions").select("tran_id", "acct_id", "src_file")
    return quality.orphan_transactions(tx, raw(spark, source_dir, "raw_account", False))


def accounts_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account ids that no posting refers to."""
    return quality.accounts_without_transactions(
        raw(spark, source_dir, "raw_account", False), raw(spark, source_dir, "raw_transactions", False)
    )


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids carried by several raw rows, with their version and file counts."""
    return quality.duplicate_ids(raw(spark, source_dir, "raw_transactions"))


def backfill_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill lines repeated exactly, within one file or across files, per line and file with counts."""
    lines = raw(spark, source_dir, "raw_tran_files")
    return quality.repeated_lines(lines, list(schemas.POSITIONAL_COLUMNS))


def suspected_double_postings(spark: SparkSession, source_dir: str, hours: int = 24) -> DataFrame:
    """Charges booked twice under different ids: same account, code and amount within ``hours``."""
    postings = curation.deduplicated_transactions(raw(spark, source_dir, "raw_transactions"))
    return quality.double_postings(postings, hours)


def late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings that landed after later postings of their account, with the earlier files' latest time."""
    rows = curation.curated_transactions(raw(spark, source_dir, "raw_transactions"), carry=("src_file",))
    numbered = rows.withColumn("file_n", source_file_number("src_file"))
    late = quality.late_postings(numbered)
    return late.select("tran_id", "acct_id", "tran_date", "src_file", "file_n", "prior_latest")


def account_posting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts (latest snapshot) whose postings start before their opening time, with counts."""
    accounts = curation.latest_accounts(raw(spark, source_dir, "raw_account"))
    postings = curation.deduplicated_transactions(raw(spark, source_dir, "raw_transactions"))
    return quality.postings_before_opening(postings, accounts)


def customer_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that arrive with more than one name."""
    return quality.name_conflicts(raw(spark, source_dir, "raw_customer", False))


def reconcile_backfill_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction id in both the backfill and the feed, whether the sources agree."""
    return quality.backfill_agreement(backfill(spark, source_dir), curated(spark, source_dir).transactions)


def top_active_accounts(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most raw postings, with rank and share of all rows."""
    return quality.top_accounts(raw(spark, source_dir, "raw_transactions", False), k)


def approx_distinct_accounts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct posting accounts per calendar year and month (relative error about 1%)."""
    tx = curated(spark, source_dir).transactions
    return tx.groupBy("Year", "Month").agg(
        F.approx_count_distinct("acct_id", rsd=0.01).cast("double").alias("accounts_est")
    )


def approx_amount_quantiles_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of amounts per exact code."""
    tx = raw(spark, source_dir, "raw_transactions", False)
    q = F.percentile_approx("tran_amount", [0.5, 0.95], 10000)
    return (
        tx.where(F.col("tran_code").isin(*schemas.CODES) & F.col("tran_amount").isNotNull())
        .groupBy("tran_code")
        .agg(q.alias("q"))
        .select("tran_code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def sort_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """All curated accounts ordered by account id, highest first (one range-partitioned sort)."""
    accounts = curated(spark, source_dir).accounts
    return accounts.orderBy(F.col("account_id").desc(), F.col("account_name").asc_nulls_first())


def sort_asc(spark: SparkSession, source_dir: str) -> DataFrame:
    """All curated postings by Year then Month, NULL periods first.

    The sort key continues with time and id so range partitioning can split a
    hot month over several tasks; the order within a month is not promised.
    """
    tx = curated(spark, source_dir).transactions
    return tx.orderBy(
        F.col("Year").asc_nulls_first(),
        F.col("Month").asc_nulls_first(),
        F.col("tran_date").asc_nulls_first(),
        F.col("tran_id").asc_nulls_first(),
    )


def limit_head(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` curated postings in a total order, repeatably (top-k per task, then merged)."""
    tx = curated(spark, source_dir).transactions
    order = [F.col(c).asc_nulls_first() for c in ("tran_id", "tran_date", "tran_amount", "acct_id", "tran_code")]
    return tx.orderBy(*order).limit(n)


# Expected results as DuckDB SQL over the raw tables, used by the tests.
DOUBLE_POSTINGS_SQL = f"""
WITH {dq.LATEST_TRANSACTIONS},
ordered AS (
  SELECT *, lag(tran_id) OVER w AS earlier_tran_id, lag(tran_date) OVER w AS earlier
  FROM curated_transactions
  WHERE acct_id IS NOT NULL AND tran_code IS NOT NULL AND tran_date IS NOT NULL AND tran_amount IS NOT NULL
  WINDOW w AS (PARTITION BY acct_id, tran_code, CAST(tran_amount AS DECIMAL(18,2)) ORDER BY tran_date, tran_id)
)
SELECT tran_id, acct_id, tran_code, tran_date, tran_amount, earlier_tran_id,
       CAST(floor((epoch_us(tran_date) - epoch_us(earlier)) / 1000000) AS BIGINT) AS seconds_between
FROM ordered WHERE epoch_us(tran_date) - epoch_us(earlier) <= 86400000000
"""

RAW_ROW_COUNTS_SQL = """
SELECT 'raw_customer' AS table_name, count(*) AS row_count FROM raw_customer
UNION ALL SELECT 'raw_account', count(*) FROM raw_account
UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
UNION ALL SELECT 'raw_tran_files', count(*) FROM raw_tran_files
"""

ACCOUNT_MONTH_ROWS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT acct_id, CAST(month(tran_date) AS INTEGER) AS month, count(*) AS row_count, sum(tran_amount) AS total_amount
FROM curated_transactions GROUP BY 1, 2
"""

ACCOUNT_CODE_TOTALS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT acct_id, {dq.code_total('D', 18)} AS debits, {dq.code_total('C', 18)} AS credits,
       {dq.code_total('L', 18)} AS late_fees, {dq.code_total('S', 18)} AS service_charges
FROM curated_transactions GROUP BY 1
"""

NEWEST_ACCOUNT_OPENING_SQL = f"""
WITH {dq.CURATED_ACCOUNTS}
SELECT customer_id, max(acct_open_date) AS latest_open_date FROM curated_accounts GROUP BY 1
"""

ACCOUNT_CODE_LATEST_TIMES_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT acct_id, {dq.latest_time('D')} AS last_debit, {dq.latest_time('C')} AS last_credit,
       {dq.latest_time('L')} AS last_late_fee, {dq.latest_time('S')} AS last_service
FROM curated_transactions GROUP BY 1
"""

ACCOUNT_CODE_LATEST_AMOUNTS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT acct_id, {dq.latest_amount('D')} AS debit_amt, {dq.latest_amount('C')} AS credit_amt,
       {dq.latest_amount('L')} AS late_fee_amt, {dq.latest_amount('S')} AS service_amt
FROM curated_transactions GROUP BY 1
"""

AMOUNTS_BY_CODE_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT tran_id, tran_code,
       CASE WHEN tran_code = 'D' THEN tran_amount ELSE 0.0 END AS debit_amt,
       CASE WHEN tran_code = 'C' THEN tran_amount ELSE 0.0 END AS credit_amt,
       CASE WHEN tran_code = 'L' THEN tran_amount ELSE 0.0 END AS late_fee_amt,
       CASE WHEN tran_code = 'S' THEN tran_amount ELSE 0.0 END AS service_amt
FROM curated_transactions
"""

RAW_TRANSACTION_PROFILE_SQL = """
SELECT 1 AS position, 'tran_id' AS column_name, 'bigint' AS data_type, count(tran_id) AS non_null FROM raw_transactions
UNION ALL SELECT 2, 'acct_id', 'bigint', count(acct_id) FROM raw_transactions
UNION ALL SELECT 3, 'tran_code', 'string', count(tran_code) FROM raw_transactions
UNION ALL SELECT 4, 'tran_date', 'string', count(tran_date) FROM raw_transactions
UNION ALL SELECT 5, 'tran_amount', 'double', count(tran_amount) FROM raw_transactions
UNION ALL SELECT 6, 'src_file', 'string', count(src_file) FROM raw_transactions
"""

PERIOD_FOLDER_ROWS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT "Year", "Month", count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM curated_transactions GROUP BY 1, 2
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT tran_id, acct_id, src_file FROM raw_transactions t
WHERE acct_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_account a WHERE a.account_id = t.acct_id)
"""

ACCOUNTS_WITHOUT_TRANSACTIONS_SQL = """
SELECT DISTINCT account_id FROM raw_account a
WHERE NOT EXISTS (SELECT 1 FROM raw_transactions t WHERE t.acct_id = a.account_id)
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT tran_id, count(*) AS copies,
       count(DISTINCT (acct_id, tran_code, tran_date, tran_amount)) AS versions,
       count(DISTINCT src_file) AS files
FROM raw_transactions GROUP BY tran_id HAVING count(*) >= 2
"""

BACKFILL_DUPLICATE_LINES_SQL = """
WITH per_file AS (
  SELECT col0, col1, col2, col3, col4, src_file, count(*) AS copies_in_file
  FROM raw_tran_files GROUP BY ALL
)
SELECT *, sum(copies_in_file) OVER line AS copies, count(*) OVER line AS files
FROM per_file
WINDOW line AS (PARTITION BY col0, col1, col2, col3, col4)
QUALIFY sum(copies_in_file) OVER line >= 2
"""

LATE_POSTINGS_SQL = f"""
WITH numbered AS (
  SELECT tran_id, acct_id, ts AS tran_date, src_file,
         TRY_CAST(regexp_extract(src_file, '\\.(\\d+)\\.csv$', 1) AS BIGINT) AS file_n
  FROM (SELECT *, {dq.ledger_timestamp('tran_date')} AS ts FROM raw_transactions)
  WHERE acct_id IS NOT NULL AND ts IS NOT NULL
)
SELECT * FROM (
  SELECT t.tran_id, t.acct_id, t.tran_date, t.src_file, t.file_n,
         (SELECT max(e.tran_date) FROM numbered e WHERE e.acct_id = t.acct_id AND e.file_n < t.file_n) AS prior_latest
  FROM numbered t WHERE t.file_n IS NOT NULL
) WHERE tran_date < prior_latest
"""

ACCOUNT_POSTING_GAPS_SQL = f"""
WITH {dq.LATEST_TRANSACTIONS},
opened AS (
  SELECT account_id, acct_open_date FROM (
    SELECT account_id, {dq.ledger_timestamp('acct_open_date')} AS acct_open_date, row_number() OVER (
           PARTITION BY account_id
           ORDER BY TRY_CAST(regexp_extract(src_file, '\\.(\\d+)\\.csv$', 1) AS BIGINT) DESC NULLS LAST,
           acct_balance DESC NULLS LAST, account_name ASC NULLS FIRST,
           {dq.ledger_timestamp('acct_open_date')} ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS r
    FROM raw_account)
  WHERE r = 1 AND acct_open_date IS NOT NULL
)
SELECT t.acct_id, o.acct_open_date, count(*) AS early_postings, min(t.tran_date) AS first_posting
FROM curated_transactions t JOIN opened o ON t.acct_id = o.account_id
WHERE t.tran_date < o.acct_open_date
GROUP BY 1, 2
"""

CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT (first_name, last_name)) AS versions, count(*) AS rows
FROM raw_customer GROUP BY customer_id HAVING count(DISTINCT (first_name, last_name)) >= 2
"""

BACKFILL_AGREEMENT_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}, {dq.CURATED_BACKFILL},
both_ids AS (
  SELECT DISTINCT b.tran_id FROM curated_backfill b
  WHERE b.tran_id IS NOT NULL AND b.tran_id IN (SELECT tran_id FROM curated_transactions)
)
SELECT i.tran_id, EXISTS (
  SELECT 1 FROM curated_backfill b JOIN curated_transactions t
    ON b.tran_id = t.tran_id AND b.acct_id = t.acct_id AND b.tran_date = t.tran_date
   AND b.tran_amount = t.tran_amount
   AND upper({dq.trimmed('b.tran_code')}) = upper({dq.trimmed('t.tran_code')})
  WHERE b.tran_id = i.tran_id
) AS agrees
FROM both_ids i
"""

TOP_ACTIVE_ACCOUNTS_SQL = """
WITH counts AS (SELECT acct_id, count(*) AS rows FROM raw_transactions WHERE acct_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, acct_id ASC) AS INTEGER) AS rank, acct_id, rows,
       rows / (SELECT count(*) FROM raw_transactions) AS share
FROM counts ORDER BY rows DESC, acct_id ASC LIMIT 10
"""

ACCOUNTS_BY_ID_DESC_SQL = f"""
WITH {dq.CURATED_ACCOUNTS}
SELECT * FROM curated_accounts ORDER BY account_id DESC
"""

TRANSACTIONS_BY_PERIOD_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT * FROM curated_transactions ORDER BY "Year" ASC NULLS FIRST, "Month" ASC NULLS FIRST
"""

FIRST_TRANSACTIONS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT * FROM curated_transactions
ORDER BY tran_id ASC NULLS FIRST, tran_date ASC NULLS FIRST, tran_amount ASC NULLS FIRST,
         acct_id ASC NULLS FIRST, tran_code ASC NULLS FIRST
LIMIT 5
"""
