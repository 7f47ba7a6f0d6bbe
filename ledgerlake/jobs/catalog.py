"""Catalog and SQL jobs: named tables, stored views, session views and SQL text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.jobs.inputs import curated, raw
from ledgerlake.plans import curation, reports
from ledgerlake.plans import duckdb_sql as dq
from ledgerlake.session import new_work_dir
from ledgerlake.sources.catalog import create_or_replace_view, ensure_database, register_parquet_table

REPORT_VIEWS = {
    "uc1_view": reports.MONTHLY_TOTALS_VIEW,
    "uc2_view": reports.LATEST_BY_TYPE_VIEW,
    "uc3_view": reports.LATEST_BALANCE_VIEW,
}


@dataclass
class CuratedTables:
    """Where the curated tables were written and the names they are registered under."""

    root: str
    transactions: str
    accounts: str
    customers: str


def write_curated_tables(spark: SparkSession, source_dir: str) -> CuratedTables:
    """Curate all three raw feeds into a fresh folder: transactions, accounts and customers."""
    root = new_work_dir(spark, "curated")
    curation.curate_transactions(raw(spark, source_dir, "raw_transactions", False), f"{root}/transactions")
    curation.curate_accounts(raw(spark, source_dir, "raw_account", False), f"{root}/accounts")
    curation.curate_customers(raw(spark, source_dir, "raw_customer", False), f"{root}/customers")
    return CuratedTables(root, f"{root}/transactions", f"{root}/accounts", f"{root}/customers")


def own_database(tables: CuratedTables) -> str:
    """A database name that belongs to these tables alone, so that runs never redirect each other's tables."""
    return "banking_" + tables.root.rpartition("-")[2]


def register_tables(spark: SparkSession, tables: CuratedTables, database: str) -> dict[str, DataFrame]:
    """Register the curated tables by name, recovering the partitions of ``transactions``."""
    ensure_database(spark, database, f"{tables.root}/{database}.db")
    return {
        "transactions": register_parquet_table(
            spark, f"{database}.transactions", tables.transactions, schemas.CURATED_TRANSACTIONS, ["Year", "Month"]
        ),
        "accounts": register_parquet_table(spark, f"{database}.accounts", tables.accounts, schemas.CURATED_ACCOUNTS),
        "customers": register_parquet_table(
            spark, f"{database}.customers", tables.customers, schemas.CURATED_CUSTOMERS
        ),
    }


def named_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw feeds curated, registered in a database of their own and read by name."""
    tables = write_curated_tables(spark, source_dir)
    return register_tables(spark, tables, own_database(tables))


def _counts(named: dict[str, DataFrame], label: str) -> DataFrame:
    """One row per named frame with its row count, from one aggregate per frame."""
    parts = [df.select(F.lit(name).alias(label), F.count(F.lit(1)).alias("row_count")) for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_curated_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the three curated tables by name and count the rows each shows when read by name."""
    return _counts(named_tables(spark, source_dir), "table_name")


def scan_curated_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the curated, partitioned transactions table by name, partitions recovered first."""
    return named_tables(spark, source_dir)["transactions"].select(*schemas.CURATED_TRANSACTIONS.fieldNames())


def publish_views(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Create or replace the three report views over the registered tables of ``database``."""
    names = {t: f"`{database}`.`{t}`" for t in ("transactions", "accounts", "customers")}
    for view, text in REPORT_VIEWS.items():
        create_or_replace_view(spark, f"{database}.{view}", text.format(**names))
    return {view: spark.table(f"{database}.{view}") for view in REPORT_VIEWS}


def publish_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the reports as stored views (twice, to show replacement) and count the rows of each."""
    tables = write_curated_tables(spark, source_dir)
    database = own_database(tables)
    register_tables(spark, tables, database)
    publish_views(spark, database)
    views = publish_views(spark, database)
    return _counts(views, "view_name")


def row_conservation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare raw row counts with the rows the curated tables hold when read back."""
    tables = write_curated_tables(spark, source_dir)
    pairs = {
        "transactions": (raw(spark, source_dir, "raw_transactions", False), spark.read.parquet(tables.transactions)),
        "accounts": (raw(spark, source_dir, "raw_account", False), spark.read.parquet(tables.accounts)),
        "customers": (raw(spark, source_dir, "raw_customer", False), spark.read.parquet(tables.customers)),
    }
    out = None
    for name, (before, after) in pairs.items():
        curated_rows = after.select(F.count(F.lit(1))).scalar()
        row = before.agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(name).alias("table_name"), "raw_rows", curated_rows.alias("curated_rows")
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("conserved", F.col("raw_rows") == F.col("curated_rows"))


def reconcile_report_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the ledger's money with what the monthly totals report shows, from the named curated tables."""
    named = named_tables(spark, source_dir)
    return reports.reconciled_totals(named["transactions"], named["accounts"], named["customers"])


# Per account and month code totals as SQL text over a session view.
CODE_TOTALS_SQL_TEXT = """
SELECT acct_id, CAST(month(tran_date) AS INT) AS month,
       {s} AS service_charges, {d} AS debit_charges, {c} AS credit_charges, {l} AS late_fees
FROM tran_view
GROUP BY acct_id, CAST(month(tran_date) AS INT)
"""


def sql_temp_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register curated postings as session view ``tran_view`` and total the codes with SQL text."""
    tx = curated(spark, source_dir).transactions
    tx.createOrReplaceTempView("tran_view")
    tx.createOrReplaceTempView("tran_view")
    totals = {k: reports.sql_code_total(v) for k, v in (("s", "S"), ("d", "D"), ("c", "C"), ("l", "L"))}
    return spark.sql(CODE_TOTALS_SQL_TEXT.format(**totals))


# The balance report as one statement with a named subquery for the aggregate.
BALANCE_CTE_SQL_TEXT = """
WITH tran_view AS (
  SELECT acct_id, max(tran_date) AS max_tran_date FROM {transactions} GROUP BY acct_id
)
SELECT concat(c.first_name, ' ', c.last_name) AS customers, t.acct_id AS account_id,
       t.max_tran_date AS latest_balance_date, a.acct_balance AS account_balance
FROM tran_view t
JOIN {accounts} a ON t.acct_id = a.account_id
JOIN {customers} c ON a.customer_id = c.customer_id
"""


def sql_cte(spark: SparkSession, source_dir: str) -> DataFrame:
    """The balance report as a single SQL statement with a WITH clause."""
    c = curated(spark, source_dir)
    return spark.sql(BALANCE_CTE_SQL_TEXT, transactions=c.transactions, accounts=c.accounts, customers=c.customers)


# Three inputs listed in FROM with the join conditions in WHERE; planned as two equi-joins.
THREE_WAY_SQL_TEXT = """
SELECT t.acct_id, t.max_tran_date, a.account_name, a.acct_balance, c.customer_id, c.first_name, c.last_name
FROM {activity} t, {accounts} a, {customers} c
WHERE t.acct_id = a.account_id AND a.customer_id = c.customer_id
"""


def join_three_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join latest activity, accounts and customers written as a comma join with WHERE conditions."""
    c = curated(spark, source_dir)
    activity = c.transactions.groupBy("acct_id").agg(F.max("tran_date").alias("max_tran_date"))
    return spark.sql(THREE_WAY_SQL_TEXT, activity=activity, accounts=c.accounts, customers=c.customers)


def join_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month code totals joined to accounts on differently named keys."""
    c = curated(spark, source_dir)
    totals = reports.account_month_totals(c.transactions)
    return totals.join(c.accounts, totals["acct_id"] == c.accounts["account_id"], "inner")


def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account join chained to customers on the shared customer id, kept once."""
    c = curated(spark, source_dir)
    joined = join_accounts(spark, source_dir)
    out = joined.join(c.customers, "customer_id", "inner")
    ordered = [x for x in joined.columns] + ["first_name", "last_name"]
    return out.select(*ordered)


# Expected results as DuckDB SQL over the raw tables, used by the tests.
REGISTERED_TABLE_COUNTS_SQL = """
SELECT 'transactions' AS table_name, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT 'accounts', count(*) FROM raw_account
UNION ALL SELECT 'customers', count(*) FROM raw_customer
"""

ROW_CONSERVATION_SQL = """
SELECT 'transactions' AS table_name, count(*) AS raw_rows, count(*) AS curated_rows, true AS conserved FROM raw_transactions
UNION ALL SELECT 'accounts', count(*), count(*), true FROM raw_account
UNION ALL SELECT 'customers', count(*), count(*), true FROM raw_customer
"""

VIEW_ROW_COUNTS_SQL = f"""
WITH {dq.CURATED_ALL},
t1 AS (SELECT DISTINCT acct_id, month(tran_date) AS m FROM curated_transactions),
t3 AS (SELECT DISTINCT acct_id FROM curated_transactions),
uc1 AS (
  SELECT count(*) AS n FROM t1 JOIN curated_accounts a ON t1.acct_id = a.account_id
  JOIN curated_customers c ON a.customer_id = c.customer_id
),
uc3 AS (
  SELECT count(*) AS n FROM t3 JOIN curated_accounts a ON t3.acct_id = a.account_id
  JOIN curated_customers c ON a.customer_id = c.customer_id
)
SELECT 'uc1_view' AS view_name, n AS row_count FROM uc1
UNION ALL SELECT 'uc2_view', n FROM uc1
UNION ALL SELECT 'uc3_view', n FROM uc3
"""

CODE_TOTALS_SQL = f"""
WITH {dq.CURATED_TRANSACTIONS}
SELECT acct_id, CAST(month(tran_date) AS INTEGER) AS month,
       {dq.code_total('S')} AS service_charges, {dq.code_total('D')} AS debit_charges,
       {dq.code_total('C')} AS credit_charges, {dq.code_total('L')} AS late_fees
FROM curated_transactions GROUP BY 1, 2
"""

ACTIVITY_WITH_OWNER_SQL = f"""
WITH {dq.CURATED_ALL},
t AS (SELECT acct_id, max(tran_date) AS max_tran_date FROM curated_transactions GROUP BY 1)
SELECT t.acct_id, t.max_tran_date, a.account_name, a.acct_balance, c.customer_id, c.first_name, c.last_name
FROM t JOIN curated_accounts a ON t.acct_id = a.account_id JOIN curated_customers c ON a.customer_id = c.customer_id
"""

TOTALS_WITH_ACCOUNTS_SQL = f"""
WITH {dq.CURATED_ALL},
t AS (
  SELECT acct_id, CAST(month(tran_date) AS INTEGER) AS month,
         {dq.code_total('S')} AS service_charges, {dq.code_total('D')} AS debit_charges,
         {dq.code_total('C')} AS credit_charges, {dq.code_total('L')} AS late_fees
  FROM curated_transactions GROUP BY 1, 2
)
SELECT t.*, a.account_id, a.account_name, a.acct_open_date, a.acct_balance, a.customer_id
FROM t JOIN curated_accounts a ON t.acct_id = a.account_id
"""

TOTALS_WITH_OWNER_SQL = f"""
WITH {dq.CURATED_ALL},
t AS (
  SELECT acct_id, CAST(month(tran_date) AS INTEGER) AS month,
         {dq.code_total('S')} AS service_charges, {dq.code_total('D')} AS debit_charges,
         {dq.code_total('C')} AS credit_charges, {dq.code_total('L')} AS late_fees
  FROM curated_transactions GROUP BY 1, 2
)
SELECT t.*, a.account_id, a.account_name, a.acct_open_date, a.acct_balance, a.customer_id,
       c.first_name, c.last_name
FROM t JOIN curated_accounts a ON t.acct_id = a.account_id JOIN curated_customers c ON a.customer_id = c.customer_id
"""
