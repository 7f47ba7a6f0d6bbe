"""Declared schemas, transaction codes and report headers of the banking ledger.

The raw feeds arrive as headerless CSV, so their column names and types are
declared here rather than inferred. Curated tables keep the raw names and give
the date columns a zone-less timestamp type.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

RAW_ACCOUNT = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("acct_open_date", T.StringType()),
        T.StructField("acct_balance", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
    ]
)

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("tran_id", T.LongType()),
        T.StructField("acct_id", T.LongType()),
        T.StructField("tran_code", T.StringType()),
        T.StructField("tran_date", T.StringType()),
        T.StructField("tran_amount", T.DoubleType()),
    ]
)

# Legacy backfill exports are read by position, every column as text.
POSITIONAL_COLUMNS = ["col0", "col1", "col2", "col3", "col4"]
RAW_POSITIONAL = T.StructType([T.StructField(c, T.StringType()) for c in POSITIONAL_COLUMNS])

CURATED_CUSTOMERS = RAW_CUSTOMER

CURATED_ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("acct_open_date", T.TimestampNTZType()),
        T.StructField("acct_balance", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
    ]
)

CURATED_TRANSACTIONS = T.StructType(
    [
        T.StructField("tran_id", T.LongType()),
        T.StructField("acct_id", T.LongType()),
        T.StructField("tran_code", T.StringType()),
        T.StructField("tran_date", T.TimestampNTZType()),
        T.StructField("tran_amount", T.DoubleType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
    ]
)

# The ledger with one row per transaction id: each row also knows the number of its landing file.
NUMBERED_TRANSACTIONS = T.StructType(
    [*CURATED_TRANSACTIONS.fields[:5], T.StructField("file_n", T.LongType()), *CURATED_TRANSACTIONS.fields[5:]]
)

TRANSACTION_COLUMNS = ["tran_id", "acct_id", "tran_code", "tran_date", "tran_amount"]
PARTITION_COLUMNS = ["Year", "Month"]

# Transaction codes: debit, credit, late fee, service charge. Matching is exact:
# lower case, padded or unknown codes belong to no category.
DEBIT, CREDIT, LATE_FEE, SERVICE_CHARGE = "D", "C", "L", "S"
CODES = (DEBIT, CREDIT, LATE_FEE, SERVICE_CHARGE)

# Display headers of the published reports, keyed by the report's column names.
MONTHLY_TOTALS_HEADERS = {
    "customer_name": "Customer Name",
    "account_number": "Account Number",
    "transaction_month": "Transaction Month",
    "sum_of_debits": "sum of debits",
    "sum_of_credits": "sum of credits",
    "sum_of_late_fees": "sum of late_fees",
    "sum_of_service_charges": "sum of service charges",
}

MONTHLY_EXPORT_HEADERS = {
    "customer_name": "Customer Name",
    "account_number": "Account Number",
    "transaction_month": "Transaction Month",
    "sum_of_service_charges": "Sum of Service Charges",
    "sum_of_debit_charges": "Sum of Debit Charges",
    "sum_of_credit_charges": "Sum of Credit Charges",
    "sum_of_late_fees": "Sum Of Late_fees",
}

LATEST_BY_TYPE_HEADERS = {
    "customer_name": "Customer Name",
    "account_number": "Account Number",
    "transaction_month": "Transaction Month",
    "recent_debit_amount": "Recent Debit Amount",
    "recent_debit_transaction_date": "Recent Debit Transaction Date",
    "recent_credit_amount": "Recent Credit Amount",
    "recent_credit_transaction_date": "Recent Credit Transaction Date",
    "recent_service_charges": "Recent Service Charges",
    "recent_service_charge_date": "Recent Service Charge Date",
}

LATEST_BALANCE_HEADERS = {
    "customers": "Customers",
    "account_id": "Account Name",
    "latest_balance_date": "Latest Balance Date",
    "account_balance": "Account Balance",
}

# The monthly export as written under its display headers, for reading it back.
MONTHLY_EXPORT_FILE = T.StructType(
    [
        T.StructField("Customer Name", T.StringType()),
        T.StructField("Account Number", T.StringType()),
        T.StructField("Transaction Month", T.IntegerType()),
        T.StructField("Sum of Service Charges", T.DecimalType(10, 2)),
        T.StructField("Sum of Debit Charges", T.DecimalType(10, 2)),
        T.StructField("Sum of Credit Charges", T.DecimalType(10, 2)),
        T.StructField("Sum Of Late_fees", T.DecimalType(10, 2)),
    ]
)
