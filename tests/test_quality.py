"""Quality checks on small made-up feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.plans.curation import curated_transactions

# Made-up postings: repeats, a restated amount, an unknown account and bad values.
TX = [
    (1, 10, "D", "2017-04-05 10:00:00", 10.0, "transactions.1.csv"),
    (1, 10, "D", "2017-04-05 10:00:00", 10.0, "transactions.2.csv"),
    (2, 10, "C", "2017-04-06 10:00:00", 5.0, "transactions.1.csv"),
    (2, 10, "C", "2017-04-06 10:00:00", 6.0, "transactions.10.csv"),
    (3, 99, "d", "2017-02-30 00:00:00", None, "transactions.3.csv"),
    (4, None, "S", "2017-04-07 00:00:00", 1.0, "transactions.3.csv"),
]
ACCOUNTS = [(10, "a", "2010-01-01 00:00:00", 1.0, 1), (10, "a", "2010-01-01 00:00:00", 2.0, 1),
            (11, "b", None, 1.0, 2)]


def _tx(spark):
    schema = T.StructType([*schemas.RAW_TRANSACTIONS.fields, T.StructField("src_file", T.StringType())])
    return spark.createDataFrame(TX, schema)


def _acc(spark):
    return spark.createDataFrame(ACCOUNTS, schemas.RAW_ACCOUNT)


# Made-up backfill lines: one doubled in a file and sent again, one with NULLs
# in two files, one in another spelling, and one that occurs once.
LINES = [
    ("backfill/transactions.1.csv", "1", "10", "D", "2010-01-01 00:00:00", "5.00"),
    ("backfill/transactions.1.csv", "1", "10", "D", "2010-01-01 00:00:00", "5.00"),
    ("backfill/transactions.2.csv", "1", "10", "D", "2010-01-01 00:00:00", "5.00"),
    ("backfill/transactions.1.csv", "2", None, "C", None, "1"),
    ("backfill/transactions.3.csv", "2", None, "C", None, "1"),
    ("backfill/transactions.1.csv", "2", None, "C", None, "1.0"),
    ("backfill/transactions.2.csv", "3", "10", "S", "n/a", "x"),
]


def test_landing_file_periods(spark):
    from ledgerlake.plans.curation import landing_file_periods

    got = {
        (r["src_file"], r["Year"], r["Month"]): (r["file_n"], r["rows"], r["first_time"], r["last_time"])
        for r in landing_file_periods(_tx(spark)).collect()
    }
    t = dt.datetime
    assert got == {
        ("transactions.1.csv", 2017, 4): (1, 2, t(2017, 4, 5, 10), t(2017, 4, 6, 10)),
        ("transactions.2.csv", 2017, 4): (2, 1, t(2017, 4, 5, 10), t(2017, 4, 5, 10)),
        ("transactions.10.csv", 2017, 4): (10, 1, t(2017, 4, 6, 10), t(2017, 4, 6, 10)),
        ("transactions.3.csv", None, None): (3, 1, None, None),
        ("transactions.3.csv", 2017, 4): (3, 1, t(2017, 4, 7), t(2017, 4, 7)),
    }


def test_latest_accounts_take_the_latest_file_then_largest_balance(spark):
    from ledgerlake.plans.curation import latest_accounts

    schema = T.StructType([*schemas.RAW_ACCOUNT.fields, T.StructField("src_file", T.StringType())])
    # Made-up snapshots: a restated balance in file 10 (after file 2), an exact
    # repeat, two copies in one file, and an account seen once.
    rows = [
        (10, "a", "2010-01-01 00:00:00", 1.0, 1, "account.2.csv"),
        (10, "a", "2010-01-01 00:00:00", 7.5, 1, "account.10.csv"),
        (11, "b", None, 3.0, 2, "account.1.csv"),
        (11, "b", None, 3.0, 2, "account.1.csv"),
        (12, "c", "bad", 4.0, 2, "account.3.csv"),
        (12, "c", "bad", None, 2, "account.3.csv"),
        (13, None, None, None, None, "account.4.csv"),
    ]
    got = {r["account_id"]: (r["acct_balance"], r["src_file"]) for r in latest_accounts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {10: (7.5, "account.10.csv"), 11: (3.0, "account.1.csv"), 12: (4.0, "account.3.csv"),
                   13: (None, "account.4.csv")}
