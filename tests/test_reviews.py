"""Hand-worked month balances, dormant stretches, unusual debits, withdrawals and published copies. All rows are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

from ledgerlake import schemas
from ledgerlake.plans import curation, reviews, upkeep
from ledgerlake.plans.statements import month_balances

TX = "tran_id long, acct_id long, tran_code string, tran_date timestamp_ntz, tran_amount double"
RAW = "tran_id long, acct_id long, tran_code string, tran_date string, tran_amount double, src_file string"
LINES = "acct_id long, line_number long, tran_date timestamp_ntz, movement decimal(18,2), balance_after decimal(18,2)"


def at(year, month, day, hour=0, second=0):
    return dt.datetime(year, month, day, hour, 0, second)


def money(*values):
    return tuple(None if v is None else Decimal(v) for v in values)


def test_month_balances_cover_quiet_months(spark):
    lines = [
        (1, 1, at(2020, 1, 30), *money("5", "15")),  # before the span
        (1, 2, at(2020, 2, 15), *money("-20", "-5")), (1, 3, at(2020, 2, 15, 9), *money("7", "2")),
        (1, 4, at(2020, 5, 1), *money("1", "3")),  # after it
        (2, 1, at(2020, 3, 31, 23), *money("10", "10.01")),
        (3, 1, at(2020, 6, 1), *money("1", "1")),
        (4, 1, at(2020, 3, 1), *money("1", None)),
    ]
    got = sorted(map(tuple, month_balances(spark.createDataFrame(lines, LINES), "2020-02", "2020-04").collect()))
    assert got == [
        (1, 2020, 2, *money("2.00", "2.00", "8.28")),  # 14 days of 15, 15 days of 2
        (1, 2020, 3, *money("2.00", "2.00", "2.00")),
        (1, 2020, 4, *money("2.00", "2.00", "2.00")),
        (2, 2020, 3, *money("10.01", "0.01", "0.33")),
        (2, 2020, 4, *money("10.01", "10.01", "10.01")),
        (4, 2020, 3, None, None, None),
        (4, 2020, 4, None, None, None),
    ]


def test_dormant_stretches(spark):
    rows = [(1, 1, "D", at(2020, 1, 1), 1.0), (3, 1, "X", at(2020, 12, 31), 1.0), (2, 1, "C", at(2020, 12, 31), None), (4, 1, "D", at(2021, 12, 30, 23), 1.0),
            (5, 2, "D", at(2021, 1, 1), 1.0), (6, None, "D", at(2000, 1, 1), 1.0), (7, 2, "D", at(2030, 1, 1), 1.0)]
    accounts = spark.createDataFrame([(1, 9.5)], "account_id long, acct_balance double")
    got = reviews.dormant_periods(spark.createDataFrame(rows, TX), accounts, 365, "2022-01-01 00:00:00").collect()
    assert sorted(map(tuple, got)) == [
        (1, at(2020, 1, 1), at(2020, 12, 31), 365, 2, 9.5),
        (2, at(2021, 1, 1), None, 365, None, None),
    ]


def test_unusual_debits_compare_with_the_days_before(spark):
    rows = [(i, 1, "D", at(2020, 1, i), 1.0) for i in range(1, 6)]
    rows += [(6, 1, "D", at(2020, 3, 31), 3.0), (7, 1, "D", at(2020, 3, 31, 0, 1), 3.51), (8, 1, "D", at(2020, 3, 31, 0, 1), 9.0), (9, 1, "C", at(2020, 3, 30), 900.0)]
    got = reviews.unusual_debits(spark.createDataFrame(rows, TX), 90, 3, 5).collect()
    # 2020-03-31 is 90 days after January 1: that debit still counts for the first, not a second later.
    assert sorted(map(tuple, got)) == [(8, 1, at(2020, 3, 31, 0, 1), Decimal("9.00"), 5, Decimal("1.40"))]


def test_withdrawn_files_stay_withdrawn(spark, workdir):
    def row(tran_id, file, amount, date="2020-01-05"):
        return tran_id, 1, "D", date, amount, f"transactions.{file}.csv"

    rows = [row(1, 1, 1.0), row(1, 2, 2.0, "2020-02-05"), row(1, 3, 3.0, "2020-03-05"), row(2, 3, 4.0), row(3, 1, 5.0, None), row(4, 1, 6.0, "2021-01-01")]
    raw, path = spark.createDataFrame(rows, RAW), f"{workdir}/tx"
    curation.write_transactions_table(upkeep.numbered_copies(raw), path)

    def amounts():
        return {r.tran_id: r.tran_amount for r in spark.read.schema(schemas.NUMBERED_TRANSACTIONS).parquet(path).collect()}

    assert upkeep.withdraw_files(spark, path, raw, ["nothing.csv"]) == []
    assert upkeep.withdraw_files(spark, path, raw, ["transactions.2.csv"]) == [] and amounts()[1] == 3.0
    assert upkeep.withdraw_files(spark, path, raw, ["transactions.3.csv"]) == [(2020, 1), (2020, 3)]  # not where file 2 was
    assert amounts() == {1: 1.0, 3: 5.0, 4: 6.0}
    assert upkeep.withdraw_files(spark, path, raw, ["transactions.3.csv"]) == [] and amounts()[1] == 1.0
