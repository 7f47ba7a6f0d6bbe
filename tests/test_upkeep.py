"""Hand-worked cases for jobs that change stored tables, with failures in the middle. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest

from ledgerlake import schemas
from ledgerlake.plans import curation, upkeep
from ledgerlake.sources.catalog import ensure_database, register_parquet_table

RAW = "tran_id long, acct_id long, tran_code string, tran_date string, tran_amount double, src_file string"
ACCOUNTS = "account_id long, account_name string, acct_open_date string, acct_balance double, customer_id long"


def posting(tran_id, acct_id=1, code="D", date="2020-01-05 00:00:00", amount=5.0, file=1):
    return tran_id, acct_id, code, date, amount, f"transactions.{file}.csv"


def files(path):
    return {os.path.join(folder, n) for folder, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def read(spark, path, schema=schemas.CURATED_TRANSACTIONS):
    return spark.read.schema(schema).parquet(path)


def test_a_reload_that_cannot_read_its_feed_changes_nothing(spark, workdir):
    path = f"{workdir}/tx"
    curation.curate_transactions(spark.createDataFrame([posting(1)], RAW), path)
    before = files(path)
    broken = spark.createDataFrame([posting(2)], RAW).selectExpr(
        "tran_id", "acct_id", "tran_code", "tran_date", "CASE WHEN tran_id > 0 THEN raise_error('lost')::double END tran_amount", "src_file"
    )
    with pytest.raises(Exception, match="lost"):
        upkeep.reload_period(broken, path, 2020, 1)
    assert files(path) == before


@pytest.fixture()
def curated_root(spark, workdir):
    """Account 1 belongs to customer 7 alone, account 2 also to customer 8, account 3 also to nobody."""
    tx = [posting(i, acct, date=date) for i, (acct, date) in enumerate([
        (1, "2020-01-05"), (1, None), (2, "2020-01-06"), (3, "2020-03-01"), (None, "2020-02-01"), (99, "2020-02-01"), (1, "2020-04-01"), (1, "2020-04-01")
    ])]
    accounts = [(1, "a", None, 1.0, 7), (1, "a", None, 2.0, 7), (2, "b", None, 1.0, 7), (2, "b", None, 1.0, 8), (3, "c", None, 1.0, 7), (3, "c", None, 1.0, None)]
    curation.curate_transactions(spark.createDataFrame(tx, RAW), f"{workdir}/transactions")
    curation.curate_accounts(spark.createDataFrame(accounts, ACCOUNTS), f"{workdir}/accounts")
    customers = spark.createDataFrame([(7, "Ann", "Li"), (7, "Ann", "Lee"), (8, "Bo", "Li")], "customer_id long, first_name string, last_name string")
    curation.curate_customers(customers, f"{workdir}/customers")
    return workdir


def test_erasing_a_customer_leaves_shared_accounts_and_other_periods(spark, curated_root):
    tx = f"{curated_root}/transactions"
    before = files(tx)
    assert upkeep.erase_customers(spark, curated_root, [7, 12345]) == {"customers": 2, "accounts": 4, "transactions": 4}
    assert sorted(r.tran_id for r in read(spark, tx).collect()) == [2, 3, 4, 5]
    assert sorted((r.account_id, r.customer_id) for r in spark.read.parquet(f"{curated_root}/accounts").collect() if r.customer_id) == [(2, 8)]
    assert [r.customer_id for r in spark.read.parquet(f"{curated_root}/customers").collect()] == [8]
    kept = {f for f in before if "Month=2" in f or "Month=3" in f}
    assert kept and kept <= files(tx) and not (before - kept) & files(tx)
    after = files(curated_root)
    assert upkeep.erase_customers(spark, curated_root, [7]) == {"customers": 0, "accounts": 0, "transactions": 0}
    assert files(curated_root) == after


def test_compaction_keeps_rows_and_stops_when_nothing_is_left_to_merge(spark, workdir):
    path = f"{workdir}/tx"
    rows = [posting(i, date=f"2020-0{1 + i % 2}-05") for i in range(400)] + [posting(1), posting(1), posting(500, date=None)]
    for part in range(3):
        curation.curated_transactions(spark.createDataFrame(rows, RAW)).repartition(4).write.mode("append").partitionBy("Year", "Month").parquet(path)
    curation.curated_transactions(spark.createDataFrame([posting(9, date="2021-01-01")], RAW)).write.mode("append").partitionBy("Year", "Month").parquet(path)
    single = {f for f in files(path) if "Year=2021" in f}
    expected = sorted(map(tuple, read(spark, path).collect()), key=repr)
    report = {(r.Year, r.Month): (r.rows, r.files_before, r.files_after) for r in upkeep.compact_periods(spark, path).collect()}
    assert report == {(2020, 1): (606, 12, 1), (2020, 2): (600, 12, 1), (None, None): (3, 3, 1), (2021, 1): (1, 1, 1)}
    assert sorted(map(tuple, read(spark, path).collect()), key=repr) == expected and single <= files(path)
    after = files(path)
    upkeep.compact_periods(spark, path)
    assert files(path) == after


def test_large_periods_are_cut_near_the_target(spark, workdir):
    path, target = f"{workdir}/tx", 20_000
    rows = spark.range(20_000).selectExpr("id tran_id", "id % 977 acct_id", "'D' tran_code", "'2020-01-05' tran_date", "rand(3) tran_amount")
    curation.curated_transactions(rows).repartition(60).write.partitionBy("Year", "Month").parquet(path)
    upkeep.compact_periods(spark, path, target)
    sizes = [os.path.getsize(f) for f in files(path)]
    assert 1 < len(sizes) < 60 and len(sizes) <= -(-sum(sizes) // target) + 1 and read(spark, path).count() == 20_000


def test_refresh_lists_changes_and_a_rerun_changes_nothing(spark, workdir):
    path, totals = f"{workdir}/tx", f"{workdir}/totals"
    old = [posting(1), posting(2, acct_id=2), posting(3, date="2020-02-05"), posting(4, acct_id=4, date="2019-05-05"), posting(5, acct_id=None)]
    curation.write_transactions_table(upkeep.numbered_copies(spark.createDataFrame(old, RAW)), path)
    name = f"refresh_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, f"{workdir}/{name}.db")
    table = f"{name}.transactions"
    register_parquet_table(spark, table, path, schemas.NUMBERED_TRANSACTIONS, ["Year", "Month"])
    assert upkeep.refresh_totals(spark, table, totals).count() == 3 + 1
    untouched = {f for f in files(totals) if "Year=2019" in f}
    new = [
        posting(1, amount=6.0, file=2),  # corrected
        posting(2, acct_id=2, file=2),  # sent again unchanged
        posting(3, date="2020-03-05", file=2),  # moved to another month
        posting(6, code="C", acct_id=6, date="2020-01-31", file=10),
        posting(7, date=None, file=10),
    ]
    landed = spark.createDataFrame(new, RAW)
    zero = Decimal("0.00")
    got = sorted(map(tuple, upkeep.refresh_account_months(spark, landed, table, path, totals).collect()))
    assert got == [
        (1, 2020, 1, "changed", Decimal("6.00"), zero, zero, zero),
        (1, 2020, 2, "removed", None, None, None, None),
        (1, 2020, 3, "new", Decimal("5.00"), zero, zero, zero),
        (6, 2020, 1, "new", zero, Decimal("5.00"), zero, zero),
    ]
    assert untouched and untouched <= files(totals)
    assert spark.read.parquet(totals).count() == 5
    after = files(path) | files(totals)
    assert upkeep.refresh_account_months(spark, landed, table, path, totals).count() == 0
    assert files(path) | files(totals) == after
