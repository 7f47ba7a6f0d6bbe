"""Generated ledgers: bounds, repeatability and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from ledgerlake import schemas
import made_up_ledger as generate
from ledgerlake.sources.readers import read_raw_csv
from ledgerlake.sources.sinks import write_named_feed_files

AS_OF = "2026-06-30 23:59:59"


def test_generated_tables_meet_their_bounds(spark):
    cust = generate.customers(spark, 300, seed=7)
    acct = generate.accounts(cust, seed=7, as_of=AS_OF)
    tran = generate.transactions(acct, seed=7, as_of=AS_OF)
    c = cust.collect()
    assert [r["customer_id"] for r in sorted(c)] == list(range(1000, 1300))
    assert all(r["first_name"] and r["last_name"] for r in c)
    a = acct.collect()
    per_customer = {}
    for r in a:
        per_customer[r["customer_id"]] = per_customer.get(r["customer_id"], 0) + 1
        assert r["account_id"] - 10000 - 2 * (r["customer_id"] - 1000) in (0, 1)
        assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r["account_name"])
        assert 1000.10 <= r["acct_balance"] <= 1_000_000.00 and round(r["acct_balance"], 2) == r["acct_balance"]
        assert dt.datetime(1996, 6, 30, 23, 59, 59) <= r["acct_open_date"] <= dt.datetime(2026, 6, 30, 23, 59, 59)
    assert set(per_customer.values()) <= {1, 2} and len(per_customer) == 300
    assert len({r["account_name"] for r in a}) == len(a)
    accounts = {r["account_id"]: r for r in a}
    by_account = {}
    for r in tran.collect():
        by_account.setdefault(r["acct_id"], []).append(r)
    assert set(by_account) == set(accounts)
    for aid, rows in by_account.items():
        rows.sort(key=lambda r: r["tran_id"])
        assert 22 <= len(rows) <= 29
        assert [r["tran_id"] for r in rows] == [100 + 29 * (aid - 10000) + i for i in range(len(rows))]
        dates = [r["tran_date"] for r in rows]
        assert dates == sorted(dates)
        assert dates[0] >= accounts[aid]["acct_open_date"] and dates[-1] <= dt.datetime(2026, 6, 30, 23, 59, 59)
        for r in rows:
            assert r["tran_code"] in ("D", "C", "L", "S")
            assert 10.0 <= r["tran_amount"] <= accounts[aid]["acct_balance"] / 10
            assert round(r["tran_amount"], 2) == r["tran_amount"]


def test_same_seed_same_rows_however_split(spark):
    a = generate.transactions(generate.accounts(generate.customers(spark, 200, 3, partitions=1), 3), 3)
    b = generate.transactions(generate.accounts(generate.customers(spark, 200, 3, partitions=7), 3), 3)
    assert sorted(a.collect()) == sorted(b.collect())
    other = generate.customers(spark, 200, 4).select("first_name", "last_name").collect()
    assert other != generate.customers(spark, 200, 3).select("first_name", "last_name").collect()


def test_dates_crowd_toward_as_of(spark):
    tran = generate.transactions(generate.accounts(generate.customers(spark, 400, 11)), 11)
    cutoff = F.lit("2026-05-31 23:59:59").cast("timestamp_ntz")
    recent = tran.where(F.col("tran_date") > cutoff).count() / tran.count()
    assert recent > 0.5


def test_generated_feed_files_are_named_and_bounded(spark, workdir):
    tran = generate.transactions(generate.accounts(generate.customers(spark, 300, 9), 9), 9)
    folder = os.path.join(workdir, "transactions")
    target = 32 * 1024
    names = write_named_feed_files(spark, tran, folder, "transactions", target, money_columns=["tran_amount"])
    assert len(names) > 5
    files = sorted(f for f in os.listdir(folder) if f.endswith(".csv"))
    assert sorted(files, key=lambda f: int(f.split(".")[1])) == [f"transactions.{k}.csv" for k in range(1, len(files) + 1)]
    assert max(os.path.getsize(os.path.join(folder, f)) for f in files) <= 2 * target
    with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
        line = fh.readline().rstrip("\n")
    assert re.fullmatch(r"\d+,\d+,[DCLS],\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d+\.\d{2}", line)
    back = read_raw_csv(spark, os.path.join(folder, "transactions.*.csv"), schemas.RAW_TRANSACTIONS)
    assert back.count() == tran.count()
