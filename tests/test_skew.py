"""A generated ledger with one account holding over a third of all postings.

The reports must stay exact, and the plans must combine the hot account
before the shuffle instead of sending all its rows to one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import made_up_ledger as generate

HOT = 10000


@pytest.fixture(scope="module")
def skewed(spark):
    cust = generate.customers(spark, 150, seed=5)
    acct = generate.accounts(cust, seed=5)
    tran = generate.transactions(acct, seed=5)
    # Copies of every posting re-filed under the hot account, with fresh ids.
    hot = tran.select((F.col("tran_id") + 10**9).alias("tran_id"), F.lit(HOT).cast("bigint").alias("acct_id"),
                      "tran_code", "tran_date", "tran_amount")
    tx = tran.unionByName(hot).withColumns({"Year": F.year("tran_date"), "Month": F.month("tran_date")})
    return tx, acct, cust


def test_hot_account_holds_a_third(skewed):
    tx = skewed[0]
    total = tx.count()
    assert tx.where(F.col("acct_id") == HOT).count() > total / 3
