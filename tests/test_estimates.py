"""Approximate answers within their promised error, and partition profiles that add up."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from ledgerlake.jobs import checks
from ledgerlake.jobs.inputs import curated, raw


def test_distinct_accounts_within_five_percent(spark, sf001):
    est = {(r["Year"], r["Month"]): r["accounts_est"] for r in checks.approx_distinct_accounts_by_month(spark, sf001).collect()}
    tx = curated(spark, sf001).transactions
    exact = {(r["Year"], r["Month"]): r["n"] for r in tx.groupBy("Year", "Month").agg(F.count_distinct("acct_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, (key, est[key], n)


def test_amount_quantiles_rank_within_one_percent(spark, sf001):
    got = {r["tran_code"]: (r["p50"], r["p95"]) for r in checks.approx_amount_quantiles_by_code(spark, sf001).collect()}
    assert set(got) == {"D", "C", "L", "S"}
    tx = raw(spark, sf001, "raw_transactions", False).where(F.col("tran_amount").isNotNull())
    for code, (p50, p95) in got.items():
        values = sorted(r[0] for r in tx.where(F.col("tran_code") == code).select("tran_amount").collect())
        n = len(values)
        for value, q in ((p50, 0.5), (p95, 0.95)):
            assert value in values
            lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_partition_profiles_add_up(spark, sf001):
    total = raw(spark, sf001, "raw_transactions").count()
    stages = {}
    for r in checks.profile_task_partitions(spark, sf001).collect():
        stages.setdefault(r["stage"], []).append(r)
    assert set(stages) == {"scan", "by_period", "balanced"}
    for rows in stages.values():
        assert sum(r["rows"] for r in rows) == total
        assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    folders = checks.profile_partitions(spark, sf001).collect()
    assert sum(r["rows"] for r in folders) == total
