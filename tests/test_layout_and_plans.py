"""File layout of the writers and the shape of the physical plans."""

from __future__ import annotations

import glob
import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.jobs.inputs import curated, raw
from ledgerlake.operators.layout import cluster_for_write
from ledgerlake.plans import curation
from ledgerlake.sources.sinks import read_csv, write_csv, write_feed_csv, write_parquet


def _data_files(folder, suffix):
    return sorted(p for p in glob.glob(os.path.join(folder, "**", "*" + suffix), recursive=True)
                  if not os.path.basename(p).startswith(("_", ".")))


def test_accounts_are_ten_files_over_descending_disjoint_ranges(spark, sf001, workdir):
    out = os.path.join(workdir, "accounts")
    curation.curate_accounts(raw(spark, sf001, "raw_account", False), out, files=10)
    files = _data_files(out, ".parquet")
    assert len(files) == 10
    ranges = []
    for f in files:
        ids = pq.read_table(f, columns=["account_id"]).column(0).to_pylist()
        assert ids == sorted(ids, reverse=True)
        ranges.append((min(ids), max(ids)))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_customers_are_five_sorted_files(spark, sf001, workdir):
    out = os.path.join(workdir, "customers")
    curation.curate_customers(raw(spark, sf001, "raw_customer", False), out, files=5)
    files = _data_files(out, ".parquet")
    assert len(files) == 5
    for f in files:
        ids = pq.read_table(f, columns=["customer_id"]).column(0).to_pylist()
        assert ids == sorted(ids, reverse=True)


def test_transactions_partitioned_with_null_partition(spark, sf001, workdir):
    out = os.path.join(workdir, "tx")
    curation.curate_transactions(raw(spark, sf001, "raw_transactions", False), out)
    assert os.path.isdir(os.path.join(out, "Year=__HIVE_DEFAULT_PARTITION__"))
    back = spark.read.schema(schemas.CURATED_TRANSACTIONS).parquet(out)
    assert back.count() == raw(spark, sf001, "raw_transactions").count()
    assert back.where(F.col("Year").isNull()).count() == back.where(F.col("tran_date").isNull()).count()


def test_period_filter_prunes_partitions(spark, sf001, workdir):
    out = os.path.join(workdir, "tx")
    curation.curate_transactions(raw(spark, sf001, "raw_transactions", False), out)
    table = spark.read.schema(schemas.CURATED_TRANSACTIONS).parquet(out)
    plan = table.where((F.col("Year") == 2017) & (F.col("Month") == 4))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan and "(Month#" in plan


def test_cluster_for_write_bounds_files_per_folder(spark, sf001, workdir):
    out = os.path.join(workdir, "clustered")
    tx = curated(spark, sf001).transactions
    max_rows = 500
    write_parquet(cluster_for_write(tx, ["Year", "Month"], max_rows), out, partition_by=["Year", "Month"],
                  max_records_per_file=max_rows)
    counts = {(r["Year"], r["Month"]): r["n"] for r in tx.groupBy("Year", "Month").agg(F.count("*").alias("n")).collect()}
    by_folder = {}
    for f in _data_files(out, ".parquet"):
        rows = pq.ParquetFile(f).metadata.num_rows
        assert rows <= max_rows
        by_folder.setdefault(os.path.dirname(f), []).append(rows)
    hot = max(counts.values())
    assert hot > max_rows
    for folder, sizes in by_folder.items():
        total = sum(sizes)
        assert len(sizes) <= -(-total // max_rows) + 1


def test_csv_round_trip_keeps_awkward_text(spark, workdir):
    # Made-up names exercising commas, quotes, outer spaces, decomposed Unicode and empty text.
    rows = [(1, 'a,b', ' "q" '), (2, "", None), (3, "Zoé", "O'Neil"), (4, "line\nbreak", "x" * 300)]
    df = spark.createDataFrame(rows, schemas.RAW_CUSTOMER)
    out = os.path.join(workdir, "csv")
    write_csv(df, out, header=True)
    back = sorted(tuple(r) for r in read_csv(spark, out, schemas.RAW_CUSTOMER).collect())
    assert back == sorted(rows)


def test_feed_files_respect_target_size(spark, sf001, workdir):
    out = os.path.join(workdir, "feed")
    target = 64 * 1024
    write_feed_csv(raw(spark, sf001, "raw_transactions", False), out, target, money_columns=["tran_amount"])
    files = _data_files(out, ".csv")
    assert len(files) > 10
    assert max(os.path.getsize(f) for f in files) <= 2 * target
    with open(files[0], encoding="utf-8") as fh:
        amount = fh.readline().rstrip("\n").split(",")[-1]
    assert amount == "" or len(amount.split(".")[-1]) == 2


def test_quarantine_splits_every_row_once(spark, sf001, workdir):
    out = os.path.join(workdir, "checked")
    tx = raw(spark, sf001, "raw_transactions")
    curation.quarantine_split(tx, raw(spark, sf001, "raw_account", False), out)
    passed = spark.read.parquet(curation.passed_rows_path(out))
    failed = spark.read.parquet(curation.quarantined_rows_path(out))
    assert passed.count() + failed.count() == tx.count()
    assert failed.where(F.size("reasons") == 0).count() == 0
    assert set(schemas.CURATED_TRANSACTIONS.fieldNames()) <= set(passed.columns)


def test_parquet_sink_refuses_an_existing_target_by_default(spark, workdir):
    out = os.path.join(workdir, "once")
    df = spark.createDataFrame([(1, "a")], "`Customer Name` bigint, `Account Number` string")
    write_parquet(df, out)
    assert spark.read.parquet(out).columns == ["Customer Name", "Account Number"]
    with pytest.raises(Exception):
        write_parquet(df, out)
    write_parquet(df, out, mode="overwrite")
    assert spark.read.parquet(out).count() == 1
