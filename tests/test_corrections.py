"""Hand-worked cases for values and tables that must not be lost, kept too long or counted twice."""

from __future__ import annotations

import os
import uuid

import pytest

from ledgerlake import schemas
from ledgerlake.jobs import catalog
from ledgerlake.operators.mapping import resolve_choice
from ledgerlake.plans import curation, upkeep
from ledgerlake.sources.catalog import register_parquet_table
from ledgerlake.sources.sinks import read_csv, write_csv, write_feed_csv

RAW = "tran_id long, acct_id long, tran_code string, tran_date string, tran_amount double, src_file string"


def test_whole_numbers_beyond_long_keep_their_value(spark):
    df = resolve_choice(spark.createDataFrame([("99999999999999999999",), ("7",), ("x",)], "v string"))
    assert [tuple(r.v) for r in df.collect()] == [(None, 1e20, None), (7, None, None), (None, None, "x")]


def test_reloading_a_period_without_rows_empties_it(spark, workdir):
    rows = [(1, 1, "D", "2020-01-05 00:00:00", 5.0, "transactions.1.csv"), (2, 1, "D", "2020-02-05 00:00:00", 6.0, "transactions.1.csv")]
    raw, path = spark.createDataFrame(rows, RAW), f"{workdir}/tx"
    curation.curate_transactions(raw.drop("src_file"), path)
    upkeep.reload_period(raw.where("tran_id = 2").drop("src_file"), path, 2020, "01")
    assert [r.tran_id for r in spark.read.schema(schemas.CURATED_TRANSACTIONS).parquet(path).collect()] == [2]


def test_two_folders_keep_their_own_named_tables(spark, sf0001, sf001):
    first = catalog.scan_curated_table(spark, sf0001)
    rows = first.count()
    catalog.scan_curated_table(spark, sf001)
    assert first.count() == rows == spark.read.parquet(os.path.join(sf0001, "raw_transactions.parquet")).count()


def test_a_managed_table_is_never_replaced(spark, workdir):
    name = f"kept_{uuid.uuid4().hex[:8]}"
    frame = spark.range(3)
    frame.write.parquet(f"{workdir}/outside")
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT id FROM range(5)")
    with pytest.raises(ValueError, match="managed"):
        register_parquet_table(spark, name, f"{workdir}/outside", frame.schema)
    assert spark.table(name).count() == 5
    spark.sql(f"DROP TABLE {name}")


def test_text_that_looks_like_the_null_token_survives_csv(spark, workdir):
    texts = [None, "", "\\N", "\\\\N", "\\N\n", "N", 'a "\\N", b']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(df, f"{workdir}/csv")
    assert [r.text for r in read_csv(spark, f"{workdir}/csv", df.schema).orderBy("id").collect()] == texts


def test_feed_files_stay_below_twice_the_target_when_long_lines_cluster(spark, workdir):
    rows = [(i, "x" * (900 if i < 100 else 1)) for i in range(5000)]
    write_feed_csv(spark.createDataFrame(rows, "id int, text string").coalesce(1), f"{workdir}/feed", target_bytes=20_000)
    files = [f for f in os.scandir(f"{workdir}/feed") if f.name.endswith(".csv")]
    assert files and max(f.stat().st_size for f in files) <= 40_000
