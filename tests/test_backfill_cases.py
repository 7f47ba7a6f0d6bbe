"""Backfill files from text to merged table, worked out by hand on made-up postings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.plans.curation import curate_backfill_files, curated_transactions, merged_backfill
from ledgerlake.sources.catalog import ensure_database, register_csv_table
from ledgerlake.sources.files import list_dirs, list_files
from ledgerlake.sources.readers import read_positional_csv
from ledgerlake.sources.sinks import read_csv, write_csv

T = dt.datetime
# Made up: ids with blanks and a decimal point, three forms of date, amounts that are no numbers.
BACKFILL = [
    (" 7", "010", "d ", "2010-10-02 08:00:00", "5.50"),
    ("7", "10", "D", "10/02/2010", "6"),
    ("8", "11", "", "Oct 2 2010", "$3.00"),
    ("9.0", "11", "C", "2017-02-30 00:00:00", "1.00"),
    ("1", "10", " d", "2017-04-05T10:00:00", "10.0"),
    ("2", "10", "C", "2017-04-06 10:00:00", "5.01"),
    ("3", None, "C", "2017-04-06 10:00:00", "5.00"),
]
FEED = [
    (1, 10, "D", "2017-04-05 10:00:00", 10.0, "transactions.1.csv"),
    (2, 10, "C", "2017-04-06 10:00:00", 5.0, "transactions.2.csv"),
    (2, 10, "C", "2017-04-06 10:00:00", 6.0, "transactions.10.csv"),
    (3, None, "C", "2017-04-06 10:00:00", 5.0, "transactions.2.csv"),
    (4, 12, "S", None, None, "transactions.2.csv"),
]
FEED_COLUMNS = "tran_id long, acct_id long, tran_code string, tran_date string, tran_amount double, src_file string"


def _files(folder, parts):
    os.makedirs(folder)
    paths = []
    for i, rows in enumerate(parts):
        paths.append(f"{folder}/part.{i}.csv")
        with open(paths[-1], "w", encoding="utf-8") as f:
            f.writelines(",".join("\\N" if v is None else v if v else '""' for v in row) + "\n" for row in rows)
    return paths


def test_positional_files_become_typed_year_folders(spark, workdir):
    paths = _files(f"{workdir}/in", [BACKFILL[:3], BACKFILL[3:]])
    assert sorted(read_positional_csv(spark, paths, null_value="\\N").collect(), key=str) == sorted(BACKFILL, key=str)
    curate_backfill_files(spark, paths, f"{workdir}/table", null_value="\\N")
    found = {(r.tran_id, r.acct_id, r.tran_code, r.tran_date, r.tran_amount, r.Year, r.Month, r.Day) for r in spark.read.parquet(f"{workdir}/table").collect()}
    assert found == {
        (7, 10, "d ", T(2010, 10, 2, 8), 5.5, 2010, 10, 2),
        (7, 10, "D", T(2010, 10, 2), 6.0, 2010, 10, 2),
        (8, 11, "", T(2010, 10, 2), None, 2010, 10, 2),
        (None, 11, "C", None, 1.0, None, None, None),
        (1, 10, " d", T(2017, 4, 5, 10), 10.0, 2017, 4, 5),
        (2, 10, "C", T(2017, 4, 6, 10), 5.01, 2017, 4, 6),
        (3, None, "C", T(2017, 4, 6, 10), 5.0, 2017, 4, 6),
    }
    folders = {os.path.basename(f) for f in list_dirs(spark, f"{workdir}/table")}
    assert folders == {"Year=2010", "Year=2017", "Year=__HIVE_DEFAULT_PARTITION__"}


def test_merge_keeps_the_feed_and_adds_each_new_id_once(spark):
    merged = merged_backfill(spark.createDataFrame(FEED, FEED_COLUMNS), spark.createDataFrame(BACKFILL, "col0 string, col1 string, col2 string, col3 string, col4 string"))
    found = {r.tran_id: (r.acct_id, r.tran_code, r.tran_date, r.tran_amount, r.Year, r.origin) for r in merged.collect()}
    assert merged.count() == 6 and found == {
        1: (10, "D", T(2017, 4, 5, 10), 10.0, 2017, "feed"),
        2: (10, "C", T(2017, 4, 6, 10), 6.0, 2017, "feed"),
        3: (None, "C", T(2017, 4, 6, 10), 5.0, 2017, "feed"),
        4: (12, "S", None, None, None, "feed"),
        7: (10, "D", T(2010, 10, 2), 6.0, 2010, "backfill"),
        8: (11, "", T(2010, 10, 2), None, 2010, "backfill"),
    }


def test_csv_files_read_as_a_named_table(spark, workdir):
    _files(f"{workdir}/feed", [[("1", "10", " D", "2017-04-05 10:00:00", "1.50"), ("x", "10", "C", "n/a", "2")]])
    ensure_database(spark, "made_up_zone", f"{workdir}/zone")
    table = register_csv_table(spark, "made_up_zone.postings", f"{workdir}/feed", schemas.RAW_TRANSACTIONS)
    assert table.schema.simpleString() == schemas.RAW_TRANSACTIONS.simpleString()
    assert {tuple(r) for r in spark.table("made_up_zone.postings").collect()} == {
        (1, 10, " D", "2017-04-05 10:00:00", 1.5),
        (None, 10, "C", "n/a", 2.0),
    }


def test_exported_csv_files_have_a_bounded_size(spark, workdir):
    rows = spark.range(5000).select("id", F.concat(F.lit('two\n"lines", '), F.col("id").cast("string")).alias("text")).coalesce(1)
    write_csv(rows, f"{workdir}/csv", target_bytes=20_000)
    sizes = [size for _, size in list_files(spark, f"{workdir}/csv", ".csv")]
    assert len(sizes) > 4 and max(sizes) < 40_000
    assert sorted(read_csv(spark, f"{workdir}/csv", rows.schema).collect()) == sorted(rows.collect())
