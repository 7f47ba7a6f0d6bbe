"""Scalar rules: time parsing, numbers in text, names, money and date parts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import (
    date_parts,
    format_amount,
    full_name,
    iso_date,
    money,
    parse_decimal,
    parse_free_date,
    parse_long,
    parse_timestamp,
    part_at,
)


def _one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_timestamp_accepts_only_real_ledger_times(spark):
    values = [
        "2017-04-09 09:00:00",
        "  2017-04-09 09:00:00\t",
        "2017-04-09T09:00:00",
        "2017-04-09 09:00:00.000",
        "2017-04-09",
        "2017-02-30 00:00:00",
        "2021-13-01 10:00:00",
        "0000-00-00 00:00:00",
        "04/09/2017",
        "2017-4-9",
        "not-a-date",
        "",
        None,
    ]
    got = _one_column(spark, values, parse_timestamp)
    t = dt.datetime(2017, 4, 9, 9, 0, 0)
    assert got == [t, t, t, t, dt.datetime(2017, 4, 9), None, None, None, None, None, None, None, None]


def test_parse_free_date_tries_forms_in_order(spark):
    values = ["2010-10-02T08:44:59", "10/02/2010", "Oct 2 2010", "oct 02 2010", "13/45/2011", "Foo 2 2010",
              "2017-02-30 00:00:00", "yesterday", "n/a", "", None]
    got = _one_column(spark, values, parse_free_date)
    assert got[0] == dt.datetime(2010, 10, 2, 8, 44, 59)
    assert got[1] == dt.datetime(2010, 10, 2)
    assert got[2] == dt.datetime(2010, 10, 2)
    assert got[3] == dt.datetime(2010, 10, 2)
    assert got[4:] == [None] * 7


def test_text_numbers(spark):
    longs = _one_column(spark, [" 42 ", "-7", "+08", "12.0", "x", "n/a", "", None], parse_long)
    assert longs == [42, -7, 8, None, None, None, None, None]
    doubles = _one_column(spark, ["12.5", " 012.50 ", "3", ".5", "$12.00", "1d", "1e3", None], parse_decimal)
    assert doubles == [12.5, 12.5, 3.0, 0.5, None, None, None, None]
    with_exp = _one_column(spark, ["1e3", "2.5E-1"], lambda c: parse_decimal(c, allow_exponent=True))
    assert with_exp == [1000.0, 0.25]


def test_full_name_keeps_text_and_propagates_null(spark):
    # Made-up names for the test, including an empty part and outer spaces.
    df = spark.createDataFrame([("Ann", ""), (" Bo ", "Lee"), (None, "X"), ("Y", None)], "a string, b string")
    got = [r[0] for r in df.select(full_name("a", "b")).collect()]
    assert got == ["Ann ", " Bo  Lee", None, None]


def test_format_amount(spark):
    got = _one_column(spark, [1234.5, -0.05, 0.5, 7.0, 1234567.891, None], format_amount, "double")
    assert got == ["1234.50", "-0.05", "0.50", "7.00", "1234567.89", None]


def test_money_rounds_and_fails_beyond_precision(spark):
    got = _one_column(spark, [900000.0, -12.345, None], lambda c: money(c, 10), "double")
    assert got == [decimal.Decimal("900000.00"), decimal.Decimal("-12.35"), None]
    df = spark.createDataFrame([(100_000_000.0,)], "v double")
    with pytest.raises(Exception):
        df.select(money("v", 10)).collect()
    assert df.select(money("v", 18)).first()[0] == decimal.Decimal("100000000.00")


def test_date_parts_and_index(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 4, 9, 9, 0),), (None,)], "t timestamp_ntz")
    rows = df.select(
        date_parts("t").alias("p"), part_at(date_parts("t"), 1).alias("m"), part_at(date_parts("t"), 5).alias("x"),
        part_at(date_parts("t"), -1).alias("y"), iso_date("t").alias("d"),
    ).collect()
    assert rows[0]["p"] == [2017, 4, 9] and rows[0]["m"] == 4 and rows[0]["x"] is None and rows[0]["y"] is None
    assert rows[0]["d"] == "2017-04-09"
    assert rows[1]["p"] is None and rows[1]["m"] is None and rows[1]["d"] is None
