"""Schema repair: declarative mapping, mixed-kind columns and all-null fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.mapping import apply_mapping, drop_null_fields, resolve_choice


def test_apply_mapping_casts_renames_and_drops(spark):
    df = spark.createDataFrame([("7", "x", "2017-04-09 09:00:00"), ("12.5", "y", "Oct 2 2010"), ("x", None, None)],
                               "a string, b string, c string")
    out = apply_mapping(df, [("a", "string", "id", "Long"), ("c", "string", "ts", "TIMESTAMP")])
    assert out.columns == ["id", "ts"]
    assert [r["id"] for r in out.collect()] == [7, None, None]
    assert out.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    assert [r["ts"] is None for r in out.collect()] == [False, True, True]


def test_apply_mapping_strict_and_missing_column(spark):
    df = spark.createDataFrame([("7",), ("12.5",)], "a string")
    with pytest.raises(Exception):
        apply_mapping(df, [("a", "string", "id", "long")], strict=True).collect()
    with pytest.raises(ValueError):
        apply_mapping(df, [("missing", "string", "id", "long")])
    ok = spark.createDataFrame([("7",), (None,)], "a string")
    assert [r[0] for r in apply_mapping(ok, [("a", "string", "id", "long")], strict=True).collect()] == [7, None]


def test_resolve_choice_builds_structs_of_present_kinds(spark):
    df = spark.createDataFrame([("7", "1"), ("12.5", "2"), ("n/a", None), (None, "3")], "a string, b string")
    out = resolve_choice(df, ["a", "b"])
    assert out.schema["a"].dataType.simpleString() == "struct<long:bigint,double:double,string:string>"
    assert out.schema["b"].dataType.simpleString() == "bigint"
    rows = out.collect()
    assert tuple(rows[0]["a"]) == (7, None, None)
    assert tuple(rows[1]["a"]) == (None, 12.5, None)
    assert tuple(rows[2]["a"]) == (None, None, "n/a")
    assert rows[3]["a"] is None
    assert [r["b"] for r in rows] == [1, 2, None, 3]


def test_resolve_choice_without_candidates_runs_no_pass(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    assert resolve_choice(df) is df


def test_drop_null_fields(spark):
    df = spark.createDataFrame([(1, None, None), (None, None, None)], "a bigint, b string, c string")
    df = df.withColumn("s", F.struct(F.col("a").alias("x"), F.lit(None).cast("string").alias("y")))
    out = drop_null_fields(df, keep=["c"])
    assert out.columns == ["a", "c", "s"]
    assert out.schema["s"].dataType.simpleString() == "struct<x:bigint>"
    assert out.count() == 2
    empty = df.where(F.lit(False))
    assert drop_null_fields(empty).schema == empty.schema
