"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlake.session import new_work_dir
from ledgerlake.sources.files import remove_own


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once and read back: later steps do not compute it again, and lost executors cost nothing."""
    return stored_for_now(df, purpose)[0]


def stored_for_now(df: DataFrame, purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like :func:`stored`, with a function that deletes the table once nothing reads it any more."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), lambda: remove_own(spark, path)
