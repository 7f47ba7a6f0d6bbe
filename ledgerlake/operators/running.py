"""Running counts and sums within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir


def in_slices(df: DataFrame, order: Sequence[str], name: str = "slice") -> DataFrame:
    """``df`` cut into slices of consecutive rows in ``order``, each numbered and about equally large.

    The slices are stored, so that every later step sees the same cuts.
    """
    path = new_work_dir(df.sparkSession, "ordered-slices")
    df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_totals(df: DataFrame, group: str, order: Sequence[str], amounts: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Running totals in two parts that add up, so that no task holds a whole group.

    The first frame has all rows with their ``slice`` and, counted from the start of the
    group's part of that slice, ``line`` and per amount ``{amount}_moved``, its sum so far. The
    second has one row per group and slice with the ``lines_before`` it and per amount the sum
    ``{amount}_before`` it and the group's ``{amount}_total``. ``order`` must leave no
    ties, and amounts must be whole numbers or decimals for exact sums.
    """
    sliced = in_slices(df, [group, *order])
    so_far = Window.partitionBy(group, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    moved = {f"{a}_moved": F.sum(a).over(so_far) for a in amounts}
    rows = sliced.withColumns({"line": F.row_number().over(so_far)} | moved)
    sums = sliced.groupBy(group, "slice").agg(F.count(F.lit(1)).alias("lines"), *[F.sum(a).alias(a) for a in amounts])
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        return F.coalesce(F.sum(name).over(earlier), F.lit(0))

    starts = sums.select(
        group,
        "slice",
        before("lines").alias("lines_before"),
        *[before(a).alias(f"{a}_before") for a in amounts],
        *[F.sum(a).over(Window.partitionBy(group)).alias(f"{a}_total") for a in amounts],
    )
    return rows, starts
