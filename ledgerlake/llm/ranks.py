"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, rows: int) -> DataFrame:
    """Append ``name``: 0, 1, 2, ... within each tuple of ``groups``.

    A group may hold any share of the ``rows`` rows: it is split into buckets
    by a hash of the ``order`` columns, rows are numbered inside their bucket,
    and each bucket starts where the buckets before it end. The numbers of two
    runs agree; rows equal in ``order`` get adjacent numbers in either order.
    """
    buckets = rows // ROWS_PER_BUCKET + 16
    bucket: Column = F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")
    split = df.withColumn("_bucket", bucket)
    own = Window.partitionBy(*groups, "_bucket")
    placed = split.select(
        "*",
        F.row_number().over(own.orderBy(*order)).cast("long").alias("_place"),
    )
    counts = split.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return placed.join(starts, [*groups, "_bucket"]).select(
        *df.columns, (F.col("_start") + F.col("_place") - 1).alias(name)
    )
