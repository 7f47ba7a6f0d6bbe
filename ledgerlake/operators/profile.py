"""Table inspection: column profile and rows per partition value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, simple type name and non-null count.

    All counts come from one aggregate pass.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def rows_per_value(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per value of ``keys`` (the NULL value included) and each value's share of all rows.

    On a table partitioned by ``keys`` this counts rows per folder from
    partition values alone, so it shows write skew.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.withColumn("share", F.col("rows") / total)
