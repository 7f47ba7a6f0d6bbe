"""The native date-part expressions agree with a plain Python computation."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import date_parts
from ledgerlake.jobs.inputs import curated


def test_date_parts_match_plain_python(spark, sf0001):
    def python_parts(ts):
        return None if ts is None else [ts.year, ts.month, ts.day]

    python_udf = F.udf(python_parts, T.ArrayType(T.IntegerType()), useArrow=True)
    tx = curated(spark, sf0001).transactions
    mismatches = tx.where(~date_parts("tran_date").eqNullSafe(python_udf("tran_date"))).count()
    assert mismatches == 0
    assert tx.where(F.col("tran_date").isNull()).count() > 0
