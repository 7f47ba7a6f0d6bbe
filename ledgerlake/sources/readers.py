"""Readers for the raw zone: declared-schema tables, headerless CSV and positional CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.session import table_path

RAW_SCHEMAS = {
    "raw_customer": schemas.RAW_CUSTOMER,
    "raw_account": schemas.RAW_ACCOUNT,
    "raw_transactions": schemas.RAW_TRANSACTIONS,
}

# Options for headerless, unquoted raw feed files. Outer spaces are data, so the
# reader must not trim them; an empty field is NULL.
RAW_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_raw_table(spark: SparkSession, source_dir: str, name: str, keep_source_file: bool = True) -> DataFrame:
    """Read a raw feed stored as ``{name}.parquet`` with its declared column types.

    Only the declared columns (and ``src_file`` when asked) are selected, so
    the scan reads nothing else.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    if name in RAW_SCHEMAS:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields]
    elif name == "raw_tran_files":
        cols = [F.col(c).cast("string").alias(c) for c in schemas.POSITIONAL_COLUMNS]
    else:
        return df
    if keep_source_file:
        cols.append(F.col("src_file"))
    return df.select(*cols)


def raw_csv_options(null_value: str | None = None) -> dict[str, str]:
    """Reader options for raw feed files.

    By default an empty field is NULL. Feeds that mark NULL with a token
    (such as ``\\N``) pass it as ``null_value``; an empty quoted field then
    reads as the empty string.
    """
    opts = dict(RAW_CSV_OPTIONS)
    if null_value is not None:
        opts["nullValue"] = null_value
    return opts


def read_raw_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, null_value: str | None = None
) -> DataFrame:
    """Read headerless raw CSV files with a declared schema; nothing is inferred."""
    return spark.read.schema(schema).options(**raw_csv_options(null_value)).csv(_as_list(paths))


def read_positional_csv(
    spark: SparkSession, paths: str | Sequence[str], width: int = 5, null_value: str | None = None
) -> DataFrame:
    """Read headerless CSV files by path as text columns ``col0..col{width-1}``.

    No schema is inferred: every column is text and outer spaces are kept.
    An empty field reads as NULL unless the feed marks NULL with ``null_value``.
    """
    schema = T.StructType([T.StructField(f"col{i}", T.StringType()) for i in range(width)])
    return spark.read.schema(schema).options(**raw_csv_options(null_value)).csv(_as_list(paths))


def source_file_number(src_file) -> F.Column:
    """The landing file number ``n`` of a ``{type}.{n}.csv`` name, as a number.

    Files land in increasing ``n``; comparing the text would put 10 before 2.
    """
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.regexp_extract(c, r"\.(\d+)\.csv$", 1).try_cast("bigint")


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
