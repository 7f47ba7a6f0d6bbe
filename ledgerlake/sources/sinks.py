"""Writers for curated tables and report exports.

Every writer takes the write mode as a parameter and defaults to Spark's
``errorifexists``, so an existing target is never replaced by accident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import format_amount
from ledgerlake.sources.files import list_files, rename

# Text token standing for NULL in exported CSV, so that NULL and the empty
# string stay distinct after a round trip (the usual ``\N`` convention).
CSV_NULL_TOKEN = "\\N"


def _texts_replaced(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})


# Options shared by the writer and the reader of exported CSV: quotes are
# doubled as in RFC 4180, outer spaces are data, values may span lines.
EXPORT_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Options for raw feed files: headerless, comma-separated, NULL as an empty field.
RAW_FEED_OPTIONS = {
    "header": "false",
    "sep": ",",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    dynamic_overwrite: bool = False,
) -> None:
    """Write Parquet, optionally one folder per value of ``partition_by``.

    Column names may contain spaces. With ``dynamic_overwrite`` and mode
    ``overwrite`` only the partitions present in ``df`` are replaced.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    header: bool = True,
    compression: str | None = None,
    target_bytes: int | None = None,
) -> None:
    """Write delimited text whose values read back unchanged with :func:`read_csv`.

    A text that looks like the NULL token gets one more backslash in front. Values
    may span lines, so one task reads a whole file: ``target_bytes`` bounds the files
    of a large table, at the cost of one pass that measures its lines.
    """
    w = _texts_replaced(df, r"\A(\\+N)\z", r"\\$1").write.mode(mode).options(**EXPORT_CSV_OPTIONS).option("header", str(header).lower())
    if compression:
        w = w.option("compression", compression)
    if target_bytes:
        w = w.option("maxRecordsPerFile", str(rows_per_file(df, target_bytes)))
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read text written by :func:`write_csv` back with its original types."""
    df = (
        spark.read.schema(schema)
        .options(**EXPORT_CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .csv(path)
    )
    return _texts_replaced(df, r"\A\\(\\+N)\z", "$1")


def feed_text(df: DataFrame, money_columns: Sequence[str] = ()) -> DataFrame:
    """Render a table as the raw feed carries it: money with exactly two decimals."""
    return df.withColumns({c: format_amount(c) for c in money_columns})


def rows_per_file(df: DataFrame, target_bytes: int) -> int:
    """Rows that fill about ``target_bytes`` of headerless CSV and never twice as much.

    One aggregate pass measures the mean and the largest line width, the
    latter with all quotes and escapes that a line may need. Only a single
    line wider than that makes a larger file.
    """
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    width = F.octet_length(line) + 1
    quoted = width + F.regexp_count(line, F.lit(r'["\\]')) + 2 * len(df.columns)
    mean_width, widest = df.agg(F.avg(width), F.max(quoted)).first()
    if not mean_width:
        return 1
    return max(1, int(min(target_bytes // mean_width, 2 * target_bytes // widest)))


def write_feed_csv(
    df: DataFrame,
    path: str,
    target_bytes: int = 256 * 1024 * 1024,
    money_columns: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write headerless raw-feed CSV files of about ``target_bytes`` each.

    Files are cut by a row count from :func:`rows_per_file`, so no file grows
    beyond twice the target however many rows a task holds.
    """
    text = feed_text(df, money_columns)
    limit = rows_per_file(text, target_bytes)
    text.write.mode(mode).options(**RAW_FEED_OPTIONS).option("maxRecordsPerFile", str(limit)).csv(path)


def write_named_feed_files(
    spark: SparkSession,
    df: DataFrame,
    folder: str,
    file_type: str,
    target_bytes: int = 256 * 1024 * 1024,
    money_columns: Sequence[str] = (),
) -> list[str]:
    """Write headerless feed CSV of bounded size into ``folder`` named ``{file_type}.{k}.csv``, k from 1.

    Spark writes the files; the driver then only renames them (a metadata
    operation), in the order Spark numbered its output parts.
    """
    write_feed_csv(df, folder, target_bytes, money_columns)
    names = []
    for k, (path, _size) in enumerate(list_files(spark, folder, ".csv"), start=1):
        target = f"{folder.rstrip('/')}/{file_type}.{k}.csv"
        rename(spark, path, target)
        names.append(target)
    return names
