"""Curation: raw feeds to typed, compacted, partitioned Parquet.

The typed views (``curated_*``) are lazy projections that Catalyst fuses into
the scan; the ``curate_*`` functions add the layout and the write. Reports
can run on the typed views directly or on the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.dates import parse_free_date, with_date_parts
from ledgerlake.functions.text import parse_decimal, parse_long
from ledgerlake.operators.dedupe import keep_first, largest_amount_first, latest_copy
from ledgerlake.operators.layout import compact_sorted
from ledgerlake.operators.mapping import apply_mapping
from ledgerlake.operators.quality import failed_checks
from ledgerlake.sources.files import exists, remove_own, rename
from ledgerlake.sources.readers import read_positional_csv, source_file_number
from ledgerlake.sources.sinks import write_parquet

# Declarative mappings (source, source type, target, target type) of the raw feeds.
TRANSACTION_MAPPING = [
    ("tran_id", "long", "tran_id", "long"),
    ("acct_id", "long", "acct_id", "long"),
    ("tran_code", "string", "tran_code", "string"),
    ("tran_date", "string", "tran_date", "timestamp"),
    ("tran_amount", "double", "tran_amount", "double"),
]

ACCOUNT_MAPPING = [
    ("account_id", "long", "account_id", "long"),
    ("account_name", "string", "account_name", "string"),
    ("acct_open_date", "string", "acct_open_date", "timestamp"),
    ("acct_balance", "double", "acct_balance", "double"),
    ("customer_id", "long", "customer_id", "long"),
]

# Backfill exports carry the transaction columns by position, as text.
POSITIONAL_MAPPING = [
    ("col0", "string", "tran_id", "long"),
    ("col1", "string", "acct_id", "long"),
    ("col2", "string", "tran_code", "string"),
    ("col3", "string", "tran_date", "timestamp"),
    ("col4", "string", "tran_amount", "double"),
]


def curated_transactions(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type raw postings and add ``Year`` and ``Month``; one row per raw row.

    Codes and amounts are copied unchanged; the time follows the ledger rule
    and is NULL when invalid, giving NULL ``Year`` and ``Month``. The five
    declared columns always stay: each has one declared type, so there is no
    mixed-kind column to resolve and no column is dropped for being empty.
    Columns named in ``carry`` are passed through after the five.
    """
    typed = apply_mapping(raw, TRANSACTION_MAPPING, passthrough=carry)
    return with_date_parts(typed, "tran_date", ("Year", "Month"))


def curated_accounts(raw: DataFrame) -> DataFrame:
    """Type raw accounts: the opening time becomes ``timestamp_ntz``; other columns are copied."""
    return apply_mapping(raw, ACCOUNT_MAPPING)


def latest_accounts(raw: DataFrame) -> DataFrame:
    """One curated row per account id: its snapshot from the highest-numbered landing file.

    A later file restates an account's balance, so the latest snapshot
    replaces the older ones; exact repeats collapse. Copies within that file
    are ordered by the largest balance, then the smallest name, opening time
    and owner, NULLs lowest, so the choice is repeatable. ``src_file`` names
    the file the snapshot came from. The window keeps one row per account
    per task before the shuffle.
    """
    numbered = raw.withColumn("file_n", source_file_number("src_file"))
    typed = apply_mapping(numbered, ACCOUNT_MAPPING, passthrough=("src_file", "file_n"))
    order = [
        F.col("file_n").desc_nulls_last(),
        F.col("acct_balance").desc_nulls_last(),
        F.col("account_name").asc_nulls_first(),
        F.col("acct_open_date").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
    ]
    return keep_first(typed, "account_id", order).drop("file_n")


def curated_customers(raw: DataFrame) -> DataFrame:
    """Raw customers without the landing file name; names are copied exactly as stored."""
    return raw.select("customer_id", "first_name", "last_name")


def customer_names(raw: DataFrame) -> DataFrame:
    """Every customer's names as numbered versions over the landing files.

    One name per customer and file counts, the smallest; unbroken runs of the same
    name are one version, so a name that returns starts a new one. ``valid_from`` and
    ``valid_to`` are file numbers, the latter that of the next version. Windows hold
    one row per file of a customer.
    """
    name = F.struct("first_name", "last_name")
    per_file = raw.groupBy("customer_id", source_file_number("src_file").alias("file_n")).agg(F.min(name).alias("name"))
    files = Window.partitionBy("customer_id").orderBy("file_n")
    before = F.lag("name").over(files)
    same = before.isNotNull() & F.col("name.first_name").eqNullSafe(before["first_name"]) & F.col("name.last_name").eqNullSafe(before["last_name"])
    starts = per_file.withColumn("same", same).where(~F.col("same"))
    following = F.lead("file_n").over(files)
    return starts.select(
        "customer_id",
        F.row_number().over(files).alias("version"),
        "name.first_name",
        "name.last_name",
        F.col("file_n").alias("valid_from"),
        following.alias("valid_to"),
        F.lead(F.lit(True)).over(files).isNull().alias("is_current"),
    )


def curated_backfill(positional: DataFrame) -> DataFrame:
    """Type positional backfill text and add ``Year``, ``Month`` and ``Day``.

    Ids must be an optional sign and digits (``12.0``, ``x`` give NULL),
    amounts plain decimal numbers (``$12.00`` gives NULL), and dates are
    tried as the ledger form, ``MM/dd/yyyy`` and ``MMM d yyyy``.
    """
    typed = positional.select(
        parse_long("col0").alias("tran_id"),
        parse_long("col1").alias("acct_id"),
        F.col("col2").alias("tran_code"),
        parse_free_date("col3").alias("tran_date"),
        parse_decimal("col4").alias("tran_amount"),
    )
    return with_date_parts(typed, "tran_date", ("Year", "Month", "Day"))


def write_transactions_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write postings partitioned by ``Year`` and ``Month``.

    Rows are rebalanced by the partition keys: AQE splits the hot recent
    months over several tasks and merges small ones, so folders get few,
    full files instead of one file per task and folder. NULL-date rows go to
    the NULL partition.
    """
    keys = schemas.PARTITION_COLUMNS
    write_parquet(df.hint("rebalance", *keys), path, mode, partition_by=keys)


def curate_transactions(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write curated postings partitioned by ``Year`` and ``Month``."""
    write_transactions_table(curated_transactions(raw), path, mode)


def curate_accounts(raw: DataFrame, path: str, files: int = 10, mode: str = "errorifexists") -> None:
    """Write curated accounts as ``files`` Parquet files over disjoint, descending id ranges."""
    order = [F.col("account_id").desc()]
    write_parquet(compact_sorted(curated_accounts(raw), files, order), path, mode)


def curate_customers(raw: DataFrame, path: str, files: int = 5, mode: str = "errorifexists") -> None:
    """Write customers as ``files`` Parquet files over disjoint, descending id ranges."""
    order = [F.col("customer_id").desc()]
    write_parquet(compact_sorted(curated_customers(raw), files, order), path, mode)


def curate_backfill_files(
    spark: SparkSession, paths, path: str, mode: str = "errorifexists", null_value: str | None = None
) -> None:
    """Read positional backfill CSV files by path, type them and write Parquet partitioned by ``Year``."""
    df = curated_backfill(read_positional_csv(spark, paths, null_value=null_value))
    write_parquet(df.hint("rebalance", "Year"), path, mode, partition_by=["Year"])


def landing_file_periods(raw: DataFrame) -> DataFrame:
    """Per landing file and ``Year``/``Month`` it touches: rows, first and last posting time.

    These are the partitions a load of that file changes, so an incremental
    load reloads only those periods (:func:`ledgerlake.plans.upkeep.reload_period`); a file that
    reaches far behind its neighbours' periods holds late postings. Rows
    without a valid time form the NULL period. One grouped aggregate, so a
    hot period is combined map-side and one row per file and period moves.
    """
    rows = curated_transactions(raw, carry=("src_file",))
    periods = rows.groupBy("src_file", *schemas.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("tran_date").alias("first_time"),
        F.max("tran_date").alias("last_time"),
    )
    return periods.select(
        "src_file", source_file_number("src_file").alias("file_n"), *schemas.PARTITION_COLUMNS,
        "rows", "first_time", "last_time",
    )


PASSED, QUARANTINED = "passed", "quarantined"


def quarantine_split(raw: DataFrame, accounts: DataFrame, path: str) -> None:
    """Validate raw postings: curate the passing rows, keep the failing rows as they came with their reasons.

    ``{path}/curated`` is a curated transactions table, ``{path}/quarantine`` holds
    the failing rows with their raw text, ``src_file`` and ``reasons``. The feed is
    checked once and stored by verdict, so the two always add up to it.
    """
    spark, checked = raw.sparkSession, f"{path.rstrip('/')}/checked"
    status = F.when(F.size("reasons") == 0, F.lit(PASSED)).otherwise(F.lit(QUARANTINED))
    rows = failed_checks(raw, accounts).withColumn("status", status)
    write_parquet(rows, checked, partition_by=["status"])
    passed, failed = (f"{checked}/status={s}" for s in (PASSED, QUARANTINED))
    schema = rows.drop("status").schema
    none = spark.createDataFrame([], schema)
    write_transactions_table(
        curated_transactions(spark.read.schema(schema).parquet(passed) if exists(spark, passed) else none), passed_rows_path(path)
    )
    if exists(spark, failed):
        rename(spark, failed, quarantined_rows_path(path))
    else:
        write_parquet(none, quarantined_rows_path(path))
    remove_own(spark, checked)


def passed_rows_path(path: str) -> str:
    """Folder of the curated passing rows written by :func:`quarantine_split`."""
    return f"{path.rstrip('/')}/curated"


def quarantined_rows_path(path: str) -> str:
    """Folder of the quarantined rows written by :func:`quarantine_split`."""
    return f"{path.rstrip('/')}/quarantine"


def deduplicated_transactions(raw: DataFrame) -> DataFrame:
    """One curated row per ``tran_id``: the copy from the latest landing file wins."""
    curated = curated_transactions(raw.withColumn("file_n", source_file_number("src_file")), carry=("file_n",))
    return latest_copy(curated, "file_n").drop("file_n")


def merged_backfill(raw: DataFrame, positional: DataFrame) -> DataFrame:
    """Upsert curated backfill postings into the deduplicated feed by ``tran_id``.

    Ids already in the feed keep the feed's row (its latest copy); a new id
    is inserted once, its copy chosen by largest amount, then smallest
    account, code and time. Backfill rows without an id are rejected.

    Both sources are unioned with a priority (feed first) and one window per
    id keeps the first row, so the whole merge is a single shuffle by id.
    """
    feed = curated_transactions(raw.withColumn("file_n", source_file_number("src_file")), carry=("file_n",))
    feed = feed.withColumns({"_priority": F.lit(0), "origin": F.lit("feed")})
    source = curated_backfill(positional).drop("Day").where(F.col("tran_id").isNotNull())
    source = source.withColumns(
        {"file_n": F.lit(None).cast("bigint"), "_priority": F.lit(1), "origin": F.lit("backfill")}
    )
    order = [F.col("_priority").asc(), F.col("file_n").desc_nulls_last(), *largest_amount_first()]
    merged = keep_first(feed.unionByName(source), "tran_id", order)
    return merged.drop("file_n", "_priority")


__all__ = [
    "ACCOUNT_MAPPING",
    "POSITIONAL_MAPPING",
    "TRANSACTION_MAPPING",
    "curate_accounts",
    "curate_backfill_files",
    "curate_customers",
    "curate_transactions",
    "curated_accounts",
    "curated_backfill",
    "curated_customers",
    "curated_transactions",
    "customer_names",
    "deduplicated_transactions",
    "landing_file_periods",
    "latest_accounts",
    "merged_backfill",
    "passed_rows_path",
    "quarantine_split",
    "quarantined_rows_path",
    "write_transactions_table",
]
