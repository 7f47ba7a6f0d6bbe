"""Upkeep of the curated tables: reload, erase, compact, merge new landing files, repair the quarantine.

Every job here rewrites only the ``Year``/``Month`` partitions that it has to, through a
journal (:mod:`ledgerlake.sources.journal`): a failure midway loses and doubles
nothing, and the next run finishes or repeats the work. Lists of periods are on the
driver; the calendar bounds them.
"""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.dates import parse_free_date, with_date_parts
from ledgerlake.functions.text import trim_space
from ledgerlake.operators.aggregates import sum_by_code
from ledgerlake.operators.dedupe import keep_first, largest_amount_first
from ledgerlake.operators.layout import compact_sorted
from ledgerlake.operators.quality import failed_checks
from ledgerlake.plans.curation import curated_transactions
from ledgerlake.sources.files import data_file_sizes, exists
from ledgerlake.sources.journal import NULL_PARTITION, Append, Replace, change_tables, finish_changes
from ledgerlake.sources.readers import source_file_number

log = logging.getLogger(__name__)

PERIOD = schemas.PARTITION_COLUMNS
COPY_COLUMNS = schemas.CURATED_TRANSACTIONS.fieldNames()


def period_number(year: Column | str = "Year", month: Column | str = "Month") -> Column:
    """A period as one number, -1 for the NULL period. Filters on it read only the partitions they name."""
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return F.coalesce(year * 100 + month, F.lit(-1))


def _number(period: tuple) -> int:
    return -1 if None in period else period[0] * 100 + period[1]


def in_periods(periods: Sequence[tuple]) -> Column:
    """Whether a row belongs to one of the (year, month) pairs."""
    return period_number().isin([_number(p) for p in periods]) if periods else F.lit(False)


def periods_of(rows: DataFrame) -> list[tuple]:
    """The (year, month) pairs that occur, one per calendar month at most."""
    return sorted((tuple(r) for r in rows.select(*PERIOD).distinct().collect()), key=_number)


def reload_period(raw: DataFrame, path: str, year: int | str, month: int | str, journal: str | None = None) -> None:
    """Re-curate one ``Year``/``Month`` from the raw feed, replacing only that partition.

    Every other partition, the NULL partition included, keeps its files. A
    period without rows in the feed ends empty. ``journal`` defaults to a folder
    beside the table.
    """
    spark, period = raw.sparkSession, (int(str(year)), int(str(month)))
    journal = journal or f"{path.rstrip('/')}-journal"
    finish_changes(spark, journal)
    rows = curated_transactions(raw).where(in_periods([period]))
    change_tables(spark, journal, [Replace(path, rows, PERIOD, [period])])


def erase_customers(spark: SparkSession, root: str, customer_ids: Sequence[int]) -> dict[str, int]:
    """Erase customers, their accounts and their accounts' postings; return the rows erased per table.

    ``root`` holds the curated tables ``customers``, ``accounts`` and
    ``transactions``. An account that also has a row with another owner, or with
    none, keeps its postings. Only the periods with erased postings are rewritten,
    and no old file of theirs stays behind. Ids that do not exist change nothing.
    """
    journal = f"{root}/journal"
    finish_changes(spark, journal)
    customers, accounts = spark.read.parquet(f"{root}/customers"), spark.read.parquet(f"{root}/accounts")
    postings = spark.read.schema(schemas.CURATED_TRANSACTIONS).parquet(f"{root}/transactions")
    listed = spark.createDataFrame([(int(i),) for i in customer_ids], "customer_id long")
    kept_accounts = accounts.join(listed, "customer_id", "left_anti").select(*accounts.columns)
    # No distinct here: with plain shuffles on both sides Spark can split the postings of a busy account.
    gone = accounts.join(listed, "customer_id", "left_semi").select("account_id")
    gone = gone.join(kept_accounts.select("account_id"), "account_id", "left_anti").withColumnRenamed("account_id", "acct_id")
    counts = postings.join(gone, "acct_id", "left_semi").groupBy(*PERIOD).count().collect()
    touched = [(r["Year"], r["Month"]) for r in counts]
    erased = {
        "customers": customers.join(listed, "customer_id", "left_semi").count(),
        "accounts": accounts.join(listed, "customer_id", "left_semi").count(),
        "transactions": sum(r["count"] for r in counts),
    }
    kept_postings = postings.where(in_periods(touched)).join(gone, "acct_id", "left_anti").select(*postings.columns)
    kept_customers = customers.join(listed, "customer_id", "left_anti").select(*customers.columns)
    changes = {
        "transactions": Replace(f"{root}/transactions", kept_postings, PERIOD, touched),
        "accounts": Replace(f"{root}/accounts", kept_accounts, layout=lambda df: compact_sorted(df, 10, [F.col("account_id").desc()])),
        "customers": Replace(f"{root}/customers", kept_customers, layout=lambda df: compact_sorted(df, 5, [F.col("customer_id").desc()])),
    }
    change_tables(spark, journal, [change for name, change in changes.items() if erased[name]])
    log.info("rows erased: %s", erased)
    return erased


def period_files(spark: SparkSession, path: str) -> DataFrame:
    """Per period folder of a partitioned table: its number of data files and their bytes."""

    def value(key: str) -> Column:
        return F.regexp_extract("path", f"/{key}=([^/]+)/", 1)

    parts = [F.when(value(k) != NULL_PARTITION, value(k).try_cast("int")).alias(k) for k in PERIOD]
    return data_file_sizes(spark, path).groupBy(*parts).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def _into_files(rows: DataFrame, files: dict[tuple, int]) -> DataFrame:
    """Deal the rows of each period to as many tasks as it shall have files, no task serving two periods."""
    spark, first, plan = rows.sparkSession, 0, []
    for period, count in files.items():
        plan.append((_number(period), first, count))
        first += count
    own = spark.createDataFrame(plan, "_period int, _first int, _count int")
    dealt = rows.withColumn("_period", period_number()).join(own, "_period")
    task = F.col("_first") + F.pmod(F.xxhash64(*rows.columns), F.col("_count")).cast("int")
    return dealt.withColumn("_task", task).repartitionById(first, F.col("_task")).select(*rows.columns)


def _fingerprints(rows: DataFrame) -> dict[tuple, tuple]:
    """Per period the number of rows and a sum of row hashes, which no order of rows changes."""
    hashes = F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")
    sums = rows.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("rows"), F.sum(hashes).alias("hashes")).collect()
    return {(r["Year"], r["Month"]): (r["rows"], r["hashes"]) for r in sums}


def compact_periods(spark: SparkSession, path: str, target_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Merge small files so that each period has one file per ``target_bytes``; report rows and files per period.

    Only periods with more files than they need are rewritten, after their rows have
    been compared with the stored ones. Merged files compress better, so the
    result is measured and merged again until a further run would change nothing.
    """
    journal = f"{path.rstrip('/')}-journal"
    finish_changes(spark, journal)
    before = None
    while True:
        found = {(r["Year"], r["Month"]): (r["files"], r["bytes"]) for r in period_files(spark, path).collect()}
        before = before or found
        needed = {p: max(1, -(-size // target_bytes)) for p, (_, size) in found.items()}
        crowded = {p: needed[p] for p, (files, _) in found.items() if files > needed[p]}
        if not crowded:
            break
        rows = spark.read.schema(schemas.CURATED_TRANSACTIONS).parquet(path).where(in_periods(list(crowded)))

        def unchanged(staged: list[DataFrame], rows: DataFrame = rows) -> None:
            if _fingerprints(rows) != _fingerprints(staged[0]):
                raise RuntimeError(f"the merged rows differ from those of {path}; nothing was replaced")

        layout = lambda df, files=crowded: _into_files(df, files)
        change_tables(spark, journal, [Replace(path, rows, PERIOD, list(crowded), layout)], unchanged)
    files = spark.createDataFrame(
        [(*p, before[p][0], found[p][0]) for p in found], "Year int, Month int, files_before long, files_after long"
    )
    table = spark.read.schema(schemas.CURATED_TRANSACTIONS).parquet(path)
    rows = table.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("rows")).withColumn("_period", period_number())
    counts = files.select(period_number().alias("_period"), "files_before", "files_after")
    return rows.join(counts, "_period").select(*PERIOD, "rows", "files_before", "files_after")


def numbered_copies(raw: DataFrame) -> DataFrame:
    """One curated row per transaction id, the latest copy, with the number ``file_n`` of its landing file."""
    curated = curated_transactions(raw.withColumn("file_n", source_file_number("src_file")), carry=("file_n",))
    return keep_first(curated, "tran_id", [F.col("file_n").desc_nulls_last(), *largest_amount_first()])


def merge_landed(landed: DataFrame, path: str) -> list[tuple]:
    """Bring new landing files into a table with one row per transaction id; return the periods rewritten.

    The table is that of ``schemas.NUMBERED_TRANSACTIONS``. A copy from a later file
    replaces the stored one, wherever that lies. Landing the same files again
    changes nothing.
    """
    spark, journal = landed.sparkSession, f"{path.rstrip('/')}-journal"
    finish_changes(spark, journal)
    copies = numbered_copies(landed)
    stored = spark.read.schema(schemas.NUMBERED_TRANSACTIONS).parquet(path)
    same_id = stored.join(copies.select("tran_id"), "tran_id", "left_semi")
    both = same_id.withColumn("is_new", F.lit(False)).unionByName(copies.withColumn("is_new", F.lit(True)))
    order = [F.col("file_n").desc_nulls_last(), *largest_amount_first(), F.col("is_new").asc()]
    newer = keep_first(both, "tran_id", order).where("is_new").drop("is_new").persist()
    try:
        replaced = stored.join(newer.select("tran_id"), "tran_id", "left_semi")
        periods = periods_of(newer.select(*PERIOD).unionByName(replaced.select(*PERIOD)))
        if periods:
            others = stored.where(in_periods(periods)).join(newer.select("tran_id"), "tran_id", "left_anti")
            change_tables(spark, journal, [Replace(path, others.unionByName(newer), PERIOD, periods)])
    finally:
        newer.unpersist()
    return periods


def withdraw_files(spark: SparkSession, path: str, raw: DataFrame, files: Sequence[str]) -> list[tuple]:
    """Undo what landing files put into the table of :func:`merge_landed`; return the periods rewritten.

    ``raw`` is the whole feed with ``src_file``. A posting whose stored copy came from one of
    ``files`` gets its best copy from the others, or goes. A small table beside the
    postings remembers all withdrawn files, so a later withdrawal does not bring one back.
    """
    journal, done = f"{path.rstrip('/')}-journal", f"{path.rstrip('/')}-withdrawn"
    finish_changes(spark, journal)
    withdrawn = {r["src_file"] for r in spark.read.parquet(done).collect()} if exists(spark, done) else set()
    landed = {r["src_file"] for r in raw.where(F.col("src_file").isin(list(files))).select("src_file").distinct().collect()}
    if landed <= withdrawn:
        return []
    names = spark.createDataFrame([(f,) for f in sorted(landed | withdrawn)], "src_file string")
    numbers = names.select(source_file_number("src_file").alias("file_n"))
    stored = spark.read.schema(schemas.NUMBERED_TRANSACTIONS).parquet(path)
    undone = stored.join(numbers, "file_n", "left_semi").select("tran_id", *PERIOD)
    others = raw.join(names, "src_file", "left_anti").join(undone, "tran_id", "left_semi")
    restored = numbered_copies(others).persist()
    try:
        periods = periods_of(undone.select(*PERIOD).unionByName(restored.select(*PERIOD)))
        kept = stored.where(in_periods(periods)).join(numbers, "file_n", "left_anti").select(*stored.columns)
        postings = [Replace(path, kept.unionByName(restored), PERIOD, periods)] if periods else []
        change_tables(spark, journal, [*postings, Replace(done, names)])
    finally:
        restored.unpersist()
    return periods


TOTALS = {
    schemas.DEBIT: "sum_of_debits",
    schemas.CREDIT: "sum_of_credits",
    schemas.LATE_FEE: "sum_of_late_fees",
    schemas.SERVICE_CHARGE: "sum_of_service_charges",
}


def period_states(table: DataFrame) -> dict[tuple, str]:
    """Per dated period of a partitioned table a digest of its data files' names, which change with its rows."""
    names = defaultdict(list)
    for file in table.inputFiles():
        folder, month, name = file.rsplit("/", 2)
        year = folder.rsplit("/", 1)[1]
        if NULL_PARTITION not in (year + month):
            names[int(year.split("=")[1]), int(month.split("=")[1])].append(name)
    return {p: hashlib.sha256("\n".join(sorted(own)).encode()).hexdigest()[:16] for p, own in names.items()}


def refresh_totals(spark: SparkSession, table: str, totals_path: str) -> DataFrame:
    """Bring the stored code totals per account and period up to date with the named transactions table; return the changes.

    A small table beside the totals remembers the state of each period's files that
    its totals were built from, and is replaced together with them. Only periods whose
    files have changed since are read and replaced, so a refresh that follows a failed one catches
    up by itself. ``change`` is ``new``, ``removed`` (totals NULL) or ``changed``.
    """
    base = totals_path.rstrip("/")
    journal, report, states_path = (f"{base}-{name}" for name in ("journal", "changes", "states"))
    finish_changes(spark, journal)
    labels = list(TOTALS.values())
    totals = spark.createDataFrame([], ", ".join(["acct_id long", *[f"{c} decimal(10,2)" for c in labels], "Year int, Month int"]))
    states = spark.createDataFrame([], "Year int, Month int, state string")
    old = spark.read.schema(totals.schema).parquet(totals_path) if exists(spark, totals_path) else totals
    built = spark.read.schema(states.schema).parquet(states_path) if exists(spark, states_path) else states
    built = {(r["Year"], r["Month"]): r["state"] for r in built.collect()}
    postings = spark.table(table)
    now = period_states(postings)
    stale = [p for p in sorted(now.keys() | built.keys()) if now.get(p) != built.get(p)]
    fresh = sum_by_code(postings.where(in_periods(stale) & F.col("acct_id").isNotNull()), ["acct_id", *PERIOD], TOTALS)

    keys = ["acct_id", *PERIOD]
    a, b = old.where(in_periods(stale)).alias("a"), fresh.alias("b")
    joined = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys], "full")
    equal = F.struct(*[f"a.{c}" for c in labels]).eqNullSafe(F.struct(*[f"b.{c}" for c in labels]))
    change = F.when(F.col("a.acct_id").isNull(), "new").when(F.col("b.acct_id").isNull(), "removed").when(~equal, "changed")
    changes = joined.select(
        *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys], change.alias("change"), *[F.col(f"b.{c}") for c in labels]
    ).where("change is not null")
    if not stale:
        return spark.createDataFrame([], changes.schema)
    # The changes are stored too: they cannot be computed again after the totals are replaced.
    states = spark.createDataFrame([(*p, state) for p, state in now.items()], states.schema)
    updates = [Replace(report, changes), Replace(totals_path, fresh, PERIOD, stale), Replace(states_path, states)]
    change_tables(spark, journal, updates)
    return spark.read.schema(changes.schema).parquet(report)


def refresh_account_months(spark: SparkSession, landed: DataFrame, table: str, path: str, totals_path: str) -> DataFrame:
    """Merge new landing files into the named transactions table at ``path``, refresh the totals, return what changed."""
    merge_landed(landed, path)
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return refresh_totals(spark, table, totals_path)


def repaired(quarantined: DataFrame, accounts: DataFrame) -> DataFrame:
    """Quarantined raw rows with code and date read tolerantly, and the checks that they still fail.

    Codes may differ in case and outer white space; dates may also read ``MM/dd/yyyy``
    or ``MMM d yyyy``. What cannot be read stays as it is, or NULL for a date.
    The raw values are kept as ``raw_code`` and ``raw_date``.
    """
    letters = "".join(schemas.CODES)
    code = F.translate(trim_space("tran_code"), letters.lower(), letters)
    mended = quarantined.select(
        "tran_id",
        "acct_id",
        F.when(code.isin(*schemas.CODES), code).otherwise(F.col("tran_code")).alias("tran_code"),
        parse_free_date("tran_date").cast("string").alias("tran_date"),
        "tran_amount",
        "src_file",
        F.col("tran_code").alias("raw_code"),
        F.col("tran_date").alias("raw_date"),
    )
    checked = failed_checks(mended, accounts)
    return checked.withColumn("tran_date", F.col("tran_date").cast("timestamp_ntz"))


def repair_quarantine(spark: SparkSession, quarantine: str, curated: str, accounts: DataFrame) -> DataFrame:
    """Move quarantined postings that can be repaired to the curated table; return all of them with their checks.

    Repaired rows are appended to the curated table in the same step that takes
    them out of the quarantine, so each arrives once. The others stay with their raw text.
    """
    journal = f"{quarantine.rstrip('/')}-journal"
    finish_changes(spark, journal)
    rows = repaired(spark.read.parquet(quarantine), accounts)
    outcome = f"{quarantine.rstrip('/')}-repairs"
    change_tables(spark, journal, [Replace(outcome, rows)])
    rows = spark.read.schema(rows.schema).parquet(outcome)
    good = with_date_parts(rows.where(F.size("reasons") == 0), "tran_date", PERIOD).select(*COPY_COLUMNS)
    left = rows.where(F.size("reasons") > 0).select(
        "tran_id", "acct_id", F.col("raw_code").alias("tran_code"), F.col("raw_date").alias("tran_date"), "tran_amount", "src_file", "reasons"
    )
    change_tables(spark, journal, [Append(curated, good, PERIOD), Replace(quarantine, left)])
    return rows.drop("raw_code", "raw_date")
