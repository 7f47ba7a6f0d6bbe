"""Loading the raw feeds and their curated views for the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.curation import (
    curated_accounts,
    curated_backfill,
    curated_customers,
    curated_transactions,
)
from ledgerlake.sources.readers import read_raw_table


def raw(spark: SparkSession, source_dir: str, name: str, keep_source_file: bool = True) -> DataFrame:
    """One raw feed with its declared column types."""
    return read_raw_table(spark, source_dir, name, keep_source_file)


@dataclass
class Curated:
    """Lazy curated views of the three ledger tables."""

    transactions: DataFrame
    accounts: DataFrame
    customers: DataFrame


def curated(spark: SparkSession, source_dir: str) -> Curated:
    """The curated views as the curation jobs would write them, computed lazily from the raw feeds."""
    return Curated(
        transactions=curated_transactions(raw(spark, source_dir, "raw_transactions", False)),
        accounts=curated_accounts(raw(spark, source_dir, "raw_account", False)),
        customers=curated_customers(raw(spark, source_dir, "raw_customer", False)),
    )


def backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated backfill rows typed from the positional text columns."""
    return curated_backfill(raw(spark, source_dir, "raw_tran_files", False))
