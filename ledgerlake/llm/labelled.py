"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)).cast("int")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int, max_bytes: int = 250_000
) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` usable labelled documents, the same ones in every run.

    Rows are chosen by a hash of their id, so classes and lengths keep their shares. Texts of
    more than ``max_bytes`` are left out, so the sample's size is bounded whatever it holds.
    """
    chosen = (
        labels.where(usable & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    short = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    return short.join(F.broadcast(chosen), "doc_id").select("text", "label")
