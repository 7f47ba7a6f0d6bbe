"""Prepare a text corpus for training: filter, deduplicate and pack the documents of a folder.

``STAGES`` lists the steps in order. Each takes all documents that the step before
it kept and returns those that it keeps, with the same columns; the last returns
the places of all token pieces in training sequences. :func:`run` stores every
step's result as Parquet, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import best_fit_packing, line_dedup, ngram_join, quality_rules, queries, toxicity
from ledgerlake.llm.storage import stored
from ledgerlake.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; null and empty texts stay."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, docs, sf_dir), queries.TOXIC)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects, null and empty texts among them."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; all documents stay, and ``n_chars`` follows the text."""
    reduced = line_dedup.without_repeated_lines(docs)
    count = F.length("text").cast("long")
    return reduced.select(*[count.alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; texts without words all stay.

    Rows with the same id and different texts are judged one by one.
    """
    later = ngram_join.components(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("id"), "text_hash")
    same = (docs["doc_id"] == later["id"]) & (F.xxhash64(docs["text"]) == later["text_hash"])
    return docs.join(later, same, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and place them in training sequences."""
    pieces = best_fit_packing.tokenized_pieces(docs, queries.tokenizer_file("word_bpe_49k.json"))
    return best_fit_packing.packed(stored(pieces, "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
