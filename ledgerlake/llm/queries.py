"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    best_fit_packing,
    filter_audit,
    line_dedup,
    mixing,
    ngram_join,
    piece_encoding,
    quality_classifier,
    quality_rules,
    sharding,
    token_alignment,
    toxicity,
)
from ledgerlake.llm.labelled import fold, labelled_texts
from ledgerlake.llm.ranks import numbered
from ledgerlake.llm.storage import stored
from ledgerlake.session import table_path

SHARDS = 24
TOXIC = 0.7
GOOD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _labelled_scores(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        (fold(folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.Model:
    """Fit on the labelled documents of two folds out of three."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    sample = labelled_texts(docs, labels, "toxic", fold(3) != 1, toxicity.Training.max_rows)
    return toxicity.trained(sample)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic; one fold of three is held out from training."""
    docs = documents(spark, sf_dir)
    return _labelled_scores(toxicity.scored(docs, toxicity_model(spark, docs, sf_dir)), 3, 1, TOXIC)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of good quality; one fold of five is held out from training."""
    docs, labels = documents(spark, sf_dir), spark.read.parquet(table_path(sf_dir, "labels"))
    sample = labelled_texts(docs, labels, "quality", fold(5) != 0, quality_classifier.Training.max_rows)
    return _labelled_scores(quality_classifier.scored(docs, quality_classifier.trained(sample)), 5, 0, GOOD)


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the measures of its text and whether the rule cascade keeps it."""
    return quality_rules.judged(documents(spark, sf_dir))


def repeated_line_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how many lines it had, how many repeat an earlier document's, and a digest of the rest."""
    reduced = line_dedup.without_repeated_lines(documents(spark, sf_dir), counts=True)
    return reduced.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of near-equal bytes.

    The k-d tree's dimensions, text size and text checksum, are the same for
    equal texts, so copies share a shard unless they would overfill it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, sf_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    rows = stored(rows, "shard-rows")
    shard = sharding.shard_expression(rows, SHARDS, ["text_crc32", "size"], "size", ["text_crc32", "doc_id"])
    placed = numbered(rows.withColumn("shard", shard), ["shard"], ["doc_id", "text_crc32"], "slot", rows.count())
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    pieces = best_fit_packing.tokenized_pieces(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))
    return best_fit_packing.packed(stored(pieces, "token-pieces"))


def piece_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as digests."""
    return piece_encoding.round_trip_digests(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of its word shingles and the smallest document that near-duplicate links reach."""
    return ngram_join.components(documents(spark, sf_dir))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's byte-level and piece tokens aligned, with how common its token pairs are in the corpus."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.alignments(documents(spark, sf_dir), *files)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes from every document so that its sources meet their weights."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "source", "text")
    return mixing.mixed(docs, SOURCE_WEIGHTS)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from every source, in each order in which they can run."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "source", "text")
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return filter_audit.interactions(filter_audit.failed_masks(docs), labels)
