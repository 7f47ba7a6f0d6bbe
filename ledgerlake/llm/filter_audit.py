"""How text filters interact: what every filter removes in every order in which they can run.

A document is described by its mask, the set of filters that it fails. The mask
alone decides where each order removes it. So every mask has one big integer with
a 64-bit field per order and step, 1 where a document with that mask is removed,
and one more field that counts documents. The integers of a part's documents are
added up, and the fields of the sum are the removals of all orders at once: no
field can overflow before 2**64 documents. All other counts follow from them.

Masks are counted by Spark first, so a part of any size is a few rows when its
integers are added.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import let, words_of
from ledgerlake.llm.storage import stored

FIELD_BYTES = 8
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)

# The filters on text alone, in the order of their letters.
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
MARKUP = "[#$%&*|]"
FILTERS = "ABCDE"  # short, repetitive, shouting, markup, copy


def text_mask(text: Column) -> Column:
    """The filters that a text fails by itself: too short, repetitive, too many capitals, markup characters."""
    whole = F.coalesce(text, F.lit(""))

    def mask(words: Column) -> Column:
        fails = [
            F.size(words) < MIN_WORDS,
            F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
            F.regexp_count(whole, F.lit("[A-Z]")) * 100 > F.length(whole) * MAX_CAPITAL_PERCENT,
            whole.rlike(MARKUP),
        ]
        return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))

    return let(words_of(text), mask)


def failed_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source, empty for null) and ``mask``: bit i is set if filter i of ``FILTERS`` fails.

    The last filter fails for texts that a smaller ``doc_id`` has too, wherever
    that document is. Null text is empty text; a null ``doc_id`` is the smallest;
    rows that repeat a ``doc_id`` are not copies of each other.
    """
    rows = docs.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        text_mask(F.col("text")).alias("own"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    )
    rows = stored(rows, "filter-masks")
    # Joined on text and id together, so a text with many copies is spread over the tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.when(F.col("is_first").isNull(), F.lit(1 << len(FILTERS) - 1)).otherwise(0)
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("own") + copy).alias("mask"))


@lru_cache(maxsize=4)
def outcomes(filters: str) -> tuple[list[str], list[int]]:
    """All orders of ``filters``, and for every mask the integer whose fields tell where each order removes it."""
    orders = ["".join(order) for order in permutations(filters)]
    steps = len(filters)
    packed = []
    for mask in range(1 << steps):
        fields = np.zeros(len(orders) * steps + 1, "<u8")
        fields[-1] = 1
        for i, order in enumerate(orders):
            failed = [k for k, letter in enumerate(order) if mask >> filters.index(letter) & 1]
            if failed:
                fields[i * steps + failed[0]] = 1
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return orders, packed


def unpacked(masks: Iterable[int], documents: Iterable[int], filters: str) -> tuple[np.ndarray, int]:
    """Removals by order and step, and the number of documents, of so many documents per mask."""
    orders, packed = outcomes(filters)
    total = sum(packed[mask] * int(n) for mask, n in zip(masks, documents, strict=True))
    fields = np.frombuffer(total.to_bytes(FIELD_BYTES * (len(orders) * len(filters) + 1), "little"), "<u8").astype("int64")
    return fields[:-1].reshape(len(orders), len(filters)), int(fields[-1])


def report(part: str, counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """One row per order and step from rows of ``mask``, ``good``, ``toxic`` and ``documents`` of one part."""
    orders, _ = outcomes(filters)

    def removals(rows: pd.DataFrame) -> tuple[np.ndarray, int]:
        return unpacked(rows["mask"], rows["documents"], filters)

    removed, documents = removals(counts)
    good, toxic = (removals(counts[counts[label]])[0] for label in ("good", "toxic"))
    at = np.array([[filters.index(letter) for letter in order] for order in orders])
    first, last = np.zeros(len(filters), "int64"), np.zeros(len(filters), "int64")
    first[at[:, 0]], last[at[:, -1]] = removed[:, 0], removed[:, -1]  # the same in all orders that begin or end so
    columns = {
        "kept": documents - np.cumsum(removed, axis=1),
        "removed": removed,
        "redundant": first[at] - removed,
        "unique_fails": last[at],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": np.array([removed[at == i].sum() for i in range(len(filters))])[at],
    }
    return pd.DataFrame(
        {
            "part": part,
            "filter_order": np.repeat(orders, len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1, dtype="int32"), len(orders)),
        }
        | {name: values.ravel() for name, values in columns.items()}
    )


def interactions(masks: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed, and removed already by an earlier filter.

    ``masks`` has ``doc_id``, ``part`` and ``mask``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``, where 1 marks good and toxic documents. Documents
    without a label count as neither; a repeated label counts once. No documents
    give no rows.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    known = masks.join(marks, "doc_id", "left").select(
        "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    )
    counts = known.groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("documents"))
    return counts.groupBy("part").applyInPandas(lambda key, rows: report(key[0], rows, filters), REPORT)
