"""Mix sources to target weights: how often each document is taken so that every source gives its share of words.

Among all ways to reach the targets, entropy balancing picks the one closest to
taking every document once. Its solution has one multiplier per source: a document
of ``size`` words is taken ``rate`` times, where ``rate / (most - rate)`` is the
odds of taking it once, tilted by ``exp(multiplier * size)``. The multipliers solve
a convex problem, one equation per source, by Newton steps. Every step adds up the
words and their slope over the whole corpus on the executors; only the multipliers,
one number per source that weights are set for, are on the driver.

Documents of one source and size have the same rate. Their copies are rounded from
the largest size to the smallest, and what rounding adds or leaves is carried on, so
a source misses its target by about its smallest document.

Null text has no words. Documents without words are never taken. Repeated rows are
documents of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import SPACE
from ledgerlake.llm.ranks import numbered
from ledgerlake.llm.storage import stored

MOST_COPIES = 3
CLOSE_ENOUGH = 1e-4
MOST_STEPS = 60
STEEPEST = 600.0  # exp() of more would overflow


def shared_out(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Split the sum of ``sizes`` by weight; no part exceeds ``most`` times its size, the others share the excess."""
    targets = [0.0] * len(sizes)
    open_parts, left = list(range(len(sizes))), float(sum(sizes))
    while open_parts:
        unit = left / sum(weights[i] for i in open_parts)
        full = [i for i in open_parts if weights[i] * unit > most * sizes[i]]
        for i in full or open_parts:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_parts = [i for i in open_parts if i not in full] if full else []
    return targets


def _rate(multiplier, tilt, most: int):
    odds = F.exp(F.greatest(F.least(multiplier * tilt, F.lit(STEEPEST)), F.lit(-STEEPEST)))
    return odds * most / (odds + (most - 1))


def multipliers(classes: DataFrame, targets: Sequence[float], most: int = MOST_COPIES) -> DataFrame:
    """(``source_no``, ``target``, ``scale``, ``multiplier``) that make every source's expected words meet its target.

    ``classes`` has ``source_no`` (from 0), ``size`` and ``documents``, one row per
    source and size. A Newton step that leaves the interval known to hold the
    solution is replaced by halving it.
    """
    spark, count = classes.sparkSession, len(targets)
    goal = np.array(targets, dtype=float)
    words = F.col("size") * F.col("documents")
    moments = classes.groupBy("source_no").agg(F.sum(words).alias("words"), F.sum(words.cast("double") * F.col("size")).alias("square"))
    scale = np.ones(count)
    for row in moments.collect():
        scale[row["source_no"]] = row["square"] / row["words"] if row["words"] else 1.0
    at, low, high = np.zeros(count), np.full(count, -np.inf), np.full(count, np.inf)

    def table() -> DataFrame:
        rows = [(i, float(goal[i]), float(scale[i]), float(at[i])) for i in range(count)]
        return spark.createDataFrame(rows, "source_no int, target double, scale double, multiplier double")

    for _ in range(MOST_STEPS):
        tilt = F.col("size") / F.col("scale")
        rated = classes.join(table(), "source_no").select("source_no", words.alias("words"), tilt.alias("tilt"), _rate(F.col("multiplier"), tilt, most).alias("rate"))
        slope = F.col("words") * F.col("tilt") * F.col("rate") * (1 - F.col("rate") / most)
        sums = rated.groupBy("source_no").agg(F.sum(F.col("words") * F.col("rate")).alias("value"), F.sum(slope).alias("slope"))
        value, steep = np.zeros(count), np.zeros(count)
        for row in sums.collect():
            value[row["source_no"]], steep[row["source_no"]] = row["value"], row["slope"]
        over = value - goal
        off = np.abs(over) > CLOSE_ENOUGH * goal
        if not off.any():
            break
        high, low = np.where(over > 0, np.minimum(high, at), high), np.where(over < 0, np.maximum(low, at), low)
        # Where one side is still open, a step may at most double the distance from zero.
        floor = np.where(np.isinf(low), -2 * np.abs(at) - 4, low)
        ceiling = np.where(np.isinf(high), 2 * np.abs(at) + 4, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            newton = at - over / steep
        inside = (newton > floor) & (newton < ceiling)
        one_sided = np.isinf(low) | np.isinf(high)
        fallback = np.where(one_sided, np.where(over > 0, floor, ceiling), (floor + ceiling) / 2)
        at = np.where(off, np.where(inside, newton, fallback), at)
    return table()


def rounded_copies(classes: pd.DataFrame, most: int = MOST_COPIES) -> pd.DataFrame:
    """Add ``copies``, the whole number of copies of all documents of a size, to the classes of one source."""
    classes = classes.sort_values("size", ascending=False, ignore_index=True)
    expected = classes["size"] * classes["documents"] * classes["rate"]
    carried = float(classes["target"].iloc[0] - expected.sum())
    copies = []
    for size, documents, words in zip(classes["size"].tolist(), classes["documents"].tolist(), expected.tolist(), strict=True):
        carried += words
        own = min(max(round(carried / size), 0), most * documents) if size else 0
        carried -= own * size
        copies.append(own)
    return classes.assign(copies=copies)[["source_no", "size", "documents", "copies"]]


def mixed(docs: DataFrame, weights: Sequence[float], most: int = MOST_COPIES) -> DataFrame:
    """Per document ``doc_id``, ``source``, ``size`` in words, its source's size and target, and the words ``taken``.

    Sources are ordered by code point, null last, and take ``weights`` in turn.
    ``taken`` is a multiple of ``size``, at most ``most`` times. Two runs agree.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"[^{SPACE}]+")).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = shared_out(sizes, [weights[i % len(weights)] for i in range(len(found))], most)
    sources = spark.createDataFrame(
        [(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(found, targets, strict=True))],
        "source_no int, name string, source_size long, target double",
    )
    known = sized.join(sources, sized["source"].eqNullSafe(sources["name"])).drop("name")
    classes = stored(known.groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("documents")), "document-classes")
    rate = _rate(F.col("multiplier"), F.col("size") / F.col("scale"), most)
    rated = classes.join(multipliers(classes, targets, most), "source_no").select(*classes.columns, "target", rate.alias("rate"))
    copies = rated.groupBy("source_no").applyInPandas(
        lambda own: rounded_copies(own, most), "source_no int, size long, documents long, copies long"
    )
    copies = stored(copies, "document-copies")
    placed = numbered(known, ["source_no", "size"], ["doc_id"], "place", sum(r["rows"] for r in found))
    extra = (F.col("place") < F.col("copies") % F.col("documents")).cast("long")
    each = F.expr("copies div documents") + extra
    return placed.join(copies, ["source_no", "size"]).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * each).alias("taken")
    )
