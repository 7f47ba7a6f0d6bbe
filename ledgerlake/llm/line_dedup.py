"""Drop lines that repeat across documents.

A line's key is the line without outer ASCII white space and with A-Z in lower
case. A key of at least ``min_chars`` characters that occurs in at least
``min_documents`` documents keeps its lines only in the document with the
smallest id. Shorter lines, such as blank ones, always stay.

Only keys' hashes, document ids and line positions are shuffled to find the
repeats. Counts are combined before the shuffle. The repeated keys are stored before the
join that marks their lines: both of its sides are then plain shuffles, and adaptive
execution splits a very frequent line.

Null text counts as one empty line. Rows with the same ``doc_id`` are one
document for the counts, and each row's own lines are judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import SPACE_CHARACTERS, ascii_lower
from ledgerlake.llm.storage import stored

MIN_CHARS = 10


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACE_CHARACTERS)))


def dropped_positions(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = 2) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``text_hash`` and the sorted positions ``dropped`` (from 0)."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keyed = (
        lines.select("doc_id", "text_hash", "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "at", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))
    )
    if min_documents <= 2:
        # Two different ids are enough: no distinct count is needed.
        spread = keyed.groupBy("k1", "k2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        repeated = spread.where("first_id < last_id")
    else:
        by_doc = keyed.groupBy("k1", "k2", "doc_id").agg(F.lit(1).alias("one"))
        spread = by_doc.groupBy("k1", "k2").agg(F.min("doc_id").alias("first_id"), F.count("one").alias("documents"))
        repeated = spread.where(F.col("documents") >= min_documents)
    repeated = stored(repeated.select("k1", "k2", "first_id"), "repeated-lines")
    marked = keyed.join(repeated, ["k1", "k2"]).where("doc_id > first_id")
    return marked.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("dropped"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``: the runs between them, put together."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    runs = F.transform(
        ends,
        lambda end, i: F.slice(
            lines,
            F.when(i == 0, F.lit(1)).otherwise(F.get(dropped, i - 1) + 2),
            F.when(i == 0, end).otherwise(end - F.get(dropped, i - 1) - 1),
        ),
    )
    return F.flatten(runs)


def without_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = 2, counts: bool = False
) -> DataFrame:
    """All documents with ``text`` reduced; other columns stay as they are.

    With ``counts`` the lines before and the lines dropped follow as ``n_lines`` and ``n_dropped``, in place of
    columns that already have these names.
    """
    marks = dropped_positions(docs, min_chars, min_documents).alias("marks")
    own = docs.alias("own")
    text, dropped = F.col("own.text"), F.col("marks.dropped")
    same = (F.col("own.doc_id") == F.col("marks.doc_id")) & (F.xxhash64(text) == F.col("marks.text_hash"))
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    kept = F.when(dropped.isNull(), text).otherwise(F.array_join(_without(lines, dropped), "\n"))
    added = {"n_lines": F.size(lines), "n_dropped": F.when(dropped.isNull(), 0).otherwise(F.size(dropped))} if counts else {}
    columns = [kept.alias(c) if c == "text" else F.col(f"own.`{c}`") for c in docs.columns if c not in added]
    return own.join(marks, same, "left").select(*columns, *[n.cast("long").alias(name) for name, n in added.items()])
