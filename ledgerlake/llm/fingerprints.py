"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. For each of
``samples`` draws, every word gets gamma-distributed values that depend only on
the word and the draw, and the word with the smallest draw value is the sample.
Two fingerprints agree in a draw with a probability equal to the generalised
Jaccard similarity of their weighted words (sum of minima over sum of maxima).

Words are exploded next to the text they come from and only ``samples`` minima
per row and task are shuffled, so the shuffle is small and long texts are not
gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import ascii_lower, let, words_of

SAMPLES = 32
_BITS = 21


def weighted_words(text: Column) -> Column:
    """Array of (``term`` hash, ``weight``), one entry per different word; the weight is 1 + ln(occurrences)."""

    def runs(sorted_: Column) -> Column:
        firsts = F.filter(
            F.transform(sorted_, lambda h, i: F.when((i == 0) | (F.get(sorted_, i - 1) != h), i)),
            lambda i: i.isNotNull(),
        )
        return let(
            firsts,
            lambda at: F.transform(
                at,
                lambda p, j: F.struct(
                    F.get(sorted_, p).alias("term"),
                    (F.lit(1.0) + F.log((F.coalesce(F.get(at, j + 1), F.size(sorted_)) - p).cast("double"))).alias("weight"),
                ),
            ),
        )

    hashes = F.transform(words_of(ascii_lower(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w))
    return let(F.sort_array(hashes), runs)


def _uniforms(term: Column, draw: int) -> list[Column]:
    """Three independent uniform values between 0 and 1, taken from the bits of one hash."""
    bits = F.xxhash64(term, F.lit(draw))
    parts = [F.shiftrightunsigned(bits, 64 - _BITS), F.shiftrightunsigned(bits, 20), bits]
    return [(p.bitwiseAND(F.lit(2**_BITS - 1)).cast("double") + 0.5) * 2.0**-_BITS for p in parts]


def _draw_value(term: Column, log_weight: Column, draw: int) -> Column:
    """Logarithm of the draw value of a weighted term; the term with the smallest one is the sample."""
    u1, u2, shift = _uniforms(term, 2 * draw)
    u3, u4, _ = _uniforms(term, 2 * draw + 1)
    rate = -F.log(u1 * u2)
    scale = -F.log(u3 * u4)
    level = F.floor(log_weight / rate + shift)
    return F.log(scale) - rate * (level - shift + 1)


def fingerprinted(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Every row of ``docs`` with ``text`` replaced by ``fingerprint``, an array of ``samples`` integers.

    Equal texts get equal fingerprints. Null and empty texts, and texts of
    white space only, get all zeros. Repeated rows are returned as often as they occur.
    """
    others = [c for c in docs.columns if c != "text"]
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(others)]
    terms = docs.select(*keys, F.xxhash64("text").alias("_text"), F.posexplode_outer(weighted_words(F.col("text"))).alias("_at", "_t"))
    rows = terms.select(
        *[f"_key{i}" for i in range(len(others))],
        "_text",
        (F.coalesce("_at", F.lit(0)) == 0).cast("int").alias("_first"),
        F.col("_t.term").alias("_term"),
        F.log("_t.weight").alias("_log"),
    )
    least = [F.min(_draw_value(F.col("_term"), F.col("_log"), k)).alias(f"_m{k}") for k in range(samples)]
    grouped = rows.groupBy(*[f"_key{i}" for i in range(len(others))], "_text").agg(F.sum("_first").alias("_rows"), *least)
    value = [F.when(F.col(f"_m{k}").isNull(), F.lit(0)).otherwise(F.hash(f"_m{k}")) for k in range(samples)]
    return (
        grouped.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
        .select(*[F.col(f"_key{i}").alias(c) for i, c in enumerate(others)], F.array(*value).alias("fingerprint"))
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of draws in which two fingerprints agree: estimates the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as fixed-width hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
