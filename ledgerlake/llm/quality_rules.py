"""Rule-based quality filter: a cascade that runs cheap, often-rejecting rules first.

All measures are built-in column expressions over the whole text. A document
is rejected as soon as one rule rejects it, so later rules cost nothing for
it. :func:`ordered_rules` measures each rule on a sample and sorts the rules by
rejected documents per second; the order changes the cost, never the verdict.

Null and empty texts have no words and are rejected for their length.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import SPACE, let, words_of

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
STUTTER = 5  # equal words in a row


@dataclass(frozen=True)
class Rule:
    """``rejects(text, measures)`` is true for documents that fail the rule."""

    name: str
    rejects: Callable[[Column, Column], Column]


def stutters(text: Column) -> Column:
    """How often a word comes at least ``STUTTER`` times in a row."""

    def runs(words: Column) -> Column:
        def reaches(word: Column, i: Column) -> Column:
            same = F.lit(True)
            for back in range(STUTTER - 1, 0, -1):  # the nearest word is compared first
                same = F.when(F.coalesce(F.get(words, i - back) == word, F.lit(False)), same).otherwise(F.lit(False))
            return same & ~F.coalesce(F.get(words, i - STUTTER) == word, F.lit(False))

        return F.size(F.filter(words, reaches))

    return let(words_of(text), runs)


# Shares are per word, so they hold for a text of any length.
RULES: tuple[Rule, ...] = (
    Rule("symbols", lambda text, m: m["n_symbols"] * 10 > m["n_words"]),
    Rule("repeated_lines", lambda text, m: m["n_dup_lines"] * 10 > m["n_lines"] * 6),
    Rule("word_length", lambda text, m: (m["word_chars"] < m["n_words"] * 2) | (m["word_chars"] > m["n_words"] * 15)),
    Rule("stuttering", lambda text, m: stutters(text) * 20 > m["n_words"]),
    Rule("exclamations", lambda text, m: F.regexp_count(text, F.lit("!")) * 10 > m["n_words"]),
    Rule("capitals", lambda text, m: F.regexp_count(text, F.lit(r"\p{Lu}")) * 10 > m["word_chars"] * 3),
    Rule("few_letters", lambda text, m: F.regexp_count(text, F.lit(r"\p{L}")) * 10 < m["word_chars"] * 6),
)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""
    count = F.size(words)
    windows = F.transform(F.sequence(F.lit(1), count - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def starts(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda x: x["at"]))

        # Each start adds the words that the window before it has not covered yet.
        return F.aggregate(
            let(placed, starts),
            F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda a, at: F.struct((a["words"] + F.least(F.lit(WINDOW), at - a["last"])).alias("words"), at.alias("last")),
            lambda a: a["words"],
        )

    def repeated(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    return F.when(count < WINDOW + 1, F.lit(0)).otherwise(let(windows, repeated))


def repeated_words(text: Column) -> Column:
    """Words of a text inside windows of eight words that occur at least twice in it."""
    return let(words_of(text), _repeated_words)


def text_measures(text: Column, repeats: bool = True) -> Column:
    """Struct of counts over the whole text: words, their characters, symbols, lines, repeated lines and words.

    Without ``repeats`` the costly count of repeated words is left out.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def measured(words: Column) -> Column:
        return let(
            lines,
            lambda spoken: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size(spoken) - F.size(F.array_distinct(spoken))).cast("long").alias("n_dup_lines"),
                F.size(spoken).cast("long").alias("n_lines"),
                *([_repeated_words(words).cast("long").alias("n_repeat_words")] if repeats else []),
            ),
        )

    return let(words_of(text), measured)


# In a cascade that only filters, repeated passages are one more rule, measured when its turn comes.
PASSAGES = Rule("repeated_passages", lambda text, m: repeated_words(text) * 100 > m["n_words"] * MAX_REPEATED_PERCENT)


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_PERCENT)


def ordered_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejected sample documents per second of evaluation, best first.

    One small job per rule runs over about ``sample_rows`` cached documents.
    """
    rows = docs.count()
    if rows == 0:
        return list(rules)
    text = F.coalesce("text", F.lit(""))
    sampled = docs.select(text.alias("text")).sample(min(1.0, sample_rows / rows), seed=7)
    sample = sampled.select("text", text_measures(F.col("text")).alias("m")).persist()
    try:
        sample.count()

        def measured(rejects: Column) -> tuple[int, float]:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            return rejected, time.perf_counter() - began

        measured(F.lit(False))
        floor = measured(F.lit(False))[1]
        yields = {}
        for rule in rules:
            rejected, seconds = measured(rule.rejects(F.col("text"), F.col("m")))
            yields[rule.name] = rejected / max(seconds - floor, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -yields[rule.name])


def passes(text: Column, measures: Column, rules: Sequence[Rule]) -> Column:
    """True when no rule rejects; evaluation stops at the first rejection."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(F.coalesce(text, F.lit("")), measures), F.lit(False)).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per document its id, the measures, ``base_failed`` and ``kept``. Repeated rows are judged one by one."""
    order = ordered_rules(docs) if rules is None else rules
    m = F.col("m")
    return docs.select("doc_id", "text", text_measures(F.col("text")).alias("m")).select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"),
        F.when(base_failed(m), F.lit(False)).otherwise(passes(F.col("text"), m, order)).alias("kept"),
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The documents that :func:`judged` keeps, with all their columns; short ones are dropped by their words alone."""
    rules = [*RULES, PASSAGES] if rules is None else [*rules, PASSAGES]
    order = ordered_rules(docs, rules)
    text = F.col("text")
    passed = let(text_measures(text, repeats=False), lambda m: passes(text, m, order))
    return docs.where(F.when(F.size(words_of(text)) < MIN_WORDS, F.lit(False)).otherwise(passed))
