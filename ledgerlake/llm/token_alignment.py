"""Align the tokens of two tokenizers and count which token pairs share text across a corpus.

Both token sequences of a text cover the same bytes. Every token points to the token,
of either sequence, that overlaps it and reaches farthest to the right. Following the
pointers ends at a token after which both sequences have a cut. All pointers are doubled
at once (each takes over its target's target) until none moves; tokens with the same last
token are a group.

The counts of token pairs come from the whole corpus but are needed for every document. Documents are
handled in blocks of a few megabytes of text. Neither tokenizer joins bytes across the start of a word, so a
block aligns each different word, with the white space before it, once. It lists its different pairs once; the lists
are counted over all blocks, and each block gets back the counts of its own pairs. So a pair that
nearly every document has is one row per block in the joins, not one per document.

Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.best_fit_packing import byte_letters
from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import text_slices

BLOCK_BYTES = 4_000_000
CUT = "\0"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
_BLOCKS = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<int>, times array<int>, pairs array<long>, documents array<int>"
)
# How byte-level BPE splits a text before merging, and words that every Unicode version splits alike.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PLAIN_WORD = re.compile("[ \n]?[!-~\u00a1-\u024f]+")
# A word starts at a blank or line feed after a visible character.
_WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
_SPACE_RUN = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}][ \n]"


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Per token, first all of A and then all of B, the offset at which its group ends.

    Both arguments are the increasing end offsets of tokens that cover the same bytes.
    """
    ends = np.concatenate([a_ends, b_ends])
    # The token of the other sequence that covers a token's last byte reaches farthest; of equals, B's token.
    other = np.concatenate([len(a_ends) + np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)])
    own = np.arange(len(ends))
    farther = (ends[other] > ends) | ((ends[other] == ends) & (own < len(a_ends)))
    successor = np.where(farther, other, own)
    while True:
        doubled = successor[successor]
        if np.array_equal(doubled, successor):
            return ends[successor]
        successor = doubled


def _flat(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists, and how many each list has."""
    sizes = np.fromiter(map(len, lists), "int64", len(lists))
    return np.fromiter(chain.from_iterable(lists), "int64", int(sizes.sum())), sizes


class Aligner:
    """Aligns words by a byte-level BPE tokenizer (A) and a piece model with byte fallback (B)."""

    WORDS_AT_ONCE = 10_000  # the library's result for a word is much larger than its ids

    def __init__(self, tokenizer_json: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark uses all cores
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters.get(c, 0) for c in token)
        self.a_sizes = np.array(list(map(len, self.a_bytes)))
        ranks = {self.a_bytes[i]: i for token, i in vocabulary.items()}
        self.merges = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("\n" in name for name in names):
            raise ValueError("pieces that hold line feeds are not supported")
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("\u2581", " ").encode()
            for i, name in enumerate(names)
        ]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))

    def _a_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of A per word: plain words are merged in one go, all others go through the tokenizer itself."""
        is_plain = [_PLAIN_WORD.fullmatch(word) is not None for word in words]
        plain = "".join(compress(words, is_plain))
        ids = self.merges.encode_ordinary(plain)
        sizes = np.fromiter((len(word.encode()) for word in compress(words, is_plain)), "int64")
        ends = (np.searchsorted(np.cumsum(self.a_sizes[ids]), np.cumsum(sizes)) + 1).tolist() if ids else []
        merged = (ids[start:end] for start, end in zip([0, *ends], ends, strict=False))
        others = [word for word, known in zip(words, is_plain, strict=True) if not known]
        encoded = (
            e.ids
            for start in range(0, len(others), self.WORDS_AT_ONCE)
            for e in self.tokenizer.encode_batch(others[start : start + self.WORDS_AT_ONCE], add_special_tokens=False)
        )
        return [next(merged if known else encoded) for known in is_plain]

    def _b_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of B per word. After a line feed a word has the pieces that it has inside a text."""
        fed = self.pieces.encode(["\n" + word for word in words], num_threads=1)
        return [ids[2:] for ids in fed]  # without the blank that the model adds, and the line feed

    def _bytes(self, a_ids: Sequence[int], b_ids: Sequence[int]) -> tuple[bytes, bytes]:
        return b"".join(map(self.a_bytes.__getitem__, a_ids)), b"".join(map(self.b_bytes.__getitem__, b_ids))

    def align(self, words: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Groups as text, each with a final semicolon; the numbers of A tokens, B tokens, groups and links; all links.

        The first two have one entry per word. A word that a tokenizer does not
        give back has no tokens and null for text.
        """
        a_ids, b_ids = self._a_ids(words), self._b_ids(words)
        (flat_a, n_a), (flat_b, n_b) = _flat(a_ids), _flat(b_ids)
        raw = "".join(words).encode()
        if self._bytes(flat_a.tolist(), flat_b.tolist()) != (raw, raw):
            for k, word in enumerate(words):
                if self._bytes(a_ids[k], b_ids[k]) != (word.encode(),) * 2:
                    a_ids[k] = b_ids[k] = []
            (flat_a, n_a), (flat_b, n_b) = _flat(a_ids), _flat(b_ids)
        if not len(flat_a):
            return pa.nulls(len(words), pa.string()), np.zeros((4, len(words)), "int64"), flat_a
        a_ends, b_ends = np.cumsum(self.a_sizes[flat_a]), np.cumsum(self.b_sizes[flat_b])
        group_end = group_ends(a_ends, b_ends)
        closes_a, closes_b = np.split(group_end == np.concatenate([a_ends, b_ends]), [len(a_ends)])
        cuts = b_ends[closes_b]
        # Between two neighbouring token ends of either sequence lies the overlap of one pair.
        ends = np.sort(np.concatenate([a_ends, b_ends[~closes_b]]), kind="stable")
        links = (flat_a[np.searchsorted(a_ends, ends)] << 32) + flat_b[np.searchsorted(b_ends, ends)]
        a_last = np.cumsum(n_a)
        word_ends = np.where(a_last > 0, a_ends[a_last - 1], 0)
        counts = [np.diff(np.searchsorted(at, word_ends, side="right"), prepend=0) for at in (cuts, ends)]
        # A group is written as its A tokens and then its B tokens, each with the mark that follows it.
        a_group, b_group = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        a_upto, b_upto = np.cumsum(np.bincount(a_group)), np.concatenate([[0], np.cumsum(np.bincount(b_group))])
        order = np.empty(len(group_end), "int64")
        order[np.arange(len(flat_a)) + b_upto[a_group]] = np.arange(len(flat_a))
        order[np.arange(len(flat_b)) + a_upto[b_group]] = np.arange(len(flat_a), len(group_end))
        marks = np.concatenate([np.where(closes_a, 1, 0), np.where(closes_b, 2, 0)])[order]
        numbers = pa.array(np.concatenate([flat_a, flat_b])[order]).cast(pa.string())
        tokens = pc.binary_join_element_wise(numbers, pa.array([",", "|", ";"]).take(pa.array(marks)), "")
        offsets = pa.array(np.concatenate([[0], np.cumsum(n_a + n_b)]), pa.int32())
        groups = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), "")
        return pc.if_else(pa.array(n_a > 0), groups, pa.scalar(None, pa.string())), np.array([n_a, n_b, *counts]), links


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """Kept by the Python worker from task to task."""
    return Aligner(tokenizer_json, model)


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text after a blank, cut at the starts of its words."""
    spaced = pc.binary_join_element_wise(" ", texts, "")
    cut = pc.replace_substring(pc.replace_substring(spaced, " ", f"{CUT} "), "\n", f"{CUT}\n")
    words = pc.split_pattern(cut, CUT)
    runs = pc.or_(pc.match_substring_regex(spaced, _SPACE_RUN), pc.match_substring(spaced, CUT))
    if pc.any(runs).as_py():
        slow = [_WORD_START.split(t) if r else None for t, r in zip(spaced.to_pylist(), runs.to_pylist(), strict=True)]
        words = pc.if_else(runs, pa.array(slow, pa.list_(pa.string())), words)
    return words


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ..., then those from starts[1], and so on: sizes[i] of each."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def aligned_block(aligner: Aligner, block: int, batch: pa.RecordBatch) -> pa.Table:
    """One row per document with its links as positions in the block's list of pairs, and one row with that list."""
    texts = pc.fill_null(batch.column("text"), "")
    lists = _words(texts)
    flat = lists.flatten()
    filled = pc.not_equal(flat, "")  # the cut before the first word leaves an empty one
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    first = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[offsets]
    coded = flat.filter(filled).dictionary_encode()
    word = coded.indices.to_numpy()
    groups, counts, links = aligner.align(coded.dictionary.to_pylist())

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype="int64")])[first])

    lost = groups.is_null().to_numpy(zero_copy_only=False)
    usable = (per_text(lost[word]) == 0) & pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
    n_a, n_b, n_groups, n_links = (np.where(usable, per_text(n[word]), 0) for n in counts)

    pairs, position = np.unique(links, return_inverse=True)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    used = usable[text_of_word]
    used_word, text_of_word = word[used], text_of_word[used]
    per_word = counts[3]
    own_links = position[_spans((np.cumsum(per_word) - per_word)[used_word], per_word[used_word])]
    keys, times = np.unique(np.repeat(text_of_word, per_word[used_word]) * max(len(pairs), 1) + own_links, return_counts=True)
    text_of_link, link = np.divmod(keys, max(len(pairs), 1))
    link_offsets = pa.array(np.searchsorted(text_of_link, np.arange(len(texts) + 1)), pa.int32())

    written = pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pc.fill_null(groups, "").take(coded.indices)), "")
    digests = [hashlib.sha256(g[:-1].encode()).hexdigest() if ok else "" for g, ok in zip(written.to_pylist(), usable.tolist(), strict=True)]
    rows = pa.table(
        {
            "block": pa.array([block] * len(texts), pa.int64()),
            "doc_id": batch.column("doc_id"),
            "n_a": pa.array(n_a, pa.int64()),
            "n_b": pa.array(n_b, pa.int64()),
            "n_groups": pa.array(n_groups, pa.int64()),
            "n_links": pa.array(n_links, pa.int64()),
            "groups_sha256": pa.array(digests, pa.string()),
            "links": pa.ListArray.from_arrays(link_offsets, pa.array(link, pa.int32())),
            "times": pa.ListArray.from_arrays(link_offsets, pa.array(times, pa.int32())),
            "pairs": pa.nulls(len(texts), pa.list_(pa.int64())),
            "documents": pa.nulls(len(texts), pa.list_(pa.int32())),
        }
    )
    documents = np.bincount(link, minlength=len(pairs))
    listed = {"block": [block], "pairs": pa.array([pairs], pa.list_(pa.int64())), "documents": pa.array([documents], pa.list_(pa.int32()))}
    return pa.concat_tables([rows, pa.table(listed)], promote_options="default")


def aligned_blocks(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """The rows of :func:`aligned_block` for all documents."""
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as tokenizer, open(model_path, "rb") as model:
        files = context.broadcast((tokenizer.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(text_slices(batches, BLOCK_BYTES)):
            yield from aligned_block(aligner, (task << 32) + k, batch).combine_chunks().to_batches()

    return docs.select("doc_id", "text").mapInArrow(align, _BLOCKS)


def _scored(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a block with the corpus-wide counts of its pairs."""
    size = counts.num_rows
    count, best = np.zeros(size, "int64"), np.zeros(size, "int64")
    at = counts["at"].to_numpy()
    count[at], best[at] = counts["count"].to_numpy(), counts["is_best"].to_numpy().astype("int64")
    documents = documents.combine_chunks()
    links, times = (documents[c].combine_chunks() for c in ("links", "times"))
    first = links.offsets.to_numpy() - links.offsets[0].as_py()
    link, times = links.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [np.concatenate([[0], np.cumsum(times * values[link])])[first] for values in (best, count)]
    plain = {c: documents[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    added = {name: pa.array(np.diff(s), pa.int64()) for name, s in zip(("n_best", "count_sum"), sums, strict=True)}
    return pa.table(plain | added | {"groups_sha256": documents["groups_sha256"]})


def alignments(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Per document its tokens, groups and linked token pairs, and how common the pairs are in the corpus.

    The count of a pair is the number of documents that hold it linked. ``n_best``
    counts the document's links whose pair is the most common one of its A token, ties included; ``count_sum``
    adds up the counts of all links. Repeated rows count as documents of their own.
    """
    blocks = stored(aligned_blocks(docs, tokenizer_path, model_path), "aligned-blocks")
    listed = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "entry"))
    listed = listed.select("block", "at", F.col("entry.pairs").alias("pair"), F.col("entry.documents").alias("documents"))
    counts = stored(listed.groupBy("pair").agg(F.sum("documents").alias("count")), "pair-counts")
    a_id = F.shiftright("pair", 32)
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("count").alias("highest"))
    marked = counts.withColumn("a_id", a_id).join(highest, "a_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    own = listed.select(F.col("block").alias("of_block"), "at", "pair").join(marked, "pair").drop("pair")
    rows = blocks.where("pairs is null").drop("pairs", "documents")
    return rows.groupBy("block").cogroup(own.groupBy("of_block")).applyInArrow(_scored, ALIGNED)
