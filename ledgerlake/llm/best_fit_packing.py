"""Pack tokenized documents into fixed-length training sequences, best fit first.

Documents are cut only when they exceed a sequence. All pieces are then packed
in rounds, longest first: every piece of one length looks for its successor,
the smallest gap that still holds it, all at once. Pieces that want the same
gaps are told apart by their rank among the pieces of their length; the gaps
shrink, and the next length follows. The result needs as many sequences as
best-fit decreasing run piece by piece.

Pieces of equal length are interchangeable, and so are gaps of equal size.
A round therefore moves runs of sequences, not single rows: the sweeps need only
the number of pieces per length, at most ``capacity`` numbers for any corpus.
The pieces themselves are ranked and placed on the executors.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.llm.ranks import numbered
from ledgerlake.llm.words import joined_values, text_slices

CAPACITY = 2048
END_OF_DOCUMENT = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Latin letters, then ASCII punctuation without the apostrophe: words that the
# tokenizer's pattern cuts between the two parts only.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
_WORD_END = "\x01"


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokens:
    """Token ids of text, word by word, from a tokenizer file whose tokens never span white space.

    A word's ids do not depend on its neighbours, so each different word is
    encoded once and remembered. Plain words are merged in bulk by their merge
    ranks; all other words go through the ``tokenizers`` library.
    """

    MAX_WORDS = 250_000

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        letters, ranks = byte_letters(), {}
        for token, rank in json.loads(tokenizer_json)["model"]["vocab"].items():
            body = token.removesuffix("</w>")
            if all(c in letters for c in body) and not token.startswith("<|"):
                ranks[bytes(letters[c] for c in body) + (_WORD_END.encode() if body != token else b"")] = rank
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[rank for token, rank in ranks.items() if len(token) > 1 and token.endswith(_WORD_END.encode())]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: Iterable[str]) -> None:
        plain, parts, counts = [], [], []
        for word in words:
            found = _PLAIN.fullmatch(word)
            if found and word:
                own = [p.lower() + _WORD_END for p in found.groups() if p]
                plain.append(word)
                parts += own
                counts.append(len(own))
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.known[word] = np.array(ids, "<u4").tobytes()
        if plain:
            ids = np.array(self.merges.encode_ordinary(" ".join(parts)), "<u4")
            ends = (np.flatnonzero(self.ends[ids]) + 1)[np.cumsum(counts) - 1].tolist()
            raw = ids.tobytes()
            for word, start, end in zip(plain, [0, *ends], ends, strict=False):
                self.known[word] = raw[4 * start : 4 * end]

    def of_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit numbers."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.MAX_WORDS:
            self.known.clear()
            new = words
        self._learn(new)
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as bytes like those of :meth:`of_words`."""
        words = pc.ascii_split_whitespace(pc.utf8_normalize(texts, "NFC"))
        return joined_values(words, lambda different: [pa.array(self.of_words(different), pa.binary())], [b""])[0]


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str) -> WordTokens:
    """Kept by the Python worker from task to task."""
    return WordTokens(tokenizer_json)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: its place in the document, length and checksum of its ids.

    Each document ends with one end-of-document id; null and empty texts have only that.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    kinds = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    )
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer.value)
        for batch in text_slices(batches):
            rows = []
            encoded = tokens.encode(pc.fill_null(batch.column("text"), ""))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded.to_pylist(), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=list(kinds.names)), kinds, preserve_index=False)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def packing_plan(pieces_per_length: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Rows (length, first rank, first sequence, offset): from that rank on, pieces go to consecutive sequences.

    The number of rows depends on ``capacity``, not on the number of pieces.
    """
    plan: list[tuple[int, int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: runs (first sequence, sequences)
    sizes, sequences = 0, 0  # bit g of sizes: there are gaps of size g

    def leave(size: int, first: int, count: int) -> None:
        nonlocal sizes
        if size and count:
            gaps[size].append((first, count))
            sizes |= 1 << size

    for length in sorted(pieces_per_length, reverse=True):
        rank, left = 0, pieces_per_length[length]
        while left and (fitting := sizes >> length):
            size = length + (fitting & -fitting).bit_length() - 1
            first, count = gaps[size].pop()
            used = min(count, left)
            plan.append((length, rank, first, capacity - size))
            leave(size - length, first, used)
            if count > used:
                gaps[size].append((first + used, count - used))
            elif not gaps[size]:
                sizes &= ~(1 << size)
            rank, left = rank + used, left - used
        each = capacity // length
        for count, times in ((left // each, each), (int(left % each > 0), left % each)):
            if count:
                for k in range(times):
                    plan.append((length, rank, sequences, k * length))
                    rank += count
                leave(capacity - times * length, sequences, count)
                sequences += count
    return plan


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces from :func:`tokenized_pieces`.

    ``pieces`` is read three times: pass a stored table. An empty table stays empty.
    """
    per_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(packing_plan(per_length, capacity)), "int64").reshape(-1, 4)
    keys = (plan[:, 0] << 48) + plan[:, 1]
    ranked = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_rank", sum(per_length.values()))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("_rank").to_numpy()
            row = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, side="right") - 1
            yield batch.assign(sequence_id=plan[row, 2] + rank - plan[row, 1], offset=plan[row, 3])

    return ranked.mapInPandas(place, f"{PIECES}, sequence_id long, offset long")
