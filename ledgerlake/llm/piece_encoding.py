"""Exact SentencePiece encoding and decoding for byte-pair (merge-type) models.

A merge-type model defines its tokens by merging the best-scored neighbours
again and again. The same tokens are found from left to right: take the longest
vocabulary piece that matches (all matches come from one Aho-Corasick pass),
keep it if merging its text together with the previous piece's text gives back
just these two pieces, else try the next shorter piece, and step back when none
fits. A bit field remembers the positions from which no encoding exists, so
nothing is tried twice.

Pieces never cross the start of a word, so each different word is encoded once
per Python worker and remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.llm.words import joined_values, text_slices

SPACE = "▁"
CUT = "\0"
_CHUNKS = re.compile(r" +[^ \n]*|[^ \n]+|\n")


def word_chunks(text: str) -> list[str]:
    """The parts of a text that are encoded on their own: words with the blanks before them, and line feeds."""
    return _CHUNKS.findall(text.replace(SPACE, " "))


class PieceCodec:
    """``pieces``: (text, score) of the normal pieces by id; ``byte_ids``: the id of each of the 256 byte pieces."""

    MAX_WORDS = 700_000

    def __init__(self, pieces: dict[int, tuple[str, float]], byte_ids: list[int]):
        import ahocorasick

        texts = {i: text.replace(SPACE, " ") for i, (text, _) in pieces.items()}
        if any("\n" in t or " " in t.lstrip(" ") for t in texts.values()):
            raise ValueError("pieces that span words are not supported")
        self.texts = texts
        self.ids = {text: i for i, text in texts.items()}
        self.scores = {texts[i]: score for i, (_, score) in pieces.items()}
        self.byte_ids = byte_ids
        self.bytes = {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.matches = ahocorasick.Automaton()
        self.longest: dict[str, str | None] = {}  # by beginning of a piece: the longest piece that it starts with
        for text in self.ids:
            self.matches.add_word(text, text)
            for n in range(1, len(text) + 1):
                part = text[:n]
                self.longest[part] = part if part in self.ids else self.longest.get(part[:-1])
        self.matches.make_automaton()
        self.shorter = {text: self.longest.get(text[:-1]) for text in self.ids}
        self.reach = max(map(len, self.ids), default=1)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[str, str]] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best score first, the leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their joint text is merged."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > self.MAX_WORDS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def match(self, text: str) -> str:
        """The longest piece at the start of ``text``, or its first character if no piece matches."""
        return self.longest.get(text[: self.matches.longest_prefix(text)]) or text[0]

    def split(self, text: str) -> list[str]:
        """The pieces of a word; characters outside the vocabulary stand alone."""
        found: list[str] = []
        last, at, dead, piece = None, 0, 0, self.match(text[: self.reach])
        pairs = self.pairs
        while True:
            while piece is not None:
                if not dead >> (at + len(piece)) & 1:
                    fits = last is None or pairs.get((last, piece))
                    if fits or fits is None and self.compatible(last, piece):
                        break
                piece = self.shorter.get(piece)
            if piece is None:
                dead |= 1 << at
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else None
                continue
            found.append(piece)
            at += len(piece)
            if at == len(text):
                return found
            last, piece = piece, self.match(text[at : at + self.reach])

    def word_ids(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return ids

    def _text_of(self, ids: list[int]) -> str:
        raw = b"".join(self.bytes[i] if i in self.bytes else self.texts[i].encode() for i in ids)
        return raw.decode("utf-8", "replace")

    def of_words(self, words: list[str]) -> list[tuple[str, str]]:
        """Per word its ids as decimal numbers joined by commas, and the text that they decode to."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.MAX_WORDS:
            self.known.clear()
            new = words
        for word in new:
            ids = self.word_ids(word)
            self.known[word] = ",".join(map(str, ids)), self._text_of(ids)
        return [self.known[w] for w in words]

    def encode(self, text: str) -> list[int]:
        return [i for word in word_chunks(" " + text) for i in self.word_ids(word)] if text else []

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the leading blank that encoding adds."""
        return self._text_of(ids).removeprefix(" ")

    def round_trips(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Per text its ids as decimal numbers joined by commas, and the text that these ids decode to."""
        spaced = pc.binary_join_element_wise(" ", pc.replace_substring(texts, SPACE, " "), "")
        spaced = pc.if_else(pc.equal(texts, ""), "", spaced)
        # A cut before every word and around every line feed; runs of blanks need the slower pattern.
        cut = pc.replace_substring(pc.replace_substring(spaced, "\n", f"{CUT}\n{CUT}"), " ", f"{CUT} ")
        words = pc.split_pattern(cut, CUT)
        runs = pc.or_(pc.match_substring(spaced, "  "), pc.match_substring(spaced, CUT))
        if pc.any(runs).as_py():
            slow = [_CHUNKS.findall(t) if r else None for t, r in zip(spaced.to_pylist(), runs.to_pylist(), strict=True)]
            words = pc.if_else(runs, pa.array(slow, pa.list_(pa.string())), words)

        def coded(different: list[str]) -> list[pa.Array]:
            known = self.of_words(different)
            return [pa.array([k[i] for k in known], pa.string()) for i in (0, 1)]

        ids, back = joined_values(words, coded, [",", ""])
        return ids, pc.replace_substring_regex(back, "^ ", "", max_replacements=1)


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model file's content, kept by the Python worker from task to task."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model)
    ids = range(vocabulary.get_piece_size())
    plain = [i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
    return PieceCodec(
        {i: (vocabulary.id_to_piece(i), vocabulary.get_score(i)) for i in plain},
        [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
    )


def _shared_model(docs: DataFrame, model_path: str):
    with open(model_path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document its ``doc_id`` and ``ids``. Null and empty texts have no ids."""
    model = _shared_model(docs, model_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [own.encode(t or "") for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``doc_id`` and ``ids`` the text; null ids give an empty text."""
    model = _shared_model(tokens, model_path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model.value)
        for batch in batches:
            texts = [own.decode([] if ids is None else list(ids)) for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    return tokens.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every document; return the number of ids and SHA-256 digests of ids and decoded text."""
    model = _shared_model(docs, model_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        sha = lambda texts: [hashlib.sha256(t.encode()).hexdigest() for t in texts.to_pylist()]
        for batch in text_slices(batches):
            ids, back = own.round_trips(pc.fill_null(batch.column("text"), ""))
            count = pc.if_else(pc.equal(ids, ""), 0, pc.add(pc.count_substring(ids, ","), 1))
            columns = [batch.column("doc_id"), count.cast(pa.int64()), pa.array(sha(ids)), pa.array(sha(back))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
