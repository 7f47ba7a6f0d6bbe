"""Quality classifier: supervised embeddings of hashed words and character n-grams.

Every word, character n-gram and immediately repeated word of a text points to a
learned vector. Their average goes through a softmax over the two labels. The
vectors are trained by stochastic gradient descent in numpy on a bounded sample of
labelled documents.

The average is linear, so a trained model scores a text as the mean of one number
per n-gram. Scoring therefore reads each text once, in array operations, in its
whole length. Null and empty texts get the score of the model without any n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.llm.hashing import HashedWords
from ledgerlake.llm.words import text_slices

BITS = 16
REPEATED = 0  # the bucket of a word that equals the word before it
SLICE_BYTES = 1_000_000


@dataclass(frozen=True)
class Training:
    """``max_rows`` bounds the labelled sample that is sent to the driver, as bucket counts of 256 KB a row at most."""

    max_rows: int = 3000
    dimensions: int = 8
    epochs: int = 6
    rate: float = 0.5
    seed: int = 11


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all texts, and the text that each belongs to."""
    words = HashedWords(texts, lower=False)
    hashes, owner = words.hashes, words.text_of_word()
    own = (hashes >> np.uint64(64 - BITS)).astype("int64")
    own[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])] = REPEATED
    data = words.data.astype("uint32")
    grams, owners = [own], [owner]
    text_of_byte = np.repeat(np.arange(len(texts), dtype="int64"), np.diff(words.text_starts))
    for size in (2, 4):
        count = max(len(data) - size + 1, 0)
        joint = np.full(count, size, "uint32")
        for k in range(size):
            joint = (joint * np.uint32(0x01000193)) ^ data[k : k + count]
        inside = text_of_byte[:count] == text_of_byte[size - 1 : size - 1 + count]
        grams.append(((joint * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype("int64")[inside])
        owners.append(text_of_byte[:count][inside])
    return np.concatenate(grams), np.concatenate(owners)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per labelled text its label and the counts of its buckets, as bytes."""
    for batch in text_slices(batches, SLICE_BYTES):
        ids, owner = buckets(pc.fill_null(batch.column("text"), ""))
        pairs, times = np.unique(owner << BITS | ids, return_counts=True)
        edges = np.searchsorted(pairs, np.arange(batch.num_rows + 1) << BITS)
        own, times = (pairs & (1 << BITS) - 1).astype("<u2"), times.astype("<f4")
        rows = [(own[a:b].tobytes(), times[a:b].tobytes()) for a, b in zip(edges, edges[1:], strict=False)]
        columns = [batch.column("label"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["label", "ids", "times"])


@dataclass(frozen=True)
class Model:
    """``weights``: what each bucket adds to the log-odds of label 1 when it is all of a text; ``bias`` for no text."""

    weights: np.ndarray
    bias: float


def trained(sample: DataFrame, settings: Training = Training()) -> Model:
    """Fit on rows of ``text`` and ``label`` (0 or 1). With no rows every text scores 0.5."""
    table = sample.mapInArrow(_counts, "label int, ids binary, times binary").toArrow()
    labels = table["label"].to_numpy()
    rows = []
    for ids, times in zip(table["ids"], table["times"], strict=True):
        share = np.frombuffer(times.as_buffer() or b"", "<f4")
        rows.append((np.frombuffer(ids.as_buffer() or b"", "<u2").astype("int64"), share / max(share.sum(), 1)))
    random = np.random.default_rng(settings.seed)
    vectors = random.uniform(-1, 1, (1 << BITS, settings.dimensions)).astype("f4") / settings.dimensions
    output, bias = np.zeros((settings.dimensions, 2), "f4"), np.zeros(2, "f4")
    steps, step = max(settings.epochs * len(rows), 1), 0
    for _ in range(settings.epochs):
        for i in random.permutation(len(rows)):
            rate = settings.rate * (1 - step / steps)
            step += 1
            ids, share = rows[i]
            hidden = share @ vectors[ids]
            odds = hidden @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
            # Large shares would overshoot, small ones would hardly move: step by the root of the share.
            vectors[ids] -= rate * np.outer(np.sqrt(share), back)
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype("f4"), float(bias[1] - bias[0]))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in text_slices(batches, SLICE_BYTES):
            ids, owner = buckets(pc.fill_null(batch.column("text"), ""))
            total = np.bincount(owner, own.weights[ids], batch.num_rows)
            odds = total / np.maximum(np.bincount(owner, minlength=batch.num_rows), 1) + own.bias
            result = pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), result], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
