"""Toxicity filter trained by weak supervision.

Insults come as fixed words and as many words with one stem. Voters are mined
from a bounded sample of labelled documents: lexicon voters (whole words) and
pattern voters (word beginnings of four to eight bytes) that are significantly
more frequent in toxic documents. A generative model then estimates, by
expectation maximisation and without the labels, how often each voter speaks up in
toxic and in clean documents. Voters that say the same in nearly all documents are
correlated and share one vote. The model's posterior labels train a linear
classifier over the voters' terms, which scores every document in its whole length.

Null and empty texts contain no terms and get the classifier's lowest score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.llm.hashing import HashedWords, shingles
from ledgerlake.llm.words import text_slices

BEGINNINGS = (4, 5, 6, 7, 8)
SLICE_BYTES = 1_000_000
LEAST_RATIO = 20  # how much more often than in clean texts a voter's term occurs in toxic ones
# Punctuation around a word: " ' ( ) , . : ; ! ? [ ]
_MARKS = np.zeros(256, bool)
_MARKS[list(b"\"'(),.:;!?[]")] = True


@dataclass(frozen=True)
class Training:
    """``max_rows`` bounds the labelled sample."""

    max_rows: int = 5000
    iterations: int = 30


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text that each belongs to."""
    words = HashedWords(texts, lower=True)
    starts, ends, owner = words.starts, words.ends.copy(), words.text_of_word()
    for _ in range(2):
        ends -= (ends - starts > 1) & _MARKS[words.data[ends - 1]]
    found, owners = [words.hashed(starts, ends)], [owner]
    for size in BEGINNINGS:
        long_ = ends - starts > size
        found.append(words.hashed(starts[long_], starts[long_] + size) + np.uint64(size))
        owners.append(owner[long_])
    return np.concatenate(found), np.concatenate(owners)


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per labelled text its label, its distinct terms as bytes and two samples of its shingles."""
    for batch in text_slices(batches, SLICE_BYTES):
        texts = pc.fill_null(batch.column("text"), "")
        found, owner = terms(texts)
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(batch.num_rows + 1))
        found = found[order]
        sets = [np.unique(found[a:b]).tobytes() for a, b in zip(edges, edges[1:], strict=False)]
        parts = shingles(HashedWords(texts, lower=True))
        ends = [[int(s[0] >> np.uint64(1)), int(s[-1] >> np.uint64(1))] if len(s) else [0, 0] for s in parts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(sets, pa.binary()), *[pa.array([e[i] for e in ends], pa.int64()) for i in (0, 1)]],
            ["label", "terms", "low", "high"],
        )


@dataclass(frozen=True)
class Model:
    """Sorted term hashes with their weights; a text's log-odds are the bias and the weights of its distinct terms."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _voters(sets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """All terms clearly tied to toxic texts, by a likelihood-ratio test that allows for the number of terms."""
    every, position = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(toxic, [len(s) for s in sets])
    yes, no = (np.bincount(position[owner == k], minlength=len(every)).astype(float) for k in (1, 0))
    share = toxic.mean()
    both = yes + no
    gain = 2 * (yes * np.log(np.maximum(yes, 1e-9) / (both * share)) + no * np.log(np.maximum(no, 1e-9) / (both * (1 - share))))
    good = np.flatnonzero((yes > LEAST_RATIO * no * share / (1 - share)) & (gain > 2 * np.log(len(every)) + 8))
    return every[good]


def _posterior(votes: np.ndarray, iterations: int) -> np.ndarray:
    """The probability that each text is toxic, from the votes alone."""
    # Voters that agree almost always count as one: each weighs one over the number of its doubles.
    centred = votes - votes.mean(0)
    scale = np.sqrt((centred**2).sum(0)) + 1e-9
    weight = 1 / np.maximum(((centred.T @ centred) / np.outer(scale, scale) > 0.8).sum(1), 1)
    # A voter without its term abstains; one more voter speaks for clean where nobody else speaks.
    quiet = ~votes.any(1)
    belief = np.where(quiet, 0.05, 0.9)
    for _ in range(iterations):
        prior = np.clip(belief.mean(), 0.001, 0.999)
        speaks = [(share @ votes + 0.01) / (share.sum() + 1) for share in (belief, 1 - belief)]
        silent = [(share @ quiet + 0.01) / (share.sum() + 1) for share in (belief, 1 - belief)]
        # Mined voters are that much rarer in clean texts; without this the classes could settle on two kinds of insult.
        ratio = np.maximum(speaks[0] / speaks[1], LEAST_RATIO)
        heard = votes @ (weight * np.log(ratio)) - quiet * np.log(max(silent[1] / silent[0], LEAST_RATIO))
        belief = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + heard, -30, 30)))
    return belief


def trained(sample: DataFrame, settings: Training = Training()) -> Model:
    """Fit on rows of ``text`` and ``label`` (1: toxic). Without toxic and clean rows nothing counts as toxic."""
    table = sample.mapInArrow(_term_sets, "label int, terms binary, low long, high long").toPandas()
    # Near copies would make their chance words look like insults: keep one of each group.
    table = table.drop_duplicates("low").drop_duplicates("high")
    sets = [np.frombuffer(t, "uint64") for t in table["terms"]]
    toxic = (table["label"] == 1).to_numpy()
    nothing = Model(np.zeros(0, "uint64"), np.zeros(0), -4.0)
    if not 0 < toxic.sum() < len(toxic):
        return nothing
    voters = _voters(sets, toxic)
    if not len(voters):
        return nothing
    votes = np.array([np.isin(voters, s, assume_unique=True) for s in sets], float)
    belief = _posterior(votes, settings.iterations)
    weights, bias = np.zeros(len(voters)), -2.0
    rate = 4 / (1 + (votes.sum(1) ** 2).mean() ** 0.5)
    for _ in range(400):
        error = 1 / (1 + np.exp(-(votes @ weights + bias))) - belief
        # A term's step is its mean error over the texts that contain it, so rare terms learn too.
        weights -= rate * (error @ votes / (votes.sum(0) + 1) + 0.001 * weights)
        bias -= rate * error.mean()
    return Model(voters, weights, float(bias))


def text_scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability that each text is toxic."""
    found, owner = terms(texts)
    odds = np.full(len(texts), model.bias)
    if len(model.terms):
        listed = np.zeros(1 << 16, bool)
        listed[model.terms >> np.uint64(48)] = True
        maybe = listed[found >> np.uint64(48)]
        found, owner = found[maybe], owner[maybe]
        at = np.minimum(np.searchsorted(model.terms, found), len(model.terms) - 1)
        hit = model.terms[at] == found
        distinct = np.unique(owner[hit] * len(model.terms) + at[hit])
        odds += np.bincount(distinct // len(model.terms), model.weights[distinct % len(model.terms)], len(texts))
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            scores = pa.array(text_scores(pc.fill_null(batch.column("text"), ""), shared.value), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            scores = text_scores(pc.fill_null(batch.column("text"), ""), shared.value)
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(clean, docs.schema)
