"""Near-duplicate join: all pairs of documents whose word shingles have a Jaccard similarity of at least 0.8.

A document is the set of its distinct five-word shingles. Two sets of sizes x and
y that link differ in at most (x + y) / 9 shingles, which gives an exact filter:

* The universe of shingles is cut into segments. Every differing shingle spoils one
  segment, so among any (x + y) / 9 + 1 segments that a set fills, one has the same
  content in both sets. A set is indexed under that many segment contents.
* Segments are allotted by cost. Shingles that many documents share, estimated on a
  sample, are hashed into as many segments as the set's size band has shingles; a set
  near the upper end of its band is indexed for the next band too. Every other shingle
  is a segment of its own, and those come first. Both sets of a pair order equal
  contents alike, so the guarantee holds whatever the estimate says.
* No shingle that a set lists before the first entry it shares with another set is in
  both. Where the shingles after it are too few for a link, the sets are not compared
  under that entry, so documents with only a common passage in common cost little.
* Sets of at most eight shingles differ in one shingle at most: they are indexed
  whole and with each one shingle left out.

Documents that share an index entry are compared exactly, but not all with all:
the first of an entry is compared with the others, then a few more of them with
those not yet in the same component, until no entry spans two components that could
still link. Equal sets are one node throughout, so copies cost nothing.

Pairs under an entry are first checked by a sketch of both sets: bits that say whether a
range of hash values holds an odd number of shingles. Every bit that differs takes a shingle
that only one of the sets has, so sets with too many differing bits cannot link.

Before texts are compared, pairs are checked by small vectors that count each set's
shingles per range of hash values: the smaller count of every range, added up, is the most that
two sets can share. Only pairs that could still link bring their texts together.

Null texts and texts without words have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.hashing import HashedWords, mixed, shingles
from ledgerlake.llm.storage import stored, stored_for_now
from ledgerlake.llm.words import text_slices

SLICE_BYTES = 1_000_000
SMALLEST_BAND = 8
SAMPLE_ROWS = 10_000
COMMON_IN_SAMPLE = 5
MOST_COMMON = 200_000
SKETCH = [f"odd_{i}" for i in range(8)]  # columns of 64 bits


def _texts(batch: pa.RecordBatch, column: str = "text") -> list[np.ndarray]:
    return shingles(HashedWords(pc.fill_null(batch.column(column), ""), lower=True))


def _node(own: np.ndarray) -> int:
    """A hash of the set."""
    return int(mixed(mixed(own).sum(keepdims=True) + np.uint64(len(own))).view("int64")[0])


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``text_hash`` and ``node``, the hash of the document's set (null for an empty one)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            own = _texts(batch)
            nodes = [_node(s) if len(s) else None for s in own]
            counts = pa.array([len(s) for s in own], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), counts, batch.column("text_hash"), pa.array(nodes, pa.int64())],
                ["doc_id", "n_shingles", "text_hash", "node"],
            )

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(sets, "doc_id long, n_shingles long, text_hash long, node long")


def index_entries(own: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries under which a set of sorted shingle hashes is indexed, and how many shingles it lists before each.

    ``common`` lists very common shingles, sorted.
    """
    size = len(own)
    found, before = [np.zeros(0, "uint64")], [np.zeros(0, "int32")]
    if size < 4:
        return found[0], before[0]  # a different set cannot be similar enough
    if size <= SMALLEST_BAND:
        spread = mixed(own)
        whole = spread.sum(keepdims=True)
        found.append(mixed(np.concatenate([whole, whole - spread])))
        before.append(np.zeros(size + 1, "int32"))
    if size >= SMALLEST_BAND:
        frequent = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own if len(common) else np.zeros(size, bool)
        alone = own[~frequent]
        listed = alone[: size // 5 + 1]
        found.append(mixed(listed))
        before.append(np.arange(len(listed), dtype="int32"))
        shared = own[frequent]
        band = (size // SMALLEST_BAND).bit_length() - 1
        for low in (SMALLEST_BAND << band, SMALLEST_BAND << band + 1):
            largest = min(size * 5 // 4, 2 * low - 1)  # of the partners in this band
            needed = (size + largest) // 9 + 1 - len(alone)
            if largest < low or needed <= 0 or len(alone) > size // 5 or not len(shared):
                continue
            segment = (shared >> np.uint64(32)) * np.uint64(max(low, 64)) >> np.uint64(32)
            starts = np.concatenate([[0], np.flatnonzero(segment[1:] != segment[:-1]) + 1])
            content = mixed(np.add.reduceat(mixed(shared), starts) + segment[starts] + np.uint64(low << 32))[:needed]
            found.append(content)
            before.append(np.full(len(content), len(alone), "int32"))
    return np.concatenate(found), np.concatenate(before)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that several documents of a sample share: expensive index entries, listed up to a fixed number."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            own = _texts(batch)
            if own:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view("int64"))], ["shingle"])

    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    counts = docs.select("text").sample(share, seed=5).mapInArrow(sampled, "shingle long").groupBy("shingle").count()
    frequent = counts.where(F.col("count") >= COMMON_IN_SAMPLE).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON)
    return np.sort(frequent.select("shingle").toArrow()["shingle"].to_numpy().view("uint64"))


def shared_entries(docs: DataFrame) -> DataFrame:
    """(``entry``, ``node``, ``size``, ``before``) of all index entries under which more than one set is listed."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within the task
        for batch in text_slices(batches, SLICE_BYTES):
            keys, before, nodes, sizes = [], [], [], []
            for own in _texts(batch):
                if len(own) < 4 or (node := _node(own)) in seen:
                    continue
                seen.add(node)
                entry, earlier = index_entries(own, common.value)
                keys.append(entry)
                before.append(earlier)
                nodes.append(node)
                sizes.append(len(own))
            if nodes:
                times = [len(k) for k in keys]
                columns = [np.concatenate(keys).view("int64"), np.repeat(np.array(nodes, "int64"), times)]
                columns += [np.repeat(np.array(sizes, "int32"), times), np.concatenate(before)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "node", "size", "before"])

    listed = docs.select("text").mapInArrow(entries, "entry long, node long, size int, before int")
    same = Window.partitionBy("entry")
    shared = listed.select("*", F.min("node").over(same).alias("lo"), F.max("node").over(same).alias("hi"))
    return shared.where("lo < hi").select("entry", "node", "size", "before").distinct()


def range_counts(own: np.ndarray) -> bytes:
    """How many of the sorted shingle hashes lie in each of 2**k equal ranges, about two in each; at most 255 are counted."""
    bits = max(4, len(own).bit_length() - 1)
    counts = np.bincount((own >> np.uint64(64 - bits)).astype("int64"), minlength=1 << bits)
    return np.minimum(counts, 255).astype("uint8").tobytes()


def may_link(one: bytes, other: bytes, sizes: int) -> bool:
    """Whether sets with these :func:`range_counts` and sum of sizes can share four ninths of that sum."""
    x, y = sorted((np.frombuffer(v, "uint8") for v in (one, other)), key=len)
    if max(x.max(), y.max()) == 255:
        return True  # ranges that hold more than was counted
    x, y = x.astype("int64"), y.reshape(len(x), -1).sum(axis=1, dtype="int64")
    return 9 * int(np.minimum(x, y).sum()) >= 4 * sizes


def odd_ranges(own: np.ndarray) -> np.ndarray:
    """The sketch of a set: one bit per range of hash values, set if the range holds an odd number of shingles."""
    bits = 64 * len(SKETCH)
    counts = np.bincount((mixed(own) % np.uint64(bits)).astype("int64"), minlength=bits)
    return np.packbits((counts & 1).astype("uint8")).view("int64")


def compared_texts(texts: DataFrame) -> DataFrame:
    """Add ``size``, ``ranges`` and the sketch of its set to rows of ``node`` and ``text``.

    These are its :func:`range_counts` and :func:`odd_ranges`.

    Rows whose text is not the node's are left out: another document may have the same ``doc_id``.
    So are repeated rows, as far as one task sees them.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, SLICE_BYTES):
            own = _texts(batch)
            sizes, ranges = pa.array([len(s) for s in own], pa.int32()), pa.array([range_counts(s) for s in own], pa.binary())
            odd = np.array([odd_ranges(s) for s in own], "int64").reshape(len(own), len(SKETCH))
            columns = [*batch.columns, sizes, ranges, *[pa.array(bits) for bits in odd.T.copy()]]
            rows = pa.RecordBatch.from_arrays(columns, ["node", "text", "size", "ranges", *SKETCH])
            new = []
            for s, node in zip(own, batch.column("node").to_pylist(), strict=True):
                new.append(len(s) > 0 and node not in seen and _node(s) == node)
                if new[-1]:
                    seen.add(node)
            yield rows.filter(pa.array(new, pa.bool_()))

    sketch = "".join(f", {c} long" for c in SKETCH)
    return texts.select("node", "text").mapInArrow(counted, f"node long, text string, size int, ranges binary{sketch}")


def close_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) that may link by their range counts."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("a_ranges", "b_ranges", "sizes"))
            close = [may_link(*row) for row in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("ranges").alias("a_ranges"), F.col("size").alias("a_size"))
    right = texts.select(F.col("node").alias("b"), F.col("ranges").alias("b_ranges"), F.col("size").alias("b_size"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_ranges", "b_ranges", (F.col("a_size") + F.col("b_size")).alias("sizes"))
    return both.mapInArrow(check, "a long, b long")


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose texts are similar enough, compared exactly."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            similar = []
            for one, other in zip(_texts(batch), _texts(batch, "other"), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                similar.append(100 * both >= 80 * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    # Late rounds have few pairs, so the other texts are left out before any are moved.
    needed = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    left = needed.select(F.col("node").alias("a"), "text")
    right = needed.select(F.col("node").alias("b"), F.col("text").alias("other"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other").mapInArrow(compare, "a long, b long")


def still_open(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The rows of ``entries``, with their ``component``, that may link with a row of another component.

    Two sets link when they share 4 / 9 of the sum of their sizes; a partner has four fifths of a set's size at least.
    """
    if groups is None:
        known = entries.withColumn("component", F.col("node"))
    else:
        known = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    same = Window.partitionBy("entry")
    partner = F.greatest(F.min("size").over(same), F.expr("int(size * 4 div 5)"))
    able = known.withColumn("partner", partner).where("9 * (size - before) >= 4 * (size + partner)")
    spans = able.select("*", F.min("component").over(same).alias("lo"), F.max("component").over(same).alias("hi"))
    return spans.where("lo < hi").drop("partner", "lo", "hi")


def node_components(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(``node``, ``component``) of all sets that link with a different set."""
    place = F.row_number().over(Window.partitionBy("entry").orderBy("before", "node"))
    entries = stored(shared_entries(docs).withColumn("place", place), "shared-entries")
    waiting, forget = stored_for_now(still_open(entries, None), "waiting-entries")
    firsts = sets.join(waiting.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = stored(compared_texts(docs.select("doc_id", "text").join(firsts, "doc_id")), "compared-texts")
    bare = forget
    waiting, forget = stored_for_now(waiting.join(texts.select("node", *SKETCH), "node"), "sketched-entries")
    bare()
    differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"a_{c}"))) for c in SKETCH)
    groups = None
    done, more = 0, 1
    while waiting.take(1):
        # Compare the next few sets of every entry with all later ones that are not yet in their component.
        leaders = waiting.where(F.col("place") <= done + more).select(
            "entry", F.col("node").alias("a"), *[F.col(c).alias(f"a_{c}") for c in ("size", "before", "place", "component", *SKETCH)]
        )
        pairs = (
            waiting.join(leaders, "entry")
            .where("place > a_place and component <> a_component")
            .where("5 * least(size, a_size) >= 4 * greatest(size, a_size)")
            .where("9 * least(size - before, a_size - a_before) >= 4 * (size + a_size)")
            .where(9 * differing <= F.col("size") + F.col("a_size"))
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
            .distinct()
        )
        close, forget_close = stored_for_now(close_pairs(pairs, texts), "close-pairs")
        found = stored(linked(close, texts), "links")
        forget_close()
        if found.take(1):
            known = found if groups is None else found.union(groups.select("node", "component"))
            groups = stored(connected_components(known), "groups")
        done, more = done + more, more * 4
        rest = waiting.where(F.col("place") > done).drop("component")
        finished = forget
        waiting, forget = stored_for_now(still_open(rest, groups), "waiting-entries")
        finished()
    return groups if groups is not None else entries.select("node", F.col("node").alias("component")).limit(0)


def components(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach from it.

    Rows with the same ``doc_id`` are separate documents that may link with each other;
    ``text_hash``, Spark's ``xxhash64`` of the text, tells them apart.
    """
    sets = stored(shingle_sets(docs), "shingle-sets")
    joined = node_components(docs, sets)
    firsts = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    grouped = firsts.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = grouped.join(smallest, "component").select("node", "component_id")
    return sets.join(by_node, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"
    )
