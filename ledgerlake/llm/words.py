"""Work on the words of Arrow text columns: each different word of a batch is handled once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4_000_000


def text_slices(batches: Iterator[pa.RecordBatch], most: int = BATCH_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text at most, so memory does not follow text length."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype="int64") // most
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows] if batch.num_rows else [0]
        for start, end in zip(starts, starts[1:], strict=False):
            yield batch.slice(start, end - start)


def joined_values(
    words: pa.ListArray, values_of: Callable[[list[str]], Sequence[pa.Array]], separators: Sequence[str | bytes]
) -> list[pa.Array]:
    """Per list of words the joined values of its non-empty words, one array per separator.

    ``values_of`` gets each different word once and returns an array of values for each separator.
    """
    flat = words.flatten()
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    filled = pc.not_equal(flat, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))]).astype("int32")
    coded = flat.filter(filled).dictionary_encode()
    lists = pa.array(before[offsets])
    return [
        pc.binary_join(pa.ListArray.from_arrays(lists, values.take(coded.indices)), separator)
        for values, separator in zip(values_of(coded.dictionary.to_pylist()), separators, strict=True)
    ]
