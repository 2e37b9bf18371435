"""Tokenise Arrow batches of texts into flat NumPy arrays of words, in slices of about 1 MB."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

_SLICE_BYTES = 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Start- and end-of-text sentinel keys. They are hashes of whitespace, which no word contains.
START, END = np.array(
    [xxhash.xxh64_intdigest(marker) for marker in (b" ", b"\n")], "u8"
).view("i8")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 1 MB, unless the session already sets a size.

    Spark's default suits narrow rows. With texts, each task would hold several batches of tens of
    megabytes off-heap, in both the JVM and the Python worker.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF_KEY, spark.conf.get(_BATCH_BYTES_CONF_KEY, str(_SLICE_BYTES))
    )


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)])


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text arrays into slices of at most 1 MB, not counting each slice's last text."""
    return (
        texts[start:end] for texts in batches for start, end in _slice_bounds(texts)
    )


def row_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of ``column``, as :func:`text_slices` does for arrays."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in _slice_bounds(batch[column])
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets of their boundaries."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit key for each byte string, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    keys = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    return keys.view(np.int64)[encoded.indices.to_numpy()]


class Words(NamedTuple):
    """The flattened words of a batch of texts, as bytes, and the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    def ended(self, word_values: np.ndarray, sentinel: int) -> np.ndarray:
        """Return ``word_values`` with ``sentinel`` inserted after the last word of each text."""
        return np.insert(word_values, np.cumsum(self.counts), sentinel)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts, which must be non-null, on ASCII whitespace. ``lower`` affects only A to Z."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    non_empty = pc.binary_length(trimmed).to_numpy() > 0
    word_lists = pc.ascii_split_whitespace(trimmed.filter(non_empty))
    counts = np.zeros(len(texts), np.int64)
    counts[non_empty] = word_lists.value_lengths().to_numpy()
    return Words(word_lists.flatten().cast(pa.binary()), counts)


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the index of the text each item belongs to, given the item count of each text."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)
