"""Build sliding token windows and partition them into cells by context.

All n-grams ending at a token have contexts with a common suffix, so one *window* of words,
partitioned by that suffix, represents all of them (following Brants et al. 2007). A context that is
too frequent for one cell is *hot*; the empty context always is. N-grams with hot contexts are
*shared* across cells; all others are *local* to the cell of their shortest non-hot context.

Windows are shuffled as word frequency ranks, which are much smaller than hashes. Neither the ranks
nor the choice of hot contexts affects the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rimewatch.llm.weights import get_most_frequent
from rimewatch.llm.words import (
    END,
    START,
    hash_values,
    owners,
    raw_bytes,
    row_slices,
    split_words,
)
from rimewatch.runtime import ScratchSpace

# Key of the empty n-gram, which is the context of all unigrams.
EMPTY_CONTEXT_KEY = 0
PACKED_SCHEMA = "heads binary, tails binary, unranked binary"

_TOKENS_PER_CELL = 400_000
# Multi-word contexts are sampled at this token stride, which is enough to detect hot ones.
_CONTEXT_STRIDE = 64
# A word's first byte is its rank, one of four prefixes of a three-byte rank, or a hash marker.
_SHORT_RANKS, _UNRANKED = 251, 255
_MAX_RANKS = (_UNRANKED - _SHORT_RANKS) << 16
# 2**64 divided by the golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Multipliers from the MurmurHash3 finaliser.
_HASH_MIX_CONSTANTS = np.array([0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Ngrams(NamedTuple):
    """One n-gram per window. Those extending before the text start are neither shared nor local."""

    key: np.ndarray
    context: np.ndarray
    shared: np.ndarray
    local: np.ndarray


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to 64 bits. Vectorized in eight-byte blocks, except for long words."""
    data, offsets = raw_bytes(words)
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    keys = lengths.view(np.uint64) * _HASH_MULTIPLIER
    remaining = slice(None)
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        byte_masks = _BYTE_PREFIX_MASKS.take(
            lengths[remaining] - byte_offset, mode="clip"
        )
        mixed = keys[remaining] ^ (blocks[starts[remaining] + byte_offset] & byte_masks)
        for multiplier in _HASH_MIX_CONSTANTS:
            mixed ^= mixed >> np.uint64(33)
            mixed *= multiplier
        keys[remaining] = mixed ^ (mixed >> np.uint64(33))
        remaining = np.flatnonzero(lengths > byte_offset + 8)
    keys[remaining] = hash_values(words.take(remaining)).view(np.uint64)
    return keys.view(np.int64)


def build_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's window and the index of its source text.

    A window is a column of ``order`` word hashes, left-padded with ``START``.
    """
    words = split_words(texts, lower=False)
    lengths = words.counts + 1
    windows = np.empty((order, lengths.sum()), np.int64)
    windows[-1] = words.ended(_hash_words(words.values), END)
    for row in reversed(range(order - 1)):
        windows[row, 1:] = windows[row + 1, :-1]
        windows[row, np.cumsum(lengths) - lengths] = START
    return windows, owners(lengths)


def _extend_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = context.view(np.uint64) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64) + word


def hash_ngrams(windows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key and context key for the last ``n`` words of each window."""
    if n == 1:
        return windows[-1], np.full(windows.shape[1], EMPTY_CONTEXT_KEY)
    context = reduce(_extend_hash, windows[-n:-1])
    return _extend_hash(context, windows[-1]), context


@dataclass(frozen=True)
class WindowLayout:
    """Partitioning and encoding scheme for the ``n_tokens`` windows of a training corpus."""

    order: int
    n_tokens: int
    cells: int
    hot: pd.Index
    ranked: pd.Index
    window_bytes: float

    @classmethod
    def plan(cls, texts: DataFrame, order: int) -> Self:
        """Find the frequent words and the hot contexts in one pass over ``text``."""
        with ScratchSpace() as scratch:
            counts_df = scratch.store(_count_contexts(texts, order))
            words_df = counts_df.where("is_word")
            n_tokens = words_df.agg(F.sum("count")).first()[0] or 1
            hot = counts_df.where(col("count") > _TOKENS_PER_CELL // 2).toArrow()
            ranked = get_most_frequent(words_df, _MAX_RANKS, 2).sort_by(
                [("count", "descending")]
            )
        frequencies = ranked["count"].to_numpy() / n_tokens
        avg_word_bytes = (
            1 + 2 * frequencies[_SHORT_RANKS:].sum() + 8 * (1 - frequencies.sum())
        )
        hot, ranked = (
            pd.Index(table["key"].unique().to_numpy()) for table in (hot, ranked)
        )
        n_cells = math.ceil(n_tokens / _TOKENS_PER_CELL)
        return cls(order, n_tokens, n_cells, hot, ranked, order * avg_word_bytes)

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that belong to hot contexts."""
        return self.hot.get_indexer(keys) >= 0

    def grams(self, windows: np.ndarray) -> Iterator[Ngrams]:
        """Yield the trailing n-grams of the windows for each order from 1 up."""
        shared = np.ones(windows.shape[1], bool)
        local = np.zeros(windows.shape[1], bool)
        yield Ngrams(*hash_ngrams(windows, 1), shared, local)
        for n in range(2, self.order + 1):
            (key, context), in_bounds = hash_ngrams(windows, n), windows[1 - n] != START
            is_candidate = shared & in_bounds
            shared = np.zeros_like(shared)
            shared[is_candidate] = self.is_hot(context[is_candidate])
            yield Ngrams(key, context, shared, in_bounds & ~shared)

    def cells_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the cell of each window's local n-grams, or -1 if it has none."""
        if self.order == 1:
            return np.full(windows.shape[1], -1)
        cell = windows[-2] % self.cells
        unassigned_idx = np.flatnonzero(self.is_hot(windows[-2]))
        cell[unassigned_idx] = -1
        for n in range(3, self.order + 1):
            unassigned_idx = unassigned_idx[windows[1 - n, unassigned_idx] != START]
            _, context = hash_ngrams(windows.take(unassigned_idx, axis=1), n)
            hot_mask = self.is_hot(context)
            cell[unassigned_idx[~hot_mask]] = context[~hot_mask] % self.cells
            unassigned_idx = unassigned_idx[hot_mask]
        return cell

    def pack(self, windows: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
        """Encode windows as ``PACKED_SCHEMA`` columns, with ``sizes[i]`` windows in row ``i``."""
        words = windows.T.ravel()
        offsets = np.append(0, np.cumsum(sizes)) * self.order
        rank = self.ranked.get_indexer(words)
        multibyte_idx = np.flatnonzero(rank >= _SHORT_RANKS)
        unranked_idx = np.flatnonzero(rank < 0)
        heads = rank.astype(np.uint8)
        heads[multibyte_idx], heads[unranked_idx] = (
            _SHORT_RANKS + (rank[multibyte_idx] >> 16),
            _UNRANKED,
        )
        return {
            "heads": _to_binary(heads, offsets),
            "tails": _to_binary(
                rank[multibyte_idx].astype(np.uint16),
                multibyte_idx.searchsorted(offsets),
            ),
            "unranked": _to_binary(
                words[unranked_idx], unranked_idx.searchsorted(offsets)
            ),
        }

    def unpack(self, rows: pa.RecordBatch) -> np.ndarray:
        """Decode rows produced by :meth:`pack` into a single array of windows."""
        heads, tails, unranked = (
            raw_bytes(rows[c])[0] for c in ("heads", "tails", "unranked")
        )
        rank = heads.astype(np.int32)
        is_ranked = heads != _UNRANKED
        multibyte_idx = np.flatnonzero(is_ranked & (heads >= _SHORT_RANKS))
        rank[multibyte_idx] = (rank[multibyte_idx] - _SHORT_RANKS) << 16 | tails.view(
            np.uint16
        )
        words = np.empty(len(heads), np.int64)
        if len(self.ranked):
            self.ranked.to_numpy().take(rank, out=words, mode="clip")
        words[~is_ranked] = unranked.view(np.int64)
        return np.ascontiguousarray(words.reshape(-1, self.order).T)


def _to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _count_contexts(texts: DataFrame, order: int) -> DataFrame:
    def count_keys(keys: np.ndarray, is_word: bool, weight: int) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        is_word_col = np.full(len(keys), is_word)
        return pa.record_batch(
            {"is_word": is_word_col, "key": keys, "count": counts * weight}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            windows, _ = build_windows(batch["text"], order)
            yield count_keys(
                np.append(windows[-1], np.full(len(batch), START)), True, 1
            )
            for n in range(3, order + 1):
                _, contexts = hash_ngrams(windows[:, ::_CONTEXT_STRIDE], n)
                yield count_keys(contexts, False, _CONTEXT_STRIDE)

    counts_df = texts.mapInArrow(
        count_partition, "is_word boolean, key long, count long"
    )
    return counts_df.groupBy("is_word", "key").agg(F.sum("count").alias("count"))
