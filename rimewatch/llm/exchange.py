"""Exchange clustering: reassign words to classes to maximise a class bigram model's likelihood.

The objective follows Brown et al. (1992), and the exchange step follows Martin, Liermann and
Ney (1998). As in Uszkoreit and Brants (2008), each task holds the neighbour counts for a subset of
the words and finds their best classes, and only a fraction of the words is reassigned per sweep.

Word IDs start at 0, the text boundary token, which is the only member of class 0. Only class
assignments and class bigram counts are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from rimewatch.llm.words import row_slices
from rimewatch.runtime import ScratchSpace

BOUNDARY = 0

# Counts form a sparse matrix whose cells are indexed by word, side and neighbour, in that order.
# A shard is a contiguous range of cells that a task can aggregate in a 16 MB dense array.
_SHARD_BITS = 21
_SHARD_SCHEMA = "shard long, cells binary, counts binary"
_TOKENS_PER_PART = 4_000_000
_PARTS_PER_TASK = 1024


@dataclass(frozen=True)
class Exchange:
    """Exchange clustering settings. Each sweep may reassign about half of the words."""

    classes: int = 32
    sweeps: int = 10
    seed: int = 42


def cluster_words(
    texts: DataFrame,
    number: Callable[[pa.Array], np.ndarray],
    frequencies: np.ndarray,
    settings: Exchange,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each word and the class bigram counts for ``texts``.

    ``number`` encodes texts as word IDs, appending ``BOUNDARY`` to each text.
    ``frequencies`` holds the corpus frequency of each word ID.
    """
    size = settings.classes
    width = 1 << len(frequencies).bit_length()
    if size < 2 or 2 * width > 1 << _SHARD_BITS:
        raise ValueError(
            "clustering needs two classes or more, and under a million words"
        )
    classes = np.zeros(len(frequencies), np.int64)
    by_frequency = 1 + np.argsort(-frequencies[1:], kind="stable")
    classes[by_frequency] = 1 + np.arange(len(by_frequency)) % (size - 1)

    rng = np.random.default_rng(settings.seed)
    move_fraction = 0.5
    with ScratchSpace() as scratch:
        shards = scratch.store(
            _count_neighbours(texts, number, width, int(frequencies.sum()))
        )
        bigram_counts = _count_class_bigrams(shards, width, classes, size)
        best = None
        for _ in range(settings.sweeps):
            best = (
                _find_best_classes(shards, width, classes, bigram_counts)
                if best is None
                else best
            )
            if np.array_equal(best, classes):
                break
            candidate_classes = np.where(
                rng.random(len(classes)) < move_fraction, best, classes
            )
            candidate_counts = _count_class_bigrams(
                shards, width, candidate_classes, size
            )
            # Individually good moves can lower the likelihood when combined; if so, move fewer words.
            if log_likelihood(candidate_counts) >= log_likelihood(bigram_counts):
                classes, bigram_counts, best = candidate_classes, candidate_counts, None
            else:
                move_fraction /= 2
    return classes, bigram_counts


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigram_counts: np.ndarray) -> float:
    """Return the class-dependent term of the training text's log likelihood."""
    return _n_log_n(bigram_counts).sum() - 2 * _n_log_n(bigram_counts.sum(axis=1)).sum()


def find_best_class(
    bigram_counts: np.ndarray,
    current: int,
    after: np.ndarray,
    before: np.ndarray,
    self_count: float,
) -> int:
    """Return the maximum-likelihood class for one word, keeping its current class on a tie.

    ``after`` and ``before`` count its successors and predecessors by class, excluding the word
    itself. ``self_count`` is the number of times the word follows itself.
    """
    remaining = bigram_counts.copy()
    remaining[current] -= after
    remaining[:, current] -= before
    remaining[current, current] -= self_count
    base = _n_log_n(remaining)
    diagonal = np.diag(remaining)
    totals = bigram_counts.sum(axis=1)
    frequency = after.sum() + self_count
    totals[current] -= frequency

    row_gain = (_n_log_n(remaining + after) - base).sum(axis=1) - _n_log_n(
        diagonal + after
    )
    col_gain = (_n_log_n(remaining + before[:, None]) - base).sum(axis=0) - _n_log_n(
        diagonal + before
    )
    diag_term = _n_log_n(diagonal + after + before + self_count) + _n_log_n(diagonal)
    gains = (
        row_gain
        + col_gain
        + diag_term
        - 2 * (_n_log_n(totals + frequency) - _n_log_n(totals))
    )
    best = 1 + int(np.argmax(gains[1:]))
    return best if gains[best] > gains[current] + 1e-9 * frequency else current


def _parts(streams: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield boundary-prefixed chunks of whole texts, large enough for many bigrams to repeat."""
    buffer, n_tokens = [], 0
    for stream in streams:
        buffer.append(stream)
        n_tokens += len(stream)
        if n_tokens >= _TOKENS_PER_PART:
            yield np.concatenate([[BOUNDARY], *buffer], dtype=np.int32)
            buffer, n_tokens = [], 0
    if buffer:
        yield np.concatenate([[BOUNDARY], *buffer], dtype=np.int32)


def _pack_shards(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Serialise ascending cell indices and their counts into one row per shard."""
    shards = cells >> _SHARD_BITS
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    offsets = (cells & ((1 << _SHARD_BITS) - 1)).astype(np.int32)
    counts = np.split(counts, starts[1:])
    return pa.record_batch(
        {
            "shard": shards[starts],
            "cells": [part.tobytes() for part in np.split(offsets, starts[1:])],
            "counts": [
                part.astype(np.min_scalar_type(part.max())).tobytes() for part in counts
            ],
        }
    )


def _unpack_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the shard's first cell index, its cell offsets and their counts for each row."""
    for batch in batches:
        for shard, cells, counts in zip(
            batch["shard"], batch["cells"], batch["counts"]
        ):
            offsets = np.frombuffer(cells.as_buffer(), np.int32)
            counts = counts.as_buffer()
            counts = np.frombuffer(counts, f"u{counts.size // len(offsets)}").astype(
                np.int64
            )
            yield shard.as_py() << _SHARD_BITS, offsets, counts


def _sum_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << _SHARD_BITS, np.int64)
    first_cell = 0
    for first_cell, offsets, counts in _unpack_shards(batches):
        totals[offsets] += counts
    nonzero = np.flatnonzero(totals)
    yield _pack_shards(first_cell + nonzero, totals[nonzero])


def _count_neighbours(
    texts: DataFrame,
    number: Callable[[pa.Array], np.ndarray],
    width: int,
    n_tokens: int,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream in _parts(number(rows["text"]) for rows in row_slices(batches)):
            left, right = stream[:-1], stream[1:]
            for side, (word, neighbour) in enumerate([(left, right), (right, left)]):
                cells = (word * np.int64(2) + side) * width + neighbour
                yield _pack_shards(*np.unique(cells, return_counts=True))

    partial_counts = texts.select("text").mapInArrow(count_partition, _SHARD_SCHEMA)
    n_salts = n_tokens // (_TOKENS_PER_PART * _PARTS_PER_TASK)
    if n_salts > 1:
        salted = partial_counts.withColumn("salt", pmod(xxhash64("cells"), n_salts))
        partial_counts = salted.groupBy("shard", "salt").applyInArrow(
            _sum_shard_counts, _SHARD_SCHEMA
        )
    return partial_counts.groupBy("shard").applyInArrow(
        _sum_shard_counts, _SHARD_SCHEMA
    )


def _iter_neighbour_class_counts(
    batches: Iterable[pa.RecordBatch], width: int, classes: np.ndarray, size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
    """Yield each word ID in the shards with the last three arguments of :func:`find_best_class`."""
    for first_cell, offsets, counts in _unpack_shards(batches):
        rows, neighbours = np.divmod(offsets, width)
        first_word = first_cell // (2 * width)
        n_words = rows[-1] // 2 + 1
        columns = np.where(
            neighbours == first_word + rows // 2, size, classes[neighbours]
        )
        class_counts = np.bincount(
            rows * (size + 1) + columns, counts, n_words * 2 * (size + 1)
        )
        class_counts = class_counts.reshape(n_words, 2, size + 1)
        for word_offset in np.flatnonzero(class_counts.any(axis=(1, 2))):
            after, before = class_counts[word_offset]
            yield first_word + word_offset, after[:size], before[:size], after[size]


def _count_class_bigrams(
    shards: DataFrame, width: int, classes: np.ndarray, size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigram_counts = np.zeros((size, size))
        for word, after, _, self_count in _iter_neighbour_class_counts(
            batches, width, classes, size
        ):
            bigram_counts[classes[word]] += after
            bigram_counts[classes[word], classes[word]] += self_count
        yield pa.record_batch(
            {"pair": np.arange(bigram_counts.size), "count": bigram_counts.ravel()}
        )

    partial_counts = shards.mapInArrow(count_partition, "pair long, count double")
    totals = partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    bigram_counts = np.zeros(size * size)
    bigram_counts[totals["pair"].to_numpy()] = totals["count"].to_numpy()
    return bigram_counts.reshape(size, size)


def _find_best_classes(
    shards: DataFrame, width: int, classes: np.ndarray, bigram_counts: np.ndarray
) -> np.ndarray:
    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = classes.copy()
        for word, *counts in _iter_neighbour_class_counts(
            batches, width, classes, len(bigram_counts)
        ):
            if word != BOUNDARY:
                best[word] = find_best_class(bigram_counts, classes[word], *counts)
        reassigned = np.flatnonzero(best != classes)
        yield pa.record_batch({"word": reassigned, "best": best[reassigned]})

    moves = shards.mapInArrow(propose_moves, "word long, best long").toArrow()
    best = classes.copy()
    best[moves["word"].to_numpy()] = moves["best"].to_numpy()
    return best
