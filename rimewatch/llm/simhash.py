"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku et al. 2007).

Fingerprints within Hamming distance d differ in at most d blocks, so they share a bucket keyed by
the remaining blocks, where their distance is verified. Only distinct fingerprints are compared.
Oversized buckets are split recursively in the same way, and each bucket emits a spanning forest
instead of all matching pairs, which preserves connectivity while avoiding quadratic growth.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    xxhash64,
)

from rimewatch.llm.components import find_component_roots, find_local_roots
from rimewatch.llm.documents import (
    DOC_KEY_COLS,
    VARIANT_COL,
    with_doc_key,
    dedup_sort_key,
    filter_kept_documents,
)
from rimewatch.llm.words import (
    owners,
    raw_bytes,
    row_slices,
    split_words,
    use_small_batches,
)
from rimewatch.partitioning.joins import broadcast_if_small, salted_join
from rimewatch.runtime import ScratchSpace, materialize, task_count

_BITS = 64
_SHINGLES_PER_BATCH = 60_000
_MAX_TABLES = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash fingerprinting and matching.

    Fingerprints are built from shingles of ``shingle_words`` words and match within Hamming distance
    ``max_distance``. ``max_bucket`` caps the bucket size for pairwise comparison and does not
    affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_bucket: int = 1024


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component (nulls last), and that row
    is kept. ASCII letters are lowercased. A text shorter than the shingle size is a single shingle,
    and one without words has fingerprint zero. Rows with the same id and text get the same result.
    """
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), _BITS // 4, "0"))
    return (
        _mark_duplicates(docs, settings)
        .withColumn("fingerprint", hex_fingerprint)
        .drop(VARIANT_COL)
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, with all input columns."""
    return filter_kept_documents(docs, _mark_duplicates(docs, settings))


def _mark_duplicates(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            fingerprints = pa.array(_compute_fingerprints(batch["text"], settings))
            yield batch.select(DOC_KEY_COLS).append_column("fingerprint", fingerprints)

    use_small_batches(docs.sparkSession)
    schema = f"doc_id long, {VARIANT_COL} long, fingerprint long"
    doc_fingerprints = materialize(
        with_doc_key(docs).mapInArrow(fingerprint_batches, schema)
    )
    with ScratchSpace() as scratch:
        nodes = scratch.store(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(dedup_sort_key()).alias("first")
            )
        )
        roots = find_fingerprint_roots(nodes.select("fingerprint"), settings, scratch)
        nodes = nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        nodes = nodes.withColumn("root", coalesce("root", "fingerprint"))
        representatives = nodes.groupBy("root").agg(F.min("first").alias("keeper"))
        nodes = salted_join(
            nodes.drop("first"), representatives, ["root"], "fingerprint"
        )
        nodes = materialize(nodes.drop("root"))
    return salted_join(doc_fingerprints, nodes, ["fingerprint"], "doc_id").select(
        *DOC_KEY_COLS,
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (dedup_sort_key() == col("keeper")).alias("kept"),
    )


def _compute_fingerprints(texts: pa.Array, settings: SimHashSettings) -> np.ndarray:
    words = split_words(texts)
    word_bytes, offsets = raw_bytes(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    word_bytes = word_bytes.tobytes()
    text_ends = np.cumsum(words.counts)
    shingle_counts = np.maximum(
        words.counts - settings.shingle_words + 1, words.counts > 0
    )
    shingle_to_text = owners(shingle_counts)
    word_shifts = (text_ends - words.counts) - (
        np.cumsum(shingle_counts) - shingle_counts
    )

    bit_counts = np.zeros((len(texts), _BITS), np.int64)
    for start in range(0, len(shingle_to_text), _SHINGLES_PER_BATCH):
        text_indices = shingle_to_text[start : start + _SHINGLES_PER_BATCH]
        shingle_starts = (
            start + np.arange(len(text_indices)) + word_shifts[text_indices]
        )
        shingle_ends = np.minimum(
            shingle_starts + settings.shingle_words, text_ends[text_indices]
        )
        spans = map(
            slice,
            offsets[shingle_starts].tolist(),
            (offsets[shingle_ends] - 1).tolist(),
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            map(word_bytes.__getitem__, spans),
            repeat(settings.seed),
        )
        bits = np.unpackbits(
            np.fromiter(hashes, np.uint64, len(text_indices)).view(np.uint8)
        )
        # Pack four 16-bit counters into each uint64 to sum them in a single addition.
        lanes = bits.astype(np.uint16).view(np.uint64).reshape(len(text_indices), -1)
        text_boundaries = np.flatnonzero(np.diff(text_indices, prepend=-1))
        bit_counts[text_indices[text_boundaries]] += np.add.reduceat(
            lanes, text_boundaries
        ).view(np.uint16)
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)


def find_fingerprint_roots(
    fingerprints: DataFrame, settings: SimHashSettings, scratch: ScratchSpace
) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to its ``root``, the smallest in its component."""
    n_fingerprints = fingerprints.count()
    masks = build_block_masks(n_fingerprints, settings.max_distance)
    bucketed_df = _assign_buckets(fingerprints, lit(masks).cast("array<long>"))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, values in _iter_complete_buckets(batches):
            roots = values[
                find_local_roots(
                    len(values), *_find_close_pairs(buckets, values, settings)
                )
            ]
            yield pa.record_batch(
                {"node": values[roots < values], "root": roots[roots < values]}
            )

    edges = (
        reduce(
            DataFrame.union, _split_oversized_buckets(bucketed_df, settings, scratch)
        )
        .repartition(
            task_count(fingerprints.sparkSession, n_fingerprints * len(masks)), "bucket"
        )
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(build_edges, "node long, root long")
    )
    return find_component_roots(edges, scratch)


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    The block count grows with the number of fingerprints to keep accidental bucket collisions rare.
    """
    n_blocks = max_distance + 1
    while (
        _BITS * (n_blocks - max_distance) / n_blocks < n_fingerprints.bit_length() + 1
        and math.comb(n_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    exploded_df = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return exploded_df.select(bucket.alias("bucket"), "fingerprint")


def _split_oversized_buckets(
    bucketed_df: DataFrame, settings: SimHashSettings, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield DataFrames of size-limited buckets in which every matching pair still shares a bucket.

    The bits that vary within an oversized bucket are assigned round-robin to new blocks. This
    repeats until no bucket exceeds the limit.
    """
    n_blocks = settings.max_distance + 1
    # A bucket with more distinct fingerprints than this has at least one varying bit per block.
    max_bucket_size = max(settings.max_bucket, 2**settings.max_distance)
    varying_mask = col("varying")
    single_bit_masks = lit((np.int64(1) << np.arange(_BITS)).tolist()).cast(
        "array<long>"
    )
    varying_bits = F.filter(
        single_bit_masks, lambda bit: varying_mask.bitwiseAND(bit) != 0
    )

    def build_split_mask(block: int) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % n_blocks == block)
        return aggregate(
            block_bits, bitwise_not(varying_mask), lambda mask, bit: mask.bitwiseOR(bit)
        )

    varying_mask_agg = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        oversized_df = scratch.store(
            bucketed_df.groupBy("bucket")
            .agg(count("*").alias("size"), varying_mask_agg.alias("varying"))
            .filter(col("size") > max_bucket_size)
            .select(
                "bucket", array(*map(build_split_mask, range(n_blocks))).alias("masks")
            )
        )
        if oversized_df.isEmpty():
            yield bucketed_df
            return
        oversized_df = broadcast_if_small(oversized_df)
        yield bucketed_df.join(oversized_df, "bucket", "left_anti")
        rebucketed_df = _assign_buckets(
            bucketed_df.join(oversized_df, "bucket"), col("masks")
        )
        bucketed_df = scratch.store(rebucketed_df.distinct())


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rechunk sorted batches into bucket and fingerprint arrays without splitting any bucket."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.append(buckets, batch["bucket"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield buckets[:last_bucket_start], fingerprints[:last_bucket_start]
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield buckets, fingerprints


def _find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, settings: SimHashSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of fingerprints that share a bucket and are within ``max_distance`` bits."""
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    indices, offset = np.arange(len(fingerprints)), 1
    left, right = [indices[:0]], [indices[:0]]
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        hamming_distances = np.bitwise_count(
            (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
        )
        left.append(indices[hamming_distances <= settings.max_distance])
        right.append(left[-1] + offset)
        offset += 1
    return np.concatenate(left), np.concatenate(right)
