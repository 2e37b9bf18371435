"""Sum a language model's weights per document, where the model is a table of any size.

Keys are looked up with a sharded, salted join. A document emits one row per shard it needs, with
all its keys for that shard, and shards are replicated across more salts as the corpus grows. This
bounds skew: however hot a key is, a task receives at most one row per document in its salt.

Two bounded-size optimisations reduce the shuffle without changing results: the most frequent keys
are looked up map-side, and a Bloom filter drops keys that are not in the model.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rimewatch.functions.arrays import to_list_array
from rimewatch.llm.documents import DOC_KEY_COLS, VARIANT_COL, with_doc_key
from rimewatch.llm.words import row_slices, use_small_batches
from rimewatch.runtime import materialize, session_settings, task_count

# 4 MB of keys and weights.
MAX_FREQUENT_KEYS = 2**18
# 8 MB. A larger model raises the false positive rate, so more keys reach the join.
_MAX_FILTER_WORDS = 2**20
# Each key sets four bits of one word, selected by the key's bit fields at these offsets.
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50)

_SUMMARY_TYPE = "struct<n_tokens: long, n_found: long, weight: double, local: double>"
_LOOKUP_SCHEMA = f"doc_id long, {VARIANT_COL} long, shard long, keys array<long>, summary {_SUMMARY_TYPE}"

_KEYS_PER_SHARD = 2**18
# Caps the total rows across all replicas of the table, per document.
_COPIED_KEYS_PER_DOC = 8
# Lets rows already partitioned by shard be joined on shard and key without a second shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class Features(NamedTuple):
    """Features extracted from a batch of texts: lookup keys, each with the index of its text.

    ``n_tokens`` and ``local`` (the part of the score that needs no lookup) have one value per text.
    """

    keys: np.ndarray
    owners: np.ndarray
    n_tokens: np.ndarray
    local: np.ndarray


def get_most_frequent(table: DataFrame, limit: int, min_count: int) -> pa.Table:
    """Return up to ``limit`` rows with the highest ``count``, sorted by ``key``.

    Rows with the same count are either all included or all excluded.
    """
    histogram = (
        table.where(col("count") >= min_count)
        .groupBy("count")
        .agg(count("*").alias("rows"))
        .orderBy(desc("count"))
        .limit(limit)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["rows"].to_numpy()) <= limit
    ]
    is_frequent = col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    return table.where(is_frequent).toArrow().sort_by("key")


def _build_bloom_filter(table: DataFrame, n_keys: int) -> np.ndarray:
    bloom = np.zeros(min(_MAX_FILTER_WORDS, 1 << (n_keys // 4).bit_length()), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    word_index = col("key").bitwiseAND(len(bloom) - 1)
    masks = (
        table.groupBy(word_index.alias("word"))
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = bloom[keys & (len(bloom) - 1)]
    all_bits_set = 1
    for shift in _BLOOM_HASH_SHIFTS:
        all_bits_set = all_bits_set & (word >> ((keys >> shift) & 63))
    return all_bits_set.astype(bool)


def sum_weights(
    docs: DataFrame, table: DataFrame, extract_features: Callable[[pa.Array], Features]
) -> DataFrame:
    """Look up each document's features in ``table``, a materialised table of key, count and weight.

    Returns one materialised row per ``DOC_KEY_COLS``, with ``repeats`` (its row count in ``docs``),
    ``n_tokens``, ``local``, ``n_found`` (the number of matched keys) and ``weight`` (the sum of
    their weights).
    """
    spark = docs.sparkSession
    n_keys = max(table.count(), 1)
    n_shards = math.ceil(n_keys / _KEYS_PER_SHARD)
    n_salts = max(
        1, docs.count() * _COPIED_KEYS_PER_DOC // max(n_keys, _KEYS_PER_SHARD)
    )
    frequent = get_most_frequent(
        table.select("key", "count", "weight"), MAX_FREQUENT_KEYS, 2
    )
    lookup_broadcast = spark.sparkContext.broadcast(
        (
            frequent["key"].to_numpy(),
            frequent["weight"].to_numpy(),
            _build_bloom_filter(table, n_keys),
        )
    )

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_keys, frequent_weights, bloom = lookup_broadcast.value
        index = pd.Index(frequent_keys)
        for batch in row_slices(batches):
            features = extract_features(batch["text"])
            is_candidate = _might_contain(bloom, features.keys)
            keys = features.keys[is_candidate]
            doc_indices = features.owners[is_candidate]
            positions = index.get_indexer(keys)
            found = positions >= 0
            weight = np.bincount(
                doc_indices[found], frequent_weights[positions[found]], len(batch)
            )
            summary = {
                "n_tokens": features.n_tokens,
                "n_found": np.bincount(doc_indices[found], minlength=len(batch)),
                "weight": weight.astype(float),
                "local": features.local,
            }
            doc_keys = batch.select(DOC_KEY_COLS)
            unmatched = (keys[~found], doc_indices[~found])
            yield from _build_lookup_rows(
                doc_keys, pa.record_batch(summary), *unmatched, n_shards
            )

    use_small_batches(spark)
    lookups_df = with_doc_key(docs).mapInArrow(build_lookups, _LOOKUP_SCHEMA)
    summary = col("summary")
    repeats = count("summary")
    n_found = F.sum(summary["n_found"]) + count("weight")
    with session_settings(spark, _COPARTITIONED_JOIN_CONF):
        return materialize(
            _sharded_join(lookups_df, table, n_shards, n_salts)
            .groupBy(*DOC_KEY_COLS)
            .agg(
                repeats.alias("repeats"),
                F.max(summary["n_tokens"]).alias("n_tokens"),
                F.max(summary["local"]).alias("local"),
                (n_found / repeats).cast("long").alias("n_found"),
                (F.sum(coalesce(summary["weight"], "weight")) / repeats).alias(
                    "weight"
                ),
            )
        )


def _build_lookup_rows(
    docs: pa.RecordBatch,
    summary: pa.RecordBatch,
    keys: np.ndarray,
    doc_indices: np.ndarray,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row of unresolved keys per document and shard, and one summary row per document."""
    names = [*DOC_KEY_COLS, "shard", "keys", "summary"]
    summaries = summary.to_struct_array()
    doc_shard_ids = doc_indices * np.int64(n_shards) + keys % n_shards
    unique_ids, key_counts = np.unique(doc_shard_ids, return_counts=True)
    doc_index, shard = np.divmod(unique_ids, n_shards)
    key_lists = to_list_array(keys[doc_shard_ids.argsort()], key_counts)
    null_summaries = pa.nulls(len(key_lists), summaries.type)
    yield pa.record_batch(
        [*docs.take(doc_index).columns, shard, key_lists, null_summaries], names
    )
    null_columns = [
        pa.nulls(len(docs), dtype) for dtype in (pa.int64(), key_lists.type)
    ]
    yield pa.record_batch([*docs.columns, *null_columns, summaries], names)


def _sharded_join(
    lookups_df: DataFrame, table: DataFrame, n_shards: int, n_salts: int
) -> DataFrame:
    """Left-join each lookup key to its weight, exploding the key lists only after the shuffle.

    Summary rows pass through the join on an arbitrary shard, so texts are scanned only once.
    """

    def repartition_by_cell(df: DataFrame, cell: Column) -> DataFrame:
        """Give each (shard, salt) cell its own partition, since cells are equally sized."""
        n_partitions = max(task_count(df.sparkSession), n_shards * n_salts)
        return df.withColumn("cell", cell.cast("int")).repartitionById(
            n_partitions, "cell"
        )

    shard = coalesce("shard", pmod(F.hash(*DOC_KEY_COLS), n_shards))
    lookups_df = repartition_by_cell(
        lookups_df, shard * n_salts + pmod(xxhash64(*DOC_KEY_COLS), n_salts)
    )
    salt = explode(sequence(lit(0), lit(n_salts - 1))).alias("salt")
    salted_df = table.select("key", "weight", salt)
    salted_df = repartition_by_cell(
        salted_df, pmod("key", n_shards) * n_salts + col("salt")
    )
    keys = lookups_df.withColumn("key", explode_outer("keys"))
    return keys.join(salted_df.hint("shuffle_hash"), ["cell", "key"], "left")
