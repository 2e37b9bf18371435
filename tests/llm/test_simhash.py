"""Test SimHash connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rimewatch.llm import queries
from rimewatch.llm.components import find_component_roots
from rimewatch.llm.simhash import (
    SimHashSettings,
    build_block_masks,
    drop_near_duplicates,
    find_fingerprint_roots,
    find_near_duplicates,
)
from rimewatch.runtime import ScratchSpace, session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def compute_simhash(text) -> int:
    words = split_words(text)
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hash_counts = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(starts)
    )


def connected_components(fingerprints) -> list[set[int]]:
    unvisited, components = set(fingerprints), []
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= 3
            }
            members += neighbors
            unvisited -= neighbors
        components.append(set(members))
    return components


def by_all_pairs(rows) -> list[tuple]:
    fingerprints = [(row[0], compute_simhash(row[1])) for row in rows]
    results = []
    for members in connected_components(value for _, value in fingerprints):
        group = sort_rows(row for row in fingerprints if row[1] in members)
        results += [
            (i, f"{value:016x}", group[0][0], i == group[0][0]) for i, value in group
        ]
    return sort_rows(results)


def test_sample_components_match_brute_force(spark, medium_dir):
    expected = by_all_pairs(read_rows(medium_dir, "documents", "doc_id", "text"))
    assert sort_rows(queries.near_duplicate_components(spark, medium_dir)) == expected


def test_detects_near_duplicates_with_small_edits(spark):
    rows = [
        (n, f"{generate_text(n % 8, 1500)} EDIT {'again ' * (n // 8)}{n}")
        for n in range(40)
    ]
    expected = by_all_pairs(rows)
    assert (
        len({row[1] for row in expected}) > 2 * len({row[2] for row in expected}) >= 16
    )
    assert sort_rows(find_near_duplicates(make_documents(spark, rows))) == expected


def test_edge_case_rows_deduplicate_to_one_row_per_component(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    expected = by_all_pairs(EDGE_CASE_ROWS)
    assert sort_rows(find_near_duplicates(docs)) == expected
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id")) == sort_rows(
        row[:1] for row in set(expected) if row[3]
    )


def test_oversized_buckets_preserve_connected_components(spark):
    rng = random.Random(1)

    def flip_bits(value: int, count: int, prefix_bits: int) -> int:
        return value ^ sum(
            1 << (63 - bit) for bit in rng.sample(range(prefix_bits), count)
        )

    center, chain = rng.getrandbits(64), [0]
    cluster = [flip_bits(center, rng.randrange(8), 22) for _ in range(700)]
    for step in range(40):
        chain.append(flip_bits(chain[-1], 3 if step % 10 else 4, 64))
    fingerprints = np.array(list({*cluster, *chain}), np.uint64).view(np.int64)
    expected = {
        n: min(group)
        for group in connected_components(fingerprints.tolist())
        for n in group
    }

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with ScratchSpace() as scratch, session_settings(spark, small_batch_conf):
        roots = dict(
            find_fingerprint_roots(
                fingerprints_df, SimHashSettings(max_bucket=60), scratch
            ).collect()
        )
    assert roots == {node: root for node, root in expected.items() if node != root}


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**12])
def test_fingerprints_at_hamming_distance_three_share_a_bucket(count):
    masks = build_block_masks(count, 3)
    for bits in combinations(range(64), 3):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(mask & diff_mask == 0 for mask in masks)


def test_long_chain_converges_in_few_iterations(spark, stored_plans):
    edges_df = spark.range(1, 250).selectExpr("id AS node", "id - 1 AS root")
    with ScratchSpace() as scratch:
        assert sort_rows(find_component_roots(edges_df, scratch)) == [
            (n, 0) for n in range(1, 250)
        ]
    assert len(stored_plans) <= 10


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
