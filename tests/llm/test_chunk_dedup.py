"""Test chunk-based deduplication against brute-force comparison of full texts."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col

from rimewatch.llm import queries
from rimewatch.llm.chunk_dedup import (
    ChunkingSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from rimewatch.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from rimewatch.runtime import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    run_sql,
    with_conflicting_columns,
    split_words,
)

WHITESPACE_VARIANT_ROWS = [
    (30, "ab cd"),
    (31, "a\tb\r\nc d"),
    (32, "a b  c d"),
    (33, "cd ab"),
    (34, "Ab cd"),
]


def brute_force_dedup(rows) -> list[tuple]:
    keyed_rows = [
        ("".join(split_words(text, False)), i, text or "") for i, text, *_ in rows
    ]
    results = []
    for key, doc_id, text in keyed_rows:
        group = [
            (-len(t), j is None, j)
            for other_key, j, t in keyed_rows
            if other_key == key
        ]
        is_canonical = (-len(text), doc_id is None, doc_id) == min(group)
        digest = hashlib.sha256(key.encode()).hexdigest()
        results.append((doc_id, min(group)[2], len(group), is_canonical, digest))
    return sort_rows(results)


def test_sample_matches_sql_without_python_udfs(spark, medium_dir, stored_plans):
    actual = materialize(queries.exact_duplicate_groups(spark, medium_dir))
    assert_same_rows(actual, run_sql(EXACT_DUPLICATE_GROUPS, medium_dir, "documents"))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_deduplicates_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *WHITESPACE_VARIANT_ROWS]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert sort_rows(find_exact_duplicates(docs)) == brute_force_dedup(rows)
    deduplicated = drop_exact_duplicates(docs)
    canonical_docs = {(row[1], row[4]) for row in brute_force_dedup(rows)}
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id")) == sort_rows(
        (i,) for i, _ in canonical_docs
    )


@pytest.mark.parametrize("digest_bits", [1, 9])
def test_hash_collisions_do_not_merge_distinct_texts(spark, no_broadcasts, digest_bits):
    rows = [
        *((n, generate_text(n % 150, 1 + n % 5)) for n in range(100, 400)),
        *WHITESPACE_VARIANT_ROWS,
        (1, ""),
    ]
    weak_hash_settings = ChunkingSettings(
        min_bytes=3, max_bytes=9, window=1, digest_bits=digest_bits
    )
    assert sort_rows(
        find_exact_duplicates(make_documents(spark, rows), weak_hash_settings)
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize(
    "letters", ["abcdefghilmnoprstu", "абвгдежзиклмнопрст", "冷蔵庫温度計測定値"]
)
def test_chunks_cover_text_and_are_stable_after_insertion(spark, letters):
    text = generate_text(1, 9000, letters)
    settings = ChunkingSettings(min_bytes=64, max_bytes=2048)
    docs = make_documents(spark, [(1, text), (2, f"inserted {text}")])
    original, shifted = (
        row[0] for row in docs.select(settings.chunks(col("text"))).collect()
    )
    assert b"".join(original) == text.encode() and max(map(len, original)) <= 2048
    assert sum(chunk in shifted for chunk in original) > 0.9 * len(original)


def test_empty_input_has_no_duplicate_groups(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
