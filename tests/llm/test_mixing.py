"""Test source mixing against a reference capped allocation and a per-source sort."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from rimewatch.llm import queries
from rimewatch.llm.mixing import (
    MixSettings,
    allocate_copies,
    mix_sources,
    named_weights,
    cyclic_weights,
)
from rimewatch.partitioning.heavy import uniform_hash
from rimewatch.runtime import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def allocate_with_caps(budget: float, weights: dict, caps: dict) -> dict:
    """Allocate the budget by weight, redistributing the excess until no cap is exceeded."""
    capped = {}
    while uncapped := weights.keys() - capped.keys():
        scale = (budget - sum(capped.values())) / sum(weights[key] for key in uncapped)
        newly_capped = {
            key: caps[key] for key in uncapped if scale * weights[key] > caps[key]
        }
        if not newly_capped:
            return capped | {key: scale * weights[key] for key in uncapped}
        capped |= newly_capped
    return capped


def assert_valid_mix(rows, texts_by_source) -> None:
    sizes = Counter()
    for source, text in texts_by_source:
        sizes[source] += len(split_words(text))
    sources = [source for (source,) in sort_rows(zip(sizes))]
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = allocate_with_caps(
        1.5 * sizes.total(), weights, {s: 2 * sizes[s] for s in sources}
    )
    assert len(rows) == len(texts_by_source)
    for source in sources:
        source_rows = [row for row in rows if row.source == source]
        assert (
            {row.source_size for row in source_rows}
            == {sum(row.size for row in source_rows)}
            == {sizes[source]}
        )
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        abs_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6


def test_sample_mix_meets_targets_without_python_udfs(spark, medium_dir, stored_plans):
    rows = materialize(queries.source_mix(spark, medium_dir)).collect()
    assert_valid_mix(rows, read_rows(medium_dir, "documents", "source", "text"))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_edge_case_mix_matches_allocated_copies(spark, no_broadcasts):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    weight = cyclic_weights([5, 2, 1])
    rows = allocate_copies(docs, weight).collect()
    assert_valid_mix(rows, [(row[3], row[1]) for row in EDGE_CASE_ROWS])
    mixed_df = mix_sources(docs.repartition(3), weight)
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in rows for _ in range(row.copies)]
    assert sort_rows(mixed_df.select("doc_id", "source")) == sort_rows(expected)


@pytest.mark.parametrize("budget", [0.2, 1.8])
def test_sampling_selects_prefix_of_pareto_order(spark, budget):
    sizes = {n: int(random.Random(n).lognormvariate(2, 1)) + 1 for n in range(3000)}
    docs = make_documents(spark, [(n, "w " * size) for n, size in sizes.items()])
    draws = dict(docs.select("doc_id", uniform_hash("doc_id", lit(42))).collect())
    remaining_words = budget % 1 * sum(sizes.values())
    allocated_words = allocate_with_caps(
        remaining_words, {n: size**2 for n, size in sizes.items()}, sizes
    )

    def pareto_rank(doc_id: int) -> float:
        inclusion_prob = allocated_words[doc_id] / sizes[doc_id]
        return (
            draws[doc_id] / (1 - draws[doc_id]) * (1 - inclusion_prob) / inclusion_prob
        )

    expected = dict.fromkeys(sizes, math.floor(budget))
    for n in sorted(sizes, key=pareto_rank):
        expected[n] += sizes[n] / 2 < remaining_words
        remaining_words -= sizes[n]
    allocation_df = allocate_copies(docs, lit(1), MixSettings(budget=budget))
    assert dict(allocation_df.select("doc_id", "copies").collect()) == expected


def test_unweighted_and_empty_sources_get_zero_copies(spark):
    rows = [
        (1, "a b", "en", "wanted"),
        (2, "c d e", "en", "other"),
        (3, None, "en", "blank"),
    ]
    allocation_df = allocate_copies(
        make_documents(spark, rows), named_weights({"wanted": 1, "blank": 9})
    )
    assert sort_rows(allocation_df.select("doc_id", "target", "copies")) == [
        (1, 4, 2),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert allocate_copies(make_documents(spark, []), lit(1)).isEmpty()
