"""Test pivot-based nearest-neighbor search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rimewatch.llm import queries
from rimewatch.llm.pivot_search import PivotIndex, _VectorBlock
from rimewatch.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.comparing import assert_same_rows
from tests.llm.corpora import sort_rows, run_sql, with_conflicting_columns


def table(spark, vectors, element_type="long"):
    return spark.createDataFrame(
        list(vectors), f"vec_id long, vector array<{element_type}>"
    )


def search(rows, query_filter: str, **options):
    query_df = rows.filter(query_filter).withColumnRenamed("vec_id", "query_id")
    return sort_rows(PivotIndex.build(rows).search(query_df, **options))


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_ids = sorted(vectors.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        neighbors += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return neighbors


def test_sample_nearest_embeddings_match_sql(spark, small_dir):
    expected = run_sql(NEAREST_EMBEDDINGS, small_dir, "embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, small_dir), expected)


def test_multi_block_search_matches_brute_force_with_ties_and_duplicates(spark):
    points = np.random.default_rng(0).integers(-4, 5, (600, 3)) * [1, 1, 20]
    points[::3] = [4, 4, 80]
    vectors = dict(enumerate(points.tolist()))
    actual = search(table(spark, vectors.items()), "vec_id % 5 = 0", k=7, block_size=64)
    assert actual == brute_force_knn(vectors, range(0, 600, 5), 7)


def test_search_handles_edge_case_vectors(spark):
    large_value = 2**30 + 1
    valid_vectors = {
        0: [large_value, large_value],
        1: [large_value, large_value - 1],
        2: [],
        3: [1],
        4: [-1, 2, 9],
        5: [0, 0],
    }
    ignored_rows = [(None, [9, 9]), (6, None), (7, [1, None]), (3, [1]), (3, [2])]
    df = with_conflicting_columns(table(spark, [*valid_vectors.items(), *ignored_rows]))
    assert search(df, "true") == brute_force_knn(valid_vectors, valid_vectors, 10)


def test_non_finite_embeddings_are_excluded(spark, tmp_path):
    vectors = [[0.5, -0.0001], [math.nan, 1], [math.inf, 1], [None, 1], None, [1, 1]]
    embeddings = {
        "vec_id": range(6),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), tmp_path / "embeddings.parquet")
    assert sort_rows(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 5, 511 * 1024)
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])], [(0, [])]])
def test_fewer_than_two_vectors_returns_no_rows(spark, vectors):
    assert search(table(spark, vectors, "double"), "true") == []


def test_search_prunes_most_candidates_in_clustered_data(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.05, (2000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = PivotIndex.build(table(spark, enumerate(points.tolist()), "double"))
    block = _VectorBlock(index.table.toArrow())
    for query_id in range(0, 2000, 100):
        ids, _, n_scored = block.best(
            points[query_id], block.distances[:, query_id], 10, None
        )
        assert list(ids) == list(np.argsort(-points @ points[query_id])[:10])
        assert n_scored < 200
