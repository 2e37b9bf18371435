"""Exact top-k inner-product search with pivot-based pruning (Micó, Oncina and Vidal 1994).

The index stores each vector's distance to a set of pivots. By the triangle inequality, a query q
and a vector x are at least L = max |d(q, p) - d(x, p)| apart, so
dot(q, x) <= (|q|^2 + |x|^2 - L^2) / 2. Candidates are scored in descending order of this upper
bound until it falls below the k-th best score.

Queries and index are hash-partitioned into blocks by id, and each block pair is a bounded unit of
work, so neither side is broadcast and duplicate vectors do not cause skew. Pruning works best on
clustered or low-dimensional data and has almost no effect on uniform noise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rimewatch.functions.arrays import from_list_array, to_list_array
from rimewatch.runtime import ScratchSpace, materialize, task_count

# Relative tolerance added to the upper bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


def _select_valid_vectors(rows: DataFrame, id_col: str) -> DataFrame:
    """Return one finite vector per non-null id, cast to an array of longs or doubles."""
    is_integral = isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = col("vector").cast("array<long>" if is_integral else "array<double>")
    valid_df = rows.filter(isnotnull(id_col) & is_finite)
    return valid_df.groupBy(col(id_col).cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the shorter ones."""
    values, lengths = from_list_array(pa.chunked_array([vectors], vectors.type))
    value_mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, values.dtype)
    matrix[value_mask] = values
    return matrix


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` pivots from ``sample`` by farthest-first traversal."""
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < n_pivots and min_distances.max(initial=0) > 0:
        pivot_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[pivot_indices[-1]], axis=1)
        )
    return sample[pivot_indices]


def _pivot_distances(pivots: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def compute_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            points = _to_padded_matrix(vectors, pivots.shape[1]).astype(float)
            padded_pivots = np.pad(
                pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])]
            )
            distances = np.array(
                [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots]
            )
            yield to_list_array(distances.T.ravel(), np.full(len(points), len(pivots)))

    return compute_distances("vector")


class _VectorBlock:
    """A block of vectors sorted by id, with their pivot distances."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        self.vectors = _to_padded_matrix(rows["vector"])
        self.distances = np.ascontiguousarray(_to_padded_matrix(rows["distances"]).T)
        self.squares = np.square(self.vectors, dtype=float).sum(axis=1)

    def best(
        self, query: np.ndarray, distances: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple:
        """Return the top ``k`` ids, their scores and the number of candidates scored."""
        distance_bounds = np.abs(self.distances - distances[:, None]).max(
            axis=0, initial=0
        )
        squared_norms = self.squares + np.square(query, dtype=float).sum()
        score_bounds = (squared_norms - distance_bounds**2) / 2 + _TOLERANCE * (
            squared_norms + distances.max(initial=0) ** 2
        )
        order = np.argsort(-score_bounds)
        order = order[self.ids[order] != excluded_id]

        width = min(len(query), self.vectors.shape[1])
        top_indices = order[:0]
        scores = np.empty(0, np.result_type(query, self.vectors))
        n_scored = 0
        while n_scored < len(order) and (
            n_scored < k or score_bounds[order[n_scored]] >= scores[-1]
        ):
            batch = order[n_scored : 2 * n_scored + k]
            n_scored += len(batch)
            batch_scores = self.vectors[batch, :width] @ query[:width]
            eligible = batch_scores >= scores[-1] if len(scores) else slice(None)
            top_indices = np.append(top_indices, batch[eligible])
            scores = np.append(scores, batch_scores[eligible])
            ranking = np.lexsort((top_indices, -scores))[:k]
            top_indices = top_indices[ranking]
            scores = scores[ranking]
        return self.ids[top_indices], scores, n_scored


@dataclass(frozen=True)
class PivotIndex:
    """Pivots and a materialized table of ``size`` vectors with their pivot distances.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep the smallest vector. Shorter vectors are zero-padded. Integer vectors are scored exactly as
    longs, so their inner products must not overflow; all others are scored as doubles.
    """

    pivots: np.ndarray
    table: DataFrame
    size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 32, sample_size: int = 2048
    ) -> Self:
        """Index ``vec_id`` and ``vector`` rows, selecting pivots from a sample of ``sample_size``."""
        with ScratchSpace() as scratch:
            valid_df = scratch.store(_select_valid_vectors(vectors, "vec_id"))
            sample = valid_df.orderBy(xxhash64("id")).limit(sample_size).toArrow()
            pivots = _select_pivots(
                _to_padded_matrix(sample["vector"]).astype(float), n_pivots
            )
            table = materialize(
                valid_df.withColumn("distances", _pivot_distances(pivots))
            )
        return cls(pivots, table, table.count())

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        exclude_self: bool = True,
        block_size: int = 4096,
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring matches for each ``query_id`` and ``vector``.

        Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the
        smaller id. With ``exclude_self``, the vector with the same id as the query is skipped.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_df = _select_valid_vectors(queries, "query_id").withColumn(
            "distances", _pivot_distances(self.pivots)
        )
        query_df = materialize(query_df)
        is_integral = all(
            dict(df.dtypes)["vector"] == "array<bigint>"
            for df in (query_df, self.table)
        )
        output_cols = ["query_id", "vec_id", "score"]
        score_type = "long" if is_integral else "double"

        def search_block(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
            query_block = _VectorBlock(query_block)
            index_block = _VectorBlock(candidates)
            results = [
                (
                    np.empty(0, int),
                    np.empty(0, int),
                    np.empty(0, int if is_integral else float),
                )
            ]
            for i, query_id in enumerate(
                query_block.ids if len(index_block.ids) else ()
            ):
                query = query_block.vectors[i], query_block.distances[:, i]
                ids, scores, _ = index_block.best(
                    *query, k, query_id if exclude_self else None
                )
                results.append((np.full(len(ids), query_id), ids, scores))
            return pa.table(
                [np.concatenate(column) for column in zip(*results)], output_cols
            )

        n_query_blocks, n_index_blocks = (
            math.ceil(n / block_size) or 1 for n in (query_df.count(), self.size)
        )
        n_partitions = task_count(
            queries.sparkSession, 2 * n_query_blocks * n_index_blocks * block_size
        )
        replicated_dfs = (
            _replicate_to_block_pairs(
                query_df, "query_block", n_query_blocks, "index_block", n_index_blocks
            ),
            _replicate_to_block_pairs(
                self.table, "index_block", n_index_blocks, "query_block", n_query_blocks
            ),
        )
        block_cols = "query_block", "index_block"
        left, right = (
            df.repartition(n_partitions, *block_cols).groupBy(*block_cols)
            for df in replicated_dfs
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            left.cogroup(right)
            .applyInArrow(
                search_block, f"query_id long, vec_id long, score {score_type}"
            )
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def _replicate_to_block_pairs(
    rows: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block and replicate it for every block of the other side."""
    block_id = pmod(xxhash64("id"), n_blocks).cast("int")
    other_block_id = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    return rows.select(
        "*", block_id.alias(block_col), other_block_id.alias(other_block_col)
    )
