"""Exact nearest-neighbour search for groups that are too large for one task.

A k-d tree built from samples recursively partitions each group's feature space into cells of
bounded size. Each point is first queried against its own cell, which gives an upper bound on the
distance to its true neighbours. Only the cells within that radius are then searched, and the
candidates are merged to keep the nearest.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, least, lit

from rimewatch.functions.arrays import from_list_array, to_list_array, to_matrix
from rimewatch.models.neighbours import Matches, nearest, nearest_others, widest_axis
from rimewatch.partitioning.heavy import GROUP_SIZE, HeavyGroups, uniform_hash
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.runtime import checkpoint, task_count

# Every task holds the full cell map, about 70 bytes per cell. Past this limit, cells grow instead.
MAX_CELLS = 2**19

_SAMPLE_PER_CELL = 256
_SPLIT_LEVELS_PER_SAMPLE = 8
_MATCH_SCHEMA = "_cell int, id long, neighbours array<long>, distances array<double>"


class CellMap(NamedTuple):
    """The k-d trees of all groups. Node k is at index ``root + k``; its children are 2k and 2k + 1.

    A point goes to the right child if its value on ``axis`` is above ``cut``. Ties are broken by
    a hash, so even duplicate points are spread across many cells.
    """

    axis: np.ndarray
    cut: np.ndarray
    tie: np.ndarray

    def locate(
        self, root: np.ndarray, tiebreaker: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Return the cell ID of each point."""
        node = np.ones(len(points), np.int64)
        while len(rows := np.flatnonzero(self.axis[root + node] >= 0)):
            entry = root[rows] + node[rows]
            offset = points[rows, self.axis[entry]] - self.cut[entry]
            node[rows] = 2 * node[rows] + np.where(
                offset == 0, tiebreaker[rows] > self.tie[entry], offset > 0
            )
        return (root + node).astype(np.int32)

    def within(
        self, root: int, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the cells within each point's radius, for the points of one group.

        Returns parallel arrays of point indices and cell IDs, sorted by point.
        """
        point = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        offsets, pairs = np.zeros(points.shape), []
        while len(point):
            is_leaf = self.axis[root + node] < 0
            pairs.append((point[is_leaf], root + node[is_leaf]))
            point = point[~is_leaf]
            node = node[~is_leaf]
            offsets = offsets[~is_leaf]
            axis = self.axis[root + node]
            offset = points[point, axis] - self.cut[root + node]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(point)), axis] = offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) <= radius[point] + 1e-8
            near_child = 2 * node + (offset > 0)
            point = np.concatenate([point, point[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        point, cell = map(np.concatenate, zip(*pairs))
        order = point.argsort(kind="stable")
        return point[order], cell[order].astype(np.int32)


def find_cell_neighbours(
    df: DataFrame,
    heavy: HeavyGroups,
    columns: Sequence[str],
    k: int,
    rows_per_cell: int,
) -> DataFrame:
    """Return ``_cell``, ``k`` ``neighbours`` and their ``distances`` per ``id`` in heavy groups."""
    df, cell_map = _plan_cells(df, heavy, columns, rows_per_cell)

    def search_local_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        points = to_matrix(cell[name] for name in columns)
        ids = cell["id"].to_numpy()
        matches = nearest_others(points, k)
        radius = (
            matches.distance[k - 1 :: k]
            if len(cell) > k
            else np.full(len(cell), np.inf)
        )
        point, nearby_cells = cell_map.within(cell["_root"][0].as_py(), points, radius)
        # Skip other cells for a point with k local duplicates: any k give the same densities.
        needs_search = (nearby_cells != cell["_cell"][0].as_py()) & (radius[point] > 0)
        remote_cells = to_list_array(
            nearby_cells[needs_search],
            np.bincount(point[needs_search], minlength=len(cell)),
        )
        match_table = _build_match_table(
            cell["_cell"], ids, matches._replace(neighbour=ids[matches.neighbour])
        )
        extra_cols = {
            "_radius": radius,
            "_visits": remote_cells,
            **{name: cell[name] for name in columns},
        }
        return pa.table(
            dict(zip(match_table.column_names, match_table.columns)) | extra_cols
        )

    def search_remote_cell(cell: pa.Table, query_table: pa.Table) -> pa.Table:
        if not len(cell) or not len(query_table):
            empty = np.empty(0, np.int64)
            return _build_match_table(
                np.int32(empty), empty, Matches(empty, empty, np.empty(0))
            )
        cell = cell.sort_by("id")
        points, queries = (
            to_matrix(table[name] for name in columns) for table in (cell, query_table)
        )
        matches = nearest(points, queries, k, query_table["_radius"].to_numpy())
        matches = matches._replace(neighbour=cell["id"].to_numpy()[matches.neighbour])
        match_table = _build_match_table(
            query_table["_home"], query_table["id"], matches
        )
        return match_table.take(np.unique(matches.query))

    def merge_top_k(candidates: pa.Table) -> pa.Table:
        ids, query = np.unique(candidates["id"].to_numpy(), return_inverse=True)
        neighbour, counts = from_list_array(candidates["neighbours"])
        distance, _ = from_list_array(candidates["distances"])
        top_k = Matches(query.repeat(counts), neighbour, distance).best(k)
        return _build_match_table(candidates["_cell"][: len(ids)], ids, top_k)

    feature_schema = ", ".join(f"`{name}` double" for name in columns)
    local_schema = (
        f"{_MATCH_SCHEMA}, _radius double, _visits array<int>, {feature_schema}"
    )
    assigned_df = _with_cell(df, cell_map, columns).select(
        "_root", "_cell", "id", *columns
    )
    local_matches = checkpoint(
        _group_by_cell(assigned_df, heavy).applyInArrow(search_local_cell, local_schema)
    )

    points_df = local_matches.select("_cell", "id", *columns)
    routing_cols = col("_cell").alias("_home"), explode("_visits").alias("_cell")
    queries_df = local_matches.select(*routing_cols, "id", "_radius", *columns)
    remote_matches = _group_by_cell(points_df, heavy).cogroup(
        _group_by_cell(queries_df, heavy)
    )
    remote_matches = remote_matches.applyInArrow(search_remote_cell, _MATCH_SCHEMA)
    candidates_df = local_matches.select(*remote_matches.columns).unionByName(
        remote_matches
    )
    return _group_by_cell(candidates_df, heavy).applyInArrow(merge_top_k, _MATCH_SCHEMA)


def _group_by_cell(df: DataFrame, heavy: HeavyGroups) -> GroupedData:
    """Group by cell, assigning cells to partitions round-robin.

    Cells are equally sized, so this balances tasks better than hash partitioning.
    """
    aliased_df = df.toDF(*df.columns)
    n_partitions = task_count(df.sparkSession, heavy.total_rows)
    return aliased_df.repartitionById(n_partitions, "_cell").groupBy("_cell")


def _build_match_table(
    cell_ids: Sequence[int], ids: Sequence[int], matches: Matches
) -> pa.Table:
    counts = np.bincount(matches.query, minlength=len(ids))
    list_arrays = (
        to_list_array(matches.neighbour, counts),
        to_list_array(matches.distance, counts),
    )
    return pa.table(
        [cell_ids, ids, *list_arrays], names=["_cell", "id", "neighbours", "distances"]
    )


def _with_cell(df: DataFrame, cell_map: CellMap, columns: Sequence[str]) -> DataFrame:
    @arrow_udf("int")
    def locate(*values: pa.Array) -> pa.Array:
        root, tiebreaker, *features = values
        return pa.array(
            cell_map.locate(root.to_numpy(), tiebreaker.to_numpy(), to_matrix(features))
        )

    return df.withColumn("_cell", locate("_root", "_tie", *columns))


def _plan_cells(
    df: DataFrame, heavy: HeavyGroups, columns: Sequence[str], rows_per_cell: int
) -> tuple[DataFrame, CellMap]:
    """Return the rows of heavy groups, each with its group's ``_root``, and the cell map.

    Each sampling pass adds a few levels to the trees.
    """
    groups = heavy.sizes.toArrow().sort_by([(key, "ascending") for key in heavy.keys])
    depth = (
        np.ceil(np.log2(groups[GROUP_SIZE].to_numpy() / rows_per_cell))
        .clip(0)
        .astype(np.int64)
    )
    n_nodes = 2 ** (depth + 1) - 1
    root = n_nodes.cumsum() - n_nodes - 1
    n_entries = n_nodes.sum()
    groups = groups.append_column("_depth", [depth]).append_column("_root", [root])
    schema = f"{heavy.sizes.schema.toDDL()}, _depth long, _root long"
    groups = broadcast_if_small(
        df.sparkSession.createDataFrame(groups, schema), heavy.count
    )
    df = null_safe_join(df, groups, heavy.keys, "inner").withColumn(
        "_tie", uniform_hash("id")
    )

    cell_map = CellMap(
        np.full(n_entries, -1, np.int16), np.zeros(n_entries), np.zeros(n_entries)
    )
    for start_depth in range(0, depth.max(), _SPLIT_LEVELS_PER_SAMPLE):
        target_depth = least("_depth", lit(start_depth + _SPLIT_LEVELS_PER_SAMPLE))
        sample_rate = _SAMPLE_PER_CELL * F.pow(2, target_depth) / col(GROUP_SIZE)
        sample = df.filter(
            (target_depth > start_depth)
            & (uniform_hash(lit("sample"), "id") < sample_rate)
        )
        sample = _with_cell(sample, cell_map, columns).withColumn(
            "_levels", target_depth - start_depth
        )
        splits = _group_by_cell(sample, heavy).applyInArrow(
            lambda cell: _split_at_median(cell, columns),
            "entry long, axis long, cut double, tie double",
        )
        entry, *values = (column.to_numpy() for column in splits.toArrow().columns)
        for field, new_values in zip(cell_map, values):
            field[entry] = new_values
    return df, cell_map


def _split_at_median(sample: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Recursively split a cell's sample at the median of its widest axis, ``_levels`` deep."""
    root, cell, levels = (
        sample[name][0].as_py() for name in ("_root", "_cell", "_levels")
    )
    leaves = {cell - root: to_matrix(sample[name] for name in (*columns, "_tie"))}
    splits = []
    for _ in range(levels):
        children = {}
        for node, points in leaves.items():
            axis = widest_axis(points[:, :-1])
            left, right = np.array_split(
                points[np.lexsort((points[:, -1], points[:, axis]))], 2
            )
            splits.append((root + node, axis, left[-1, axis], left[-1, -1]))
            children |= {2 * node: left, 2 * node + 1: right}
        leaves = {node: points for node, points in children.items() if len(points)}
    return pa.table(list(zip(*splits)), names=["entry", "axis", "cut", "tie"])
