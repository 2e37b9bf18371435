"""Split heavy series into overlapping blocks to compute exact row-based windows in parallel.

Each heavy series is hash-sampled, and evenly spaced samples become the block boundaries. Samples
are actual rows, so ``k`` samples back from a boundary is at least ``k`` rows back. Each block
includes overlap rows up to such a sample on either side, so the rows it owns have the same window
frames as in the unsplit series. The data is shuffled once, by series and block. A boundary can fall
between any two rows, even those with duplicate or null timestamps.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    explode_outer,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from rimewatch.functions.values import flag, record, explode_by_name
from rimewatch.partitioning.heavy import (
    GROUP_SIZE,
    HeavyGroups,
    find_heavy_groups,
    find_heavy_groups_from_sizes,
    max_group_rows,
    uniform_hash,
)
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.partitioning.packing import Packing
from rimewatch.partitioning.tasks import in_bounded_tasks, in_fixed_tasks
from rimewatch.runtime import checkpoint
from rimewatch.schema import SeriesSpec

# True for the rows of a series that was split.
IS_SPLIT = "_is_cut"
# Zero-based block index within the series; null if the series was not split.
BLOCK = "_block"
# False for overlap rows copied from an adjacent block.
IS_OWNED = "_own"
_LAST_BLOCK = "_last_block"

# Caps the samples and boundaries per series. Past this limit, blocks grow and their windows spill.
MAX_BLOCKS_PER_SERIES = 8192
# Approximate ratio of owned rows to overlap rows in a block.
_OWNED_ROWS_PER_OVERLAP_ROW = 16
_MIN_SAMPLES_PER_BLOCK = 256
# A boundary holds three sort keys of about three fields each.
_CELLS_PER_BOUNDARY = 9


@dataclass(frozen=True)
class BlockBoundaries:
    """A ``table`` of each heavy series' ``keys`` and up to ``most`` boundaries in ``_cuts``."""

    table: DataFrame
    keys: tuple[str, ...]
    most: int

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join each row to its series' boundaries (``_cuts``) and add ``IS_SPLIT``."""
        rows = null_safe_join(rows, self.table, self.keys, "left")
        return rows.withColumn(IS_SPLIT, col("_cuts").isNotNull())

    def count(
        self, rows: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the number of leading ``_cuts`` that satisfy ``predicate``, using binary search."""
        boundary_count = col(name)
        rows = rows.withColumn(name, when(col(IS_SPLIT), 0))
        for bit in reversed(range(self.most.bit_length())):
            step = 2**bit
            boundary = get("_cuts", boundary_count + (step - 1))["at"]
            rows = rows.withColumn(
                name, boundary_count + flag(predicate(boundary)) * step
            )
        return rows


@dataclass(frozen=True)
class Blocks:
    """Rows with the helper columns ``IS_SPLIT``, ``BLOCK`` and ``IS_OWNED``, ready for ``window``.

    ``cuts`` holds the block boundaries and ``deal`` the repartitioning function, so that other
    DataFrames can be co-partitioned with these rows.
    """

    rows: DataFrame
    spec: SeriesSpec
    heavy: HeavyGroups | None
    cuts: BlockBoundaries | None = None
    deal: Callable[[DataFrame], DataFrame] | None = None

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify a block."""
        return (*self.spec.keys, IS_SPLIT, BLOCK)

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by block, in series order."""
        order = asc_nulls_last(self.spec.time), *self.spec.order
        return Window.partitionBy(*self.partition).orderBy(*order)

    @property
    def reverse_window(self) -> WindowSpec:
        """A window partitioned by block, in reverse series order."""
        order = desc_nulls_first(self.spec.time), *map(desc, self.spec.order)
        return Window.partitionBy(*self.partition).orderBy(*order)

    def with_rows(self, rows: DataFrame) -> "Blocks":
        """Return a copy with new ``rows``, which must retain the helper columns."""
        return replace(self, rows=rows)

    def with_columns(self, columns: dict[str, Column]) -> "Blocks":
        """Add columns, usually computed over ``window``."""
        return self.with_rows(self.rows.withColumns(columns))

    def by_channel(self, channels: Sequence[str], value: str) -> "Blocks":
        """Unpivot channels into separate series with one ``value`` column, in the same blocks."""
        rows = self.rows.select(
            "*", explode_by_name("channel", channels, **{value: col})
        )
        spec = replace(self.spec, keys=(*self.spec.keys, "channel"))
        heavy = self.heavy
        if heavy:
            sizes = heavy.sizes.withColumn("channel", explode(lit(list(channels))))
            count = heavy.count * len(channels)
            total_rows = heavy.total_rows * len(channels)
            heavy = HeavyGroups(spec.keys, sizes, count, heavy.largest, total_rows)
        return Blocks(rows.drop(*channels), spec, heavy, self.cuts)

    def locate(self, other_rows: DataFrame) -> DataFrame:
        """Tag another DataFrame's rows with the first and last block for their series and time."""
        if self.cuts is None:
            return (
                single_block_per_series(other_rows, self.spec)
                .rows.drop(IS_OWNED)
                .withColumn(_LAST_BLOCK, col(BLOCK))
            )

        def to_time_key(timestamp: Column) -> Column:
            return record(untimed=timestamp.isNull(), time=timestamp)

        time_col = self.spec.time
        row_key = to_time_key(col(self.spec.time))
        other_rows = self.cuts.attach(other_rows)
        other_rows = self.cuts.count(
            other_rows,
            BLOCK,
            lambda boundary: to_time_key(boundary[time_col]) < row_key,
        )
        other_rows = self.cuts.count(
            other_rows,
            _LAST_BLOCK,
            lambda boundary: to_time_key(boundary[time_col]) <= row_key,
        )
        return other_rows.drop("_cuts")

    def with_guests(self, located_rows: DataFrame) -> "Blocks":
        """Union rows from :meth:`locate` into each block that may own their series and timestamp.

        Existing rows are not reshuffled. Columns missing from either side are filled with nulls.
        """
        target_block = explode_outer(sequence(BLOCK, _LAST_BLOCK))
        replicated = located_rows.withColumn(BLOCK, target_block).drop(_LAST_BLOCK)
        replicated = self.deal(replicated) if self.deal else replicated
        return self.with_rows(
            self.rows.unionByName(replicated, allowMissingColumns=True)
        )

    def without_borrowed(self) -> "Blocks":
        """Drop the overlap rows. Call this after all row-based windows are computed."""
        return self.with_rows(self.rows.filter(IS_OWNED))

    def to_rows(self) -> DataFrame:
        """Return the DataFrame without overlap rows or helper columns."""
        return self.rows.filter(IS_OWNED).drop(IS_SPLIT, BLOCK, IS_OWNED)


def single_block_per_series(rows: DataFrame, spec: SeriesSpec) -> Blocks:
    """Create one block per series, for series known to fit in a single task."""
    helper_cols = {
        IS_SPLIT: lit(False),
        BLOCK: lit(None).cast("int"),
        IS_OWNED: lit(True),
    }
    return Blocks(rows.withColumns(helper_cols), spec, None)


def split_into_blocks(
    rows: DataFrame,
    spec: SeriesSpec,
    before: int = 0,
    after: int = 0,
    sizes: DataFrame | None = None,
    packed: bool = False,
) -> Blocks:
    """Partition ``rows`` for windows with ``before`` preceding and ``after`` following rows.

    Pass ``sizes``, a materialised table of each series' keys and ``GROUP_SIZE``, to skip counting
    the rows. It is not needed after this call. ``packed`` shuffles the rows using a
    :class:`Packing`, which is worthwhile when all columns are used downstream.
    """
    if sizes is None:
        heavy = find_heavy_groups(rows, spec.keys)
        row_count = rows.count()
    else:
        heavy = find_heavy_groups_from_sizes(sizes, spec.keys)
        row_count = sizes.agg(F.sum(GROUP_SIZE)).first()[0] or 0
    keys = spec.keys if heavy is None else (*spec.keys, IS_SPLIT, BLOCK)
    repartition = partial(
        in_fixed_tasks if packed else in_bounded_tasks, keys=keys, row_count=row_count
    )
    packing = Packing.fit(rows.drop(*spec.identity)) if packed else None

    def shuffle(rows: DataFrame) -> DataFrame:
        return (
            packing.unpack(repartition(packing.pack(rows)))
            if packing
            else repartition(rows)
        )

    if heavy is None:
        return replace(single_block_per_series(shuffle(rows), spec), deal=repartition)

    block_size = max_group_rows(rows.sparkSession)
    table = checkpoint(
        _compute_block_boundaries(
            heavy.with_size(rows), spec, block_size, before, after
        )
    )
    max_boundaries = min(math.ceil(heavy.largest / block_size), MAX_BLOCKS_PER_SERIES)
    total_boundaries = min(heavy.total_rows // block_size, heavy.count * max_boundaries)
    boundaries = BlockBoundaries(
        broadcast_if_small(table, total_boundaries * _CELLS_PER_BOUNDARY),
        spec.keys,
        max_boundaries,
    )
    return Blocks(
        shuffle(_assign_blocks(rows, spec, boundaries)),
        spec,
        heavy,
        boundaries,
        repartition,
    )


def _place(spec: SeriesSpec) -> Column:
    """Return a sort key that orders rows within a series, with null timestamps last."""
    return struct(col(spec.time).isNull().alias("_untimed"), spec.time, *spec.order)


def _compute_block_boundaries(
    rows: DataFrame, spec: SeriesSpec, block_size: int, before: int, after: int
) -> DataFrame:
    """Return one row per heavy series, with a sorted array of its boundaries in ``_cuts``."""
    n_blocks = least(ceil(col(GROUP_SIZE) / block_size), lit(MAX_BLOCKS_PER_SERIES))
    samples_per_block = max(
        _MIN_SAMPLES_PER_BLOCK, _OWNED_ROWS_PER_OVERLAP_ROW * (before + after)
    )
    sample_rate = n_blocks * samples_per_block / col(GROUP_SIZE)
    is_sampled = uniform_hash(lit("mark"), *spec.order) < sample_rate
    samples = rows.filter(is_sampled).select(
        *spec.keys, GROUP_SIZE, _place(spec).alias("_mark")
    )

    series_window = Window.partitionBy(*spec.keys)
    ordered_window = series_window.orderBy("_mark")
    # A block is at least as long as the overlap, so its rows are only copied to adjacent blocks.
    stride = greatest(
        ceil(F.count("*").over(series_window) / n_blocks), lit(max(before, after))
    )
    index = row_number().over(ordered_window) - 1
    boundary = record(
        at=col("_mark"),
        borrow_from=lag("_mark", before).over(ordered_window),
        borrow_until=lead("_mark", after).over(ordered_window),
    )
    return (
        samples.withColumn("_cut", when((index > 0) & (index % stride == 0), boundary))
        .groupBy(*spec.keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )


def _assign_blocks(
    rows: DataFrame, spec: SeriesSpec, boundaries: BlockBoundaries
) -> DataFrame:
    """Assign each row to a block by binary search, and copy overlap rows to adjacent blocks."""
    sort_key = col("_place")
    owner_block = col("_home")
    rows = boundaries.attach(rows).withColumn(
        "_place", when(col(IS_SPLIT), _place(spec))
    )
    rows = boundaries.count(rows, "_home", lambda boundary: boundary <= sort_key)

    lower_bound = get("_cuts", owner_block - 1)
    upper_bound = get("_cuts", owner_block)
    overlaps_prev = (owner_block > 0) & coalesce(
        sort_key < lower_bound["borrow_until"], lit(True)
    )
    overlaps_next = sort_key >= upper_bound["borrow_from"]
    return (
        rows.withColumn(
            "_blocks",
            sequence(
                owner_block - flag(overlaps_prev), owner_block + flag(overlaps_next)
            ),
        )
        .drop("_cuts", "_place")
        .withColumn(BLOCK, explode_outer("_blocks"))
        .withColumn(IS_OWNED, col(BLOCK).eqNullSafe(owner_block))
        .drop("_blocks", "_home")
    )
