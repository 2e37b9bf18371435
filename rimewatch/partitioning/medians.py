"""Exact medians and median absolute deviations (MAD) for groups of any size.

A light group is sorted in one task after a single shuffle. Heavy groups are set apart once and go
through :mod:`rimewatch.partitioning.quantiles`. Both ways give the same numbers. For a column
``x`` the results are called ``n_x``, ``median_x`` and ``mad_x``; nulls are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    isnull,
    lead,
    lit,
    shiftright,
    sort_array,
    transform,
    when,
)

from rimewatch.functions.values import flag
from rimewatch.partitioning.blocks import BLOCK, IS_SPLIT, IS_OWNED, Blocks
from rimewatch.partitioning.heavy import HeavyGroups, find_heavy_groups
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join
from rimewatch.partitioning.quantiles import Quantile, exact_quantiles
from rimewatch.partitioning.tasks import shuffle_in_bounded_tasks
from rimewatch.runtime import ScratchSpace, checkpoint, materialize, run_concurrently

_LAST = "_is_last"


def median_table(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    mad_of: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """One row per group. The aggregates in ``also`` are computed on the way."""
    rows = rows.select(*keys, *columns)
    heavy = find_heavy_groups(rows, keys)
    light = shuffle_in_bounded_tasks(
        heavy.outside(rows) if heavy else rows, keys, rows.count()
    )
    table = _light_median_table(light, keys, columns, also, mad_of)
    if heavy is None:
        return table
    with ScratchSpace() as scratch:
        heavy_rows = scratch.store(heavy.inside(rows))
        return table.unionByName(
            _heavy_median_table(heavy_rows, heavy, columns, also, mad_of)
        )


def series_median_table(
    blocks: Blocks,
    columns: Sequence[str],
    mad_of: Sequence[str],
    also: Sequence[Column],
) -> DataFrame:
    """:func:`median_table` per series of cached blocks, which are neither counted nor shuffled."""
    rows = blocks.without_borrowed().rows
    light = rows.filter(~col(IS_SPLIT))
    table = _light_median_table(light, blocks.partition, columns, also, mad_of).drop(
        IS_SPLIT, BLOCK
    )
    if blocks.heavy is None:
        return table
    return table.unionByName(
        _heavy_median_table(rows.filter(IS_SPLIT), blocks.heavy, columns, also, mad_of)
    )


def _light_median_table(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    also: Sequence[Column],
    mad_of: Sequence[str],
) -> DataFrame:
    """One row per group of rows that are already partitioned by ``keys``.

    Beside lists, plain aggregates are not compiled into one loop and take several times as long.
    So they read the same partitions on their own, and the two rows of each group are merged.
    """
    groups = rows.groupBy(*keys)
    medians = (
        groups.agg(*(sort_array(collect_list(c)).alias(c) for c in columns))
        .withColumns({f"n_{c}": F.size(c).cast("long") for c in columns})
        .withColumns({f"median_{c}": _sorted_array_median(c) for c in columns})
        .withColumns({c: _sorted_abs_deviations(c) for c in mad_of})
        .withColumns({f"mad_{c}": _sorted_array_median(c) for c in mad_of})
        .drop(*columns)
    )
    if not also:
        return medians
    both = medians.unionByName(groups.agg(*also), allowMissingColumns=True)
    results = (name for name in both.columns if name not in keys)
    return both.groupBy(*keys).agg(
        *(any_value(name, True).alias(name) for name in results)
    )


def with_median_mad(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Give every row the counts, medians and MADs of its group."""
    heavy = find_heavy_groups(rows, keys)
    if heavy is None:
        return windowed_median_mad(rows, keys, columns)
    light = windowed_median_mad(heavy.outside(rows), keys, columns)
    return light.unionByName(heavy_median_mad(heavy.inside(rows), heavy, columns))


def mark_last_rows(blocks: Blocks) -> Blocks:
    """Prepare for :func:`with_series_median_mad`, in one pass with the row windows that follow."""
    return blocks.with_columns(
        {_LAST: flag(isnull(lead(IS_OWNED).over(blocks.window)))}
    )


def with_series_median_mad(blocks: Blocks, columns: Sequence[str]) -> Blocks:
    """:func:`with_median_mad` per series after :func:`mark_last_rows`, without another shuffle."""
    rows = blocks.without_borrowed().rows
    result = _median_mad_from_last_row(
        rows.filter(~col(IS_SPLIT)), blocks.partition, columns
    )
    if blocks.heavy:
        cut = rows.filter(IS_SPLIT).drop(_LAST)
        result = result.unionByName(heavy_median_mad(cut, blocks.heavy, columns))
    return blocks.with_rows(result)


def windowed_median_mad(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """:func:`with_median_mad` for groups that are known to be light."""
    group = Window.partitionBy(*keys)
    counts = {f"n_{c}": count(c).over(group) for c in columns}
    medians = {f"median_{c}": F.median(c).over(group) for c in columns}
    mads = {f"mad_{c}": F.median(_abs_deviation(c)).over(group) for c in columns}
    return rows.withColumns(counts | medians).withColumns(mads)


def _median_mad_from_last_row(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """:func:`windowed_median_mad` where ``_LAST`` is 1 on one row of each group and else 0.

    ``median`` keeps a boxed counter per value, which costs far more than sorting an array. The
    frame below is empty except on the marked row, so only that row holds and sorts the values.
    """
    group = Window.partitionBy(*keys)
    others = group.orderBy(_LAST).rangeBetween(Window.unboundedPreceding, -1)
    lists = {c: f"_all_{c}" for c in columns}

    def on_last(value: Column) -> Column:
        return when(col(_LAST) == 1, value)

    def with_own(c: str) -> Column:
        appended = concat(lists[c], array(coalesce(c, lit(0.0))))
        return when(isnull(c), col(lists[c])).otherwise(appended)

    results = [f"{prefix}_{c}" for prefix in ("n", "median", "mad") for c in columns]
    return (
        rows.withColumns({lists[c]: collect_list(c).over(others) for c in columns})
        .withColumns({lists[c]: on_last(sort_array(with_own(c))) for c in columns})
        .withColumns({f"n_{c}": array_size(lists[c]).cast("long") for c in columns})
        .withColumns({f"median_{c}": _sorted_array_median(lists[c]) for c in columns})
        .withColumns({lists[c]: _sorted_abs_deviations(c, lists[c]) for c in columns})
        .withColumns({f"mad_{c}": _sorted_array_median(lists[c]) for c in columns})
        .drop(_LAST, *lists.values())
        .withColumns({name: F.max(name).over(group) for name in results})
    )


def with_array_median_mad(rows: DataFrame, column: str) -> DataFrame:
    """Add the median and MAD of each row's own array of values, none of them null."""
    return (
        rows.withColumn("_sorted", sort_array(column))
        .withColumn(f"median_{column}", _sorted_array_median("_sorted"))
        .withColumn("_sorted", _sorted_abs_deviations(column))
        .withColumn(f"mad_{column}", _sorted_array_median("_sorted"))
        .drop("_sorted")
    )


def _count_exprs(columns: Sequence[str]) -> list[Column]:
    return [count(column).alias(f"n_{column}") for column in columns]


def _sorted_array_median(column: str) -> Column:
    """The median of a sorted array."""
    size = F.size(column)
    lower = get(column, shiftright(size - 1, 1))
    upper = get(column, shiftright(size, 1))
    return lower / 2 + upper / 2


def _sorted_abs_deviations(column: str, values: str | None = None) -> Column:
    """Only an empty array has no median. Distances that cannot be null are sorted unboxed."""
    median = coalesce(f"median_{column}", lit(0.0))
    return sort_array(transform(values or column, lambda x: F.abs(x - median)))


def _abs_deviation(column: str) -> Column:
    return F.abs(col(column) - col(f"median_{column}"))


def heavy_median_mad(
    rows: DataFrame, heavy: HeavyGroups, columns: Sequence[str]
) -> DataFrame:
    """:func:`with_median_mad` for the rows of the ``heavy`` groups."""
    rows = materialize(rows)
    table = _heavy_median_table(rows, heavy, columns, also=(), mad_of=columns)
    return null_safe_join(
        rows, broadcast_if_small(table, heavy.count), heavy.keys, "inner"
    )


def _heavy_median_table(
    rows: DataFrame,
    heavy: HeavyGroups,
    columns: Sequence[str],
    also: Sequence[Column],
    mad_of: Sequence[str],
) -> DataFrame:
    """One row per heavy group. ``rows`` is read several times, and is not needed afterwards."""
    keys = heavy.keys

    def search() -> DataFrame:
        wanted = {f"median_{c}": Quantile(col(c)) for c in columns}
        medians = exact_quantiles(rows, keys, wanted, heavy.count)
        if not mad_of:
            return medians
        wanted = {f"mad_{c}": Quantile(_abs_deviation(c)) for c in mad_of}
        mads = exact_quantiles(
            null_safe_join(rows, medians, keys, "inner"), keys, wanted, heavy.count
        )
        return null_safe_join(medians, mads, keys, "left")

    def add_up() -> DataFrame:
        return checkpoint(
            rows.groupBy(*keys).agg(*_count_exprs(columns), *also), heavy.count
        )

    return null_safe_join(
        *run_concurrently(rows.sparkSession, [add_up, search]), keys, "left"
    )
