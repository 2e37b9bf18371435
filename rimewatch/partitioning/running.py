"""Cumulative, reverse cumulative and whole-series aggregates for series that may span blocks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, first, greatest, lag, least, when

from rimewatch.functions.moments import (
    Scope,
    in_group,
    merged,
    moments_of,
    pool_moments,
)
from rimewatch.functions.values import record
from rimewatch.partitioning.blocks import BLOCK, IS_SPLIT, Blocks
from rimewatch.partitioning.heavy import max_group_rows
from rimewatch.partitioning.joins import broadcast_if_small, null_safe_join


class MergeableAggregate(NamedTuple):
    """Functions to aggregate values, aggregate partial results, and merge two results in one row."""

    of_values: Callable[[Column, Scope], Column]
    of_parts: Callable[[Column, Scope], Column]
    of_pair: Callable[[Column, Column], Column]


def _min_aggregate(value: Column, scope: Scope) -> Column:
    return scope(F.min(value))


def _max_aggregate(value: Column, scope: Scope) -> Column:
    return scope(F.max(value))


def _pool_partial_moments(part: Column, scope: Scope) -> Column:
    return pool_moments(part, scope(first(part["mean"], ignorenulls=True)), scope)


MINIMUM = MergeableAggregate(_min_aggregate, _min_aggregate, least)
MAXIMUM = MergeableAggregate(_max_aggregate, _max_aggregate, greatest)
MOMENTS = MergeableAggregate(moments_of, _pool_partial_moments, merged)


class RunningAggregate(NamedTuple):
    """A cumulative ``summary`` of ``value``, reversed if ``onward``. Includes the current row."""

    summary: MergeableAggregate
    value: Column
    onward: bool = False


def _cumulative_scope(window: WindowSpec) -> Scope:
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lambda aggregate: aggregate.over(frame)


def with_running_aggregates(blocks: Blocks, **columns: RunningAggregate) -> Blocks:
    """Add running aggregates that span whole series. The blocks must not contain overlap rows."""
    if blocks.heavy:
        blocks = _with_cross_block_aggregates(blocks, columns)
    blocks = blocks.with_columns(
        {
            name: aggregate.of_values(
                value,
                _cumulative_scope(blocks.reverse_window if reverse else blocks.window),
            )
            for name, (aggregate, value, reverse) in columns.items()
        }
    )
    if not blocks.heavy:
        return blocks
    merged_columns = {
        name: agg.summary.of_pair(col(name), col(f"_carry_{name}"))
        for name, agg in columns.items()
    }
    return blocks.with_rows(
        blocks.rows.withColumns(merged_columns).drop(*(f"_carry_{n}" for n in columns))
    )


def with_series_aggregates(
    blocks: Blocks, aggregates: dict[str, Column], by: Sequence[str] = ()
) -> Blocks:
    """Add whole-series aggregates to every row, optionally grouped further by ``by``.

    Unsplit series use a window; split series are aggregated across their blocks and joined back.
    """
    rows = blocks.without_borrowed().rows
    is_unsplit = ~col(IS_SPLIT)
    block_window = Window.partitionBy(*blocks.partition, *by)
    if not blocks.heavy:
        return blocks.with_rows(
            rows.withColumns({n: a.over(block_window) for n, a in aggregates.items()})
        )
    keys = (*blocks.spec.keys, *by)
    totals = (
        rows.filter(IS_SPLIT).groupBy(*keys).agg(record(**aggregates).alias("_whole"))
    )
    max_groups = blocks.heavy.total_rows if by else blocks.heavy.count
    totals = broadcast_if_small(totals, max_groups * len(aggregates))
    columns = {
        name: when(is_unsplit, aggregate.over(block_window)).otherwise(
            col("_whole")[name]
        )
        for name, aggregate in aggregates.items()
    }
    return blocks.with_rows(
        null_safe_join(rows, totals, keys, "left").withColumns(columns).drop("_whole")
    )


def _with_cross_block_aggregates(
    blocks: Blocks, columns: dict[str, RunningAggregate]
) -> Blocks:
    """Add the aggregate of all preceding (or following) blocks to each row, from per-block partials."""
    partials = (
        blocks.rows.filter(IS_SPLIT)
        .groupBy(*blocks.partition)
        .agg(
            *(
                agg.summary.of_values(agg.value, in_group).alias(name)
                for name, agg in columns.items()
            )
        )
    )
    series_window = Window.partitionBy(*blocks.spec.keys)
    for name, agg in columns.items():
        window = series_window.orderBy(desc(BLOCK) if agg.onward else asc(BLOCK))
        partials = partials.withColumn(
            name, agg.summary.of_parts(col(name), _cumulative_scope(window))
        )
        partials = partials.withColumn(f"_carry_{name}", lag(name).over(window)).drop(
            name
        )

    heavy = blocks.heavy
    block_count = (
        heavy.total_rows // max_group_rows(partials.sparkSession) + heavy.count
    )
    carry_over = broadcast_if_small(partials, block_count)
    return blocks.with_rows(
        null_safe_join(blocks.rows, carry_over, blocks.partition, "left")
    )
