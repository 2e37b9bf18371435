"""Maximal runs of consecutive rows (gaps and islands), found per block and merged across blocks.

Call :func:`number_rows`, filter to the rows that belong to a run, and pass them to
:func:`collapse_runs`. The rows may be filtered, joined or exploded by channel in between.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from rimewatch.functions.values import flag
from rimewatch.partitioning.blocks import BLOCK, IS_OWNED, Blocks

_POSITION = "_position"
_OPENS_BLOCK = "_opens_block"
_CLOSES_BLOCK = "_closes_block"


class RunAggregate(NamedTuple):
    """A per-run aggregate. ``aggregate`` must also be able to combine its own partial results."""

    aggregate: Callable[[Column], Column]
    value: Column


def at_start(value: Column) -> Column:
    """Aggregate to the value on a run's first row."""
    return min_by(value, _POSITION)


def at_end(value: Column) -> Column:
    """Aggregate to the value on a run's last row."""
    return max_by(value, _POSITION)


def number_rows(blocks: Blocks) -> Blocks:
    """Add row numbers and flag the first and last rows owned by each block."""
    window = blocks.window
    return blocks.with_columns(
        {
            _POSITION: row_number().over(window),
            _OPENS_BLOCK: ~lag(IS_OWNED, 1, False).over(window),
            _CLOSES_BLOCK: ~lead(IS_OWNED, 1, False).over(window),
        }
    )


def collapse_runs(
    blocks: Blocks, by: Sequence[str] = (), **extra_measures: RunAggregate
) -> DataFrame:
    """Return one row per run of consecutive rows in a series with the same ``by`` values.

    Each run has the order columns of its first row (as ``first_<name>``), ``start_ts``, ``end_ts``,
    ``n_readings`` and any ``extra_measures``.
    """
    spec = blocks.spec
    measures = {
        **{f"first_{name}": RunAggregate(at_start, col(name)) for name in spec.order},
        "start_ts": RunAggregate(F.min, col(spec.time)),
        "end_ts": RunAggregate(F.max, col(spec.time)),
        "n_readings": RunAggregate(F.sum, lit(1)),
        **extra_measures,
    }
    group_window = Window.partitionBy(*blocks.partition, *by).orderBy(_POSITION)
    partial_runs = (
        blocks.rows.filter(IS_OWNED)
        .withColumn("_piece", col(_POSITION) - row_number().over(group_window))
        .groupBy(*blocks.partition, *by, "_piece")
        .agg(
            F.min(_POSITION).alias("_start"),
            F.max(_OPENS_BLOCK).alias(_OPENS_BLOCK),
            F.max(_CLOSES_BLOCK).alias(_CLOSES_BLOCK),
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in measures.items()
            ),
        )
    )
    runs = (
        _merge_runs_across_blocks(partial_runs, (*spec.keys, *by), measures)
        if blocks.heavy
        else partial_runs
    )
    return runs.select(*spec.keys, *by, *measures)


def _merge_runs_across_blocks(
    partial_runs: DataFrame, keys: Sequence[str], measures: dict[str, RunAggregate]
) -> DataFrame:
    """Merge partial runs that meet at a block boundary.

    Only runs at a boundary, at most two per block, share a window partition.
    """
    at_boundary = col(_OPENS_BLOCK) | col(_CLOSES_BLOCK)
    window = Window.partitionBy(*keys, "_alone").orderBy(BLOCK, "_start")
    continues_run = (
        col(_OPENS_BLOCK)
        & lag(_CLOSES_BLOCK).over(window)
        & (lag(BLOCK).over(window) == col(BLOCK) - 1)
    )
    return (
        partial_runs.withColumn("_alone", when(~at_boundary, struct(BLOCK, "_start")))
        .withColumns(
            {
                "_starts_run": 1 - flag(continues_run),
                _POSITION: row_number().over(window),
            }
        )
        .withColumn("_run", F.sum("_starts_run").over(window))
        .groupBy(*keys, "_alone", "_run")
        .agg(
            *(
                measure.aggregate(col(name)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
