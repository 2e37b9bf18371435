"""Vectorized rolling z-scores for multiple long row windows or many channels.

Spark recomputes a sliding frame for every row, channel and window size. This module instead
streams sorted blocks through NumPy and expands a single window incrementally, emitting scores at
each requested size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, row_number

from rimewatch.functions.arrays import to_matrix
from rimewatch.functions.values import FLOAT_TOLERANCE, nullify_non_finite
from rimewatch.operators.rolling import ZScoreRule
from rimewatch.partitioning.blocks import IS_OWNED, Blocks, split_into_blocks
from rimewatch.schema import CHANNELS, SENSOR_SERIES, SeriesSpec


def max_abs_zscores(
    readings: DataFrame,
    window_sizes: Sequence[int],
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Compute each reading's maximum absolute z-score across channels for each centred window.

    The result has the identity columns and one ``z_<window>`` column per window size.
    """
    rules = [ZScoreRule(size) for size in sorted(set(window_sizes))]
    id_cols = list(spec.identity)
    zscore_cols = [f"z_{rule.window}" for rule in rules]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, output_slice in _iter_overlapping_chunks(batches, *rules[-1].reach):
            block_ids = chunk["_opens_block"].to_numpy().cumsum()
            scores = _iter_window_zscores(
                to_matrix(chunk[channel] for channel in channels), block_ids, rules
            )
            columns = chunk.select(id_cols).columns
            columns += [pa.array(z, mask=np.isnan(z)) for z in scores]
            yield from pa.table(columns, id_cols + zscore_cols)[output_slice].filter(
                chunk[IS_OWNED][output_slice]
            ).to_batches()

    rows = nullify_non_finite(readings.select(*id_cols, *channels), channels)
    schema = ", ".join(
        [rows.select(id_cols).schema.toDDL(), *(f"{z} double" for z in zscore_cols)]
    )
    blocks = split_into_blocks(rows, spec, *rules[-1].reach)
    return _sort_within_partitions(blocks).mapInArrow(score_batches, schema)


def add_final_zscores(
    blocks: Blocks, channels: Sequence[str], rule: ZScoreRule
) -> Blocks:
    """Add ``z_<channel>`` columns, as a faster alternative to ``add_zscores``.

    Use this as the last step on blocks, since later window functions would trigger another shuffle.
    """
    input_cols = blocks.rows.columns
    zscore_cols = [f"z_{channel}" for channel in channels]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, output_slice in _iter_overlapping_chunks(batches, *rule.reach):
            block_ids = chunk["_opens_block"].to_numpy().cumsum()
            scores = (
                _compute_zscores(chunk[channel].to_numpy(), block_ids, rule)
                for channel in channels
            )
            columns = chunk.select(input_cols).columns + [
                pa.array(z, mask=np.isnan(z)) for z in scores
            ]
            yield from pa.table(columns, input_cols + zscore_cols)[
                output_slice
            ].to_batches()

    schema = ", ".join(
        [blocks.rows.schema.toDDL(), *(f"{z} double" for z in zscore_cols)]
    )
    return blocks.with_rows(
        _sort_within_partitions(blocks).mapInArrow(score_batches, schema)
    )


def _sort_within_partitions(blocks: Blocks) -> DataFrame:
    """Sort partitions by block and time, marking each block's first row with ``_opens_block``."""
    spec = blocks.spec
    rows = blocks.rows.withColumn("_opens_block", row_number().over(blocks.window) == 1)
    return rows.sortWithinPartitions(
        *blocks.partition, asc_nulls_last(spec.time), *spec.order
    )


def _compute_zscores(
    values: np.ndarray, block_ids: np.ndarray, rule: ZScoreRule
) -> np.ndarray:
    """Compute rolling z-scores within each block.

    Uses Welford's algorithm, as Spark does, so that constant values have exactly zero variance.
    """
    (before, after), (first_offset, last_offset), n = (
        rule.reach,
        rule.offsets,
        len(values),
    )
    padded_values = np.pad(values.astype(float), (before, after))
    padded_block_ids = np.pad(block_ids, (before, after), constant_values=-1)
    count, total, mean, m2 = np.zeros((4, n))
    for start in range(before + first_offset, before + last_offset + 1):
        shifted = padded_values[start : start + n]
        is_valid = (padded_block_ids[start : start + n] == block_ids) & ~np.isnan(
            shifted
        )
        count += is_valid
        total += np.where(is_valid, shifted, 0)
        delta = np.where(is_valid, shifted - mean, 0)
        mean_update = delta / np.maximum(count, 1)
        mean += mean_update
        m2 += delta * (delta - mean_update)
    count[(count < rule.min_periods) | (m2 == 0)] = np.nan
    scores = (values - total / count) / np.sqrt(m2 / (count - 1))
    return np.where(np.abs(scores) <= FLOAT_TOLERANCE, 0, scores)


def _iter_overlapping_chunks(
    batches: Iterator[pa.RecordBatch], before: int, after: int
) -> Iterator[tuple[pa.Table, slice]]:
    """Yield overlapping chunks, each with the slice of rows whose windows it fully contains."""
    carryover, output_start = [], 0
    for batch in batches:
        chunk = pa.concat_tables([*carryover, pa.table(batch)])
        output_end = max(len(chunk) - after, output_start)
        yield chunk, slice(output_start, output_end)
        carryover = [chunk[max(output_end - before, 0) :]]
        output_start = min(output_end, before)
    for chunk in carryover:
        yield chunk, slice(output_start, None)


def _iter_window_zscores(
    values: np.ndarray, block_ids: np.ndarray, rules: list[ZScoreRule]
) -> Iterator[np.ndarray]:
    """Yield each row's maximum absolute z-score across channels, one array per rule.

    Sums accumulate differences from the current row's value, so they are exactly 0 for constant
    values.
    """
    count, total, sum_squares = (np.zeros(values.shape) for _ in range(3))
    seen_offsets = set()
    for rule in rules:
        first_offset, last_offset = rule.offsets
        for offset in sorted(set(range(first_offset, last_offset + 1)) - seen_offsets):
            current = slice(max(-offset, 0), max(len(values) - offset, 0))
            shifted = slice(max(offset, 0), max(len(values) + offset, 0))
            delta = values[shifted] - values[current]
            delta[np.flatnonzero(block_ids[shifted] != block_ids[current])] = np.nan
            is_missing = np.isnan(delta)
            delta[is_missing] = 0
            count[current] += ~is_missing
            total[current] += delta
            sum_squares[current] += delta * delta
            seen_offsets.add(offset)
        n = np.where((count >= rule.min_periods) & (sum_squares > 0), count, np.nan)
        z = np.abs(total / n) / np.sqrt((sum_squares - total * total / n) / (n - 1))
        yield np.fmax.reduce(z, axis=1)
