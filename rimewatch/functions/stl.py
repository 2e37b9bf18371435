"""Seasonal-trend decomposition using LOESS (Cleveland et al. 1990) as a UDF on array columns."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Limits memory use: smoothing needs about a dozen working copies of each batch.
_VALUES_PER_BATCH = 32_768


@dataclass(frozen=True)
class StlSettings:
    """Seasonal period and odd smoothing spans. The defaults suit a two-hour compressor cycle."""

    period: int = 8
    seasonal_span: int = 7
    trend_span: int = 17
    low_pass_span: int = 9
    passes: int = 5

    def __post_init__(self) -> None:
        spans = (self.seasonal_span, self.trend_span, self.low_pass_span)
        if (
            self.period < 2
            or self.passes < 1
            or any(s < 5 or s % 2 == 0 for s in spans)
        ):
            raise ValueError("STL needs a period from 2, a pass, and odd spans from 5")

    @property
    def min_length(self) -> int:
        """Minimum series length needed to fill every smoothing window."""
        return max(
            self.period * self.seasonal_span, self.trend_span, self.low_pass_span
        )

    @property
    def reach(self) -> int:
        """Upper bound on the distance at which an input affects a result, even at series edges."""
        subseries_span = self.period * self.seasonal_span
        moving_avg_span = 2 * self.period + 3
        return self.passes * (
            subseries_span + moving_avg_span + self.low_pass_span + self.trend_span
        )


def stl(series: Column, settings: StlSettings) -> Column:
    """Decompose an array with no gaps into a struct of ``trend`` and ``seasonal`` arrays."""

    @arrow_udf("trend array<double>, seasonal array<double>")
    def decompose_lists(list_array: pa.Array) -> pa.Array:
        return _decompose_lists(list_array, settings)

    return decompose_lists(series)


def _decompose_lists(list_array: pa.Array, settings: StlSettings) -> pa.Array:
    values = list_array.flatten().to_numpy()
    lengths = list_array.value_lengths().to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    trend = np.empty_like(values)
    seasonal = np.empty_like(values)
    for length in np.unique(lengths):
        starts = offsets[:-1][lengths == length, None]
        batch_size = max(1, _VALUES_PER_BATCH // length)
        for batch_start in range(0, len(starts), batch_size):
            indices = starts[batch_start : batch_start + batch_size] + np.arange(length)
            trend[indices], seasonal[indices] = _decompose(values[indices], settings)
    components = [
        pa.ListArray.from_arrays(offsets, component) for component in (trend, seasonal)
    ]
    return pa.StructArray.from_arrays(components, ["trend", "seasonal"])


def _decompose(
    observed: np.ndarray, settings: StlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of equal-length series, one series per row."""
    period = settings.period
    trend = np.zeros_like(observed)
    cycles = np.empty((len(observed), observed.shape[1] + 2 * period))
    for _ in range(settings.passes):
        detrended = observed - trend
        for phase in range(period):
            subseries = np.s_[:, phase::period]
            cycles[subseries] = _loess(
                detrended[subseries], settings.seasonal_span, beyond=1
            )
        low_pass = cycles
        for window_size in (period, period, 3):
            low_pass = sliding_window_view(low_pass, window_size, axis=1).mean(axis=2)
        seasonal = cycles[:, period:-period] - _loess(low_pass, settings.low_pass_span)
        trend = _loess(observed - seasonal, settings.trend_span)
    return trend, seasonal


def _loess(series: np.ndarray, span: int, beyond: int = 0) -> np.ndarray:
    """Apply tricube-weighted local linear regression, extrapolating ``beyond`` points per side."""
    length = series.shape[1]
    positions = np.arange(-beyond, length + beyond)[:, None]
    neighbours = np.clip(positions - span // 2, 0, length - span) + np.arange(span)
    x = neighbours - positions
    weight = (1 - (np.abs(x) / np.abs(x).max(axis=1, keepdims=True)) ** 3) ** 3
    s0, s1, s2 = ((weight * x**power).sum(axis=1, keepdims=True) for power in range(3))
    intercept_weights = weight * (s2 - s1 * x) / (s0 * s2 - s1 * s1)
    return sum(
        series[:, neighbours[:, j]] * intercept_weights[:, j] for j in range(span)
    )
