"""Mergeable summary statistics (count, mean, variance and range) stored in one struct.

The struct has the fields ``n``, ``mean``, ``m2`` (the sum of squared deviations from the mean),
``low`` and ``high``. For empty input, ``n`` is 0 and the rest are null. Merging follows Chan, Golub
and LeVeque (1983), so it is numerically stable when the variance is tiny relative to the mean.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from rimewatch.functions.values import snap_to_zero, record

# Determines how an aggregate is evaluated: directly in ``groupBy().agg()``, or over a window.
Scope = Callable[[Column], Column]


def in_group(aggregate: Column) -> Column:
    """Return the aggregate unchanged; the scope for a plain ``groupBy``."""
    return aggregate


def moments_of(value: Column, scope: Scope = in_group) -> Column:
    """Aggregate values into a moments struct."""
    n = scope(count(value))
    return record(
        n=n,
        mean=scope(avg(value)),
        m2=scope(var_pop(value)) * n,
        low=scope(F.min(value)),
        high=scope(F.max(value)),
    )


def pool_moments(moments: Column, reference: Column, scope: Scope = in_group) -> Column:
    """Aggregate partial moments. ``reference`` is any value near the means, the same for all."""
    offset = moments["mean"] - reference
    n = coalesce(scope(F.sum(moments["n"])), lit(0))
    shift = try_divide(scope(F.sum(moments["n"] * offset)), n)
    return record(
        n=n,
        mean=scope(F.max(reference)) + shift,
        m2=F.abs(
            scope(F.sum(moments["m2"] + moments["n"] * offset * offset))
            - n * shift * shift
        ),
        low=scope(F.min(moments["low"])),
        high=scope(F.max(moments["high"])),
    )


def merged(left: Column, right: Column) -> Column:
    """Merge two moments structs; either may be empty or null."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    weight = right["n"] / n
    combined = record(
        n=n,
        mean=left["mean"] + delta * weight,
        m2=left["m2"] + right["m2"] + delta * delta * left["n"] * weight,
        low=least(left["low"], right["low"]),
        high=greatest(left["high"], right["high"]),
    )
    return (
        when((left["n"] > 0) & (right["n"] > 0), combined)
        .when(right["n"] > 0, right)
        .otherwise(coalesce(left, right))
    )


def sample_std(moments: Column) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for constant values."""
    m2 = when(moments["low"] == moments["high"], 0.0).otherwise(moments["m2"])
    return when(moments["n"] > 1, sqrt(m2 / (moments["n"] - 1)))


def baseline_stat_columns(moments: Column) -> list[Column]:
    """Return the summary statistic columns for a baseline report."""
    return [
        moments["n"].alias("n_values"),
        snap_to_zero(moments["mean"]).alias("mean"),
        snap_to_zero(sample_std(moments)).alias("std"),
        snap_to_zero(moments["low"]).alias("min_value"),
        snap_to_zero(moments["high"]).alias("max_value"),
    ]
