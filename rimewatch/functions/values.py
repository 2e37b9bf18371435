"""Helpers for null handling, flags, floating-point comparisons and unpivoting by channel."""

import math
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

# Differences below this are floating-point noise: probes report two or three decimals.
FLOAT_TOLERANCE = 1e-9


def finite(column: str) -> Column:
    """Return the value, or null if NaN or infinite. Spark treats NaN as greater than any limit."""
    value = col(column)
    return when(F.abs(value.cast("double")) < math.inf, value)


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values in ``columns`` with null."""
    return df.withColumns({column: finite(column) for column in columns})


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``FLOAT_TOLERANCE`` of zero with exactly 0."""
    return when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)


def exceeds(score: Column, threshold: float) -> Column:
    """Return whether the score, rounded to nine decimals, exceeds the threshold.

    Low-precision measurements often equal a threshold exactly, and floating-point error must not
    change the result in those cases.
    """
    return score >= threshold + FLOAT_TOLERANCE / 2


def flag(predicate: Column) -> Column:
    """Return 1 where the predicate is true, and 0 where it is false or null."""
    return when(predicate, 1).otherwise(0)


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine the predicates with logical OR."""
    return reduce(operator.or_, predicates, lit(False))


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine the predicates with logical AND."""
    return reduce(operator.and_, predicates, lit(True))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or null if any term is null."""
    return reduce(operator.add, terms)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def explode_by_name(
    label_col: str, names: Sequence, **fields: Callable[..., Column]
) -> Column:
    """Explode to one row per name, with the name in ``label_col`` and each field computed for it."""
    return inline(
        array(
            *(
                record(
                    **{label_col: lit(name)},
                    **{key: fn(name) for key, fn in fields.items()},
                )
                for name in names
            )
        )
    )


def prefixed_col(prefix: str) -> Callable[[str], Column]:
    """Return a getter for prefixed columns: ``prefixed_col("z")("a")`` is the column ``z_a``."""
    return lambda name: col(f"{prefix}_{name}")
