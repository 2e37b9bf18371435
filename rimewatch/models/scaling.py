"""Per-sensor feature preprocessing: median imputation followed by standardisation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    sqrt,
    struct,
    var_pop,
    when,
)

from rimewatch.functions.values import (
    snap_to_zero,
    finite,
    nullify_non_finite,
    record,
    safe_divide,
)
from rimewatch.partitioning.joins import (
    broadcast_if_small,
    hint_hash_join_if_bounded,
    is_broadcastable,
    null_safe_join,
)
from rimewatch.partitioning.medians import median_table
from rimewatch.runtime import checkpoint
from rimewatch.schema import FEATURES, SENSOR_SERIES

# Struct column with the per-feature statistics of a reading's group; null for an unknown group.
SCALING_STATS_COL = "_scaling"
_STATISTICS_PER_FEATURE = 3


@dataclass(frozen=True)
class Scaling:
    """Fitted statistics, one row per group.

    ``table`` has the keys, ``n_rows`` and, per feature, a struct of its ``median`` and of the
    ``mean`` and population ``std`` after imputation. A constant or all-null feature has no ``std``.
    """

    table: DataFrame
    keys: tuple[str, ...]
    n_groups: int
    n_rows: int

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        keys: Sequence[str] = SENSOR_SERIES.keys,
        features: Sequence[str] = FEATURES,
    ) -> "Scaling":
        """Fit the statistics in one aggregation, adjusting for imputation analytically."""
        features_df = readings.select(
            *keys, *(col(name).cast("double") for name in features)
        )
        features_df = nullify_non_finite(features_df, features)
        table = median_table(features_df, keys, features, also=cls.summaries(features))
        return cls.from_medians(checkpoint(table), keys, features)

    @staticmethod
    def summaries(features: Sequence[str]) -> list[Column]:
        """Return the aggregates that :meth:`from_medians` needs in addition to the medians."""
        aggregates = [count("*").alias("n_rows")]
        for name in features:
            variance = when(F.min(name) < F.max(name), var_pop(name))
            aggregates += [
                avg(name).alias(f"mean_{name}"),
                variance.alias(f"variance_{name}"),
            ]
        return aggregates

    @classmethod
    def from_medians(
        cls, table: DataFrame, keys: Sequence[str], features: Sequence[str]
    ) -> "Scaling":
        """Build from a materialised table of each group's medians and :meth:`summaries`."""
        stats_cols = (_stats_after_imputation(name).alias(name) for name in features)
        return cls.from_table(table.select(*keys, "n_rows", *stats_cols), keys)

    @classmethod
    def from_table(cls, table: DataFrame, keys: Sequence[str]) -> "Scaling":
        """Build from previously stored statistics."""
        n_groups, n_rows = table.agg(count("*"), F.sum("n_rows")).first()
        return cls(table, tuple(keys), n_groups, n_rows or 0)

    @property
    def features(self) -> list[str]:
        """The input columns."""
        return [
            name for name in self.table.columns if name not in (*self.keys, "n_rows")
        ]

    @property
    def columns(self) -> list[str]:
        """The columns that :meth:`standardize` adds."""
        return [f"scaled_{name}" for name in self.features]

    def impute(self, readings: DataFrame) -> DataFrame:
        """Add median-imputed ``filled_<feature>`` columns, leaving the originals unchanged."""
        imputed_cols = {
            f"filled_{name}": _impute_median(name) for name in self.features
        }
        return self._attach(readings).withColumns(imputed_cols).drop(SCALING_STATS_COL)

    def standardize(
        self, readings: DataFrame, keep_statistics: bool = False
    ) -> DataFrame:
        """Add ``scaled_<feature>``: 0 for constant features, and null only for unknown groups."""
        scaled_cols = {f"scaled_{name}": _standardise(name) for name in self.features}
        df = self._attach(readings).withColumns(scaled_cols)
        df = df.withColumns({name: snap_to_zero(col(name)) for name in self.columns})
        return df if keep_statistics else df.drop(SCALING_STATS_COL)

    def _attach(self, readings: DataFrame) -> DataFrame:
        """Left-join the group statistics to the readings.

        If the statistics are too large to broadcast, prefer a hash join to avoid sorting readings.
        """
        estimated_size = self.n_groups * _STATISTICS_PER_FEATURE
        table = broadcast_if_small(self.table, estimated_size)
        if not is_broadcastable(self.table, estimated_size):
            table = hint_hash_join_if_bounded(
                table, estimated_size * len(self.features)
            )
        stats_df = table.select(
            *self.keys, struct(*self.features).alias(SCALING_STATS_COL)
        )
        return null_safe_join(readings, stats_df, self.keys, "left")


def _impute_median(name: str) -> Column:
    return coalesce(finite(name), col(f"{SCALING_STATS_COL}.{name}.median"))


def _standardise(name: str) -> Column:
    stats = col(f"{SCALING_STATS_COL}.{name}")
    return when(
        isnotnull(SCALING_STATS_COL),
        safe_divide(_impute_median(name) - stats["mean"], stats["std"]),
    )


def _stats_after_imputation(name: str) -> Column:
    """Adjust the non-null values' statistics as if each null were imputed with the median."""
    median = col(f"median_{name}")
    mean = col(f"mean_{name}")
    non_null_fraction = col(f"n_{name}") / col("n_rows")
    offset = median - mean
    mean_shift = (1 - non_null_fraction) * offset
    variance = non_null_fraction * (col(f"variance_{name}") + mean_shift * offset)
    return record(median=median, mean=mean + mean_shift, std=sqrt(variance))
