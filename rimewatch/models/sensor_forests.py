"""Per-sensor isolation forests, each thresholded on that sensor's own score distribution.

A sensor's trees depend only on its row count and on the rows with the lowest hash values, so both
execution paths build the same trees. A non-skewed sensor is fitted and scored in one task. A skewed
sensor is fitted on just those rows, scored in slices that each get a copy of its trees, and
thresholded with a count-based exact quantile.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from rimewatch.functions.arrays import repartition_and_group, to_matrix
from rimewatch.functions.values import flag
from rimewatch.models.forest import FLAG, SCORE, ForestSettings, candidate_rate
from rimewatch.models.scaling import Scaling
from rimewatch.models.trees import NODE_SCHEMA, Draws, Trees
from rimewatch.partitioning.heavy import (
    GROUP_SIZE,
    HeavyGroups,
    find_heavy_groups,
    max_group_rows,
    uniform_hash,
)
from rimewatch.partitioning.joins import null_safe_join
from rimewatch.partitioning.quantiles import Quantile, exact_quantiles
from rimewatch.runtime import checkpoint, materialize
from rimewatch.schema import SENSOR_SERIES, SeriesSpec


def flag_outliers_per_sensor(
    readings: DataFrame,
    spec: SeriesSpec = SENSOR_SERIES,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each reading's identity columns with the score and flag from its sensor's forest."""
    scaling = Scaling.fit(readings, spec.keys, settings.features)
    sample_hash = uniform_hash(lit(settings.seed), *spec.order).alias("_ticket")
    df = scaling.standardize(readings).select(
        *spec.identity, *scaling.columns, sample_hash
    )
    skewed = find_heavy_groups(readings, spec.keys)
    scores = _score_unsplit_sensors(
        skewed.outside(df) if skewed else df, spec, scaling, settings
    )
    if skewed:
        scores = scores.unionByName(
            _score_in_slices(df, skewed, spec, scaling.columns, settings)
        )
    return scores.withColumn(FLAG, flag(col(SCORE) < 0))


@lru_cache(maxsize=128)
def _sample_tree_rows(
    n_rows: int, n_trees: int, sample_size: int, seed: int
) -> np.ndarray:
    """Return each tree's sample as hash ranks. Sensors with equal row counts share the result."""
    rng = np.random.default_rng(seed)
    samples = [
        rng.choice(n_rows, sample_size, False, shuffle=False) for _ in range(n_trees)
    ]
    # Hash order is random, so the sampled indices can be remapped to the lowest-ranked rows.
    unique_indices, ranks = np.unique(samples, return_inverse=True)
    return ranks.reshape(n_trees, sample_size).astype(
        np.min_scalar_type(len(unique_indices))
    )


def _make_tree_builder(
    columns: Sequence[str], settings: ForestSettings
) -> Callable[[pa.Table, int], Trees]:
    """Return a function that builds trees from a sensor's lowest-hash rows and total row count."""
    draws = Draws.make(
        settings.seed, range(settings.trees), settings.sample_size, len(columns)
    )

    def build_trees(table: pa.Table, n_rows: int) -> Trees:
        samples = _sample_tree_rows(
            n_rows, settings.trees, min(settings.sample_size, n_rows), settings.seed
        )
        sorted_features = to_matrix(table[name] for name in columns)[
            table["_ticket"].to_numpy().argsort()
        ]
        return Trees.grow_on(sorted_features, samples, draws)

    return build_trees


def _score_schema(df: DataFrame, spec: SeriesSpec) -> str:
    return f"{df.select(*spec.identity).schema.toDDL()}, {SCORE} double"


def _score_unsplit_sensors(
    df: DataFrame, spec: SeriesSpec, scaling: Scaling, settings: ForestSettings
) -> DataFrame:
    id_cols = list(spec.identity)
    columns = scaling.columns
    build_trees = _make_tree_builder(columns, settings)

    def fit_and_score(table: pa.Table) -> pa.Table:
        raw_scores = build_trees(table, len(table)).raw_scores(
            to_matrix(table[name] for name in columns)
        )
        scores = raw_scores - np.quantile(raw_scores, settings.contamination)
        return table.select(id_cols).append_column(SCORE, pa.array(scores))

    grouped = repartition_and_group(df, *spec.keys, row_count=scaling.n_rows)
    return grouped.applyInArrow(fit_and_score, _score_schema(df, spec))


def _fit_skewed_sensor_forests(
    df: DataFrame, skewed: HeavyGroups, columns: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit a forest per skewed sensor and return its nodes. ``df`` must include ``GROUP_SIZE``."""
    build_trees = _make_tree_builder(columns, settings)
    keys = skewed.keys

    def fit(table: pa.Table) -> pa.Table:
        nodes = build_trees(table, table[GROUP_SIZE][0].as_py()).to_nodes(
            np.arange(settings.trees)
        )
        for key in keys:
            nodes = nodes.append_column(key, pa.repeat(table[key][0], len(nodes)))
        return nodes

    n_samples = settings.trees * settings.sample_size
    candidates = df.filter(col("_ticket") < candidate_rate(n_samples, col(GROUP_SIZE)))
    grouped = repartition_and_group(
        candidates, *keys, row_count=min(skewed.count * n_samples, skewed.total_rows)
    )
    return grouped.applyInArrow(
        fit, f"{NODE_SCHEMA}, {df.select(*keys).schema.toDDL()}"
    )


def _score_in_slices(
    df: DataFrame,
    skewed: HeavyGroups,
    spec: SeriesSpec,
    columns: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    id_cols = list(spec.identity)
    slice_keys = (*spec.keys, "_slice")

    def score_slice(table: pa.Table, nodes: pa.Table) -> pa.Table:
        raw_scores = Trees.from_nodes(nodes).raw_scores(
            to_matrix(table[name] for name in columns)
        )
        return table.select(id_cols).append_column(SCORE, pa.array(raw_scores))

    df = skewed.with_size(df)
    nodes = checkpoint(_fit_skewed_sensor_forests(df, skewed, columns, settings))
    n_slices = ceil(col(GROUP_SIZE) / max_group_rows(df.sparkSession))
    salted = df.withColumn("_slice", pmod(xxhash64(*spec.order), n_slices))
    slice_ids = explode(sequence(lit(0), n_slices - 1))
    replicas = skewed.with_size(nodes).withColumn("_slice", slice_ids)
    salted, replicas = (
        repartition_and_group(side, *slice_keys, row_count=skewed.total_rows)
        for side in (salted, replicas)
    )
    raw_scores = materialize(
        salted.cogroup(replicas).applyInArrow(score_slice, _score_schema(df, spec))
    )

    quantiles = {"_cutoff": Quantile(col(SCORE), settings.contamination)}
    cutoffs = exact_quantiles(raw_scores, spec.keys, quantiles, skewed.count)
    scored = null_safe_join(raw_scores, cutoffs, spec.keys, "inner")
    return scored.select(*id_cols, (col(SCORE) - col("_cutoff")).alias(SCORE))
