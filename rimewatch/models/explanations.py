"""Explain isolation forest outliers by each feature's contribution and direction of deviation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    lit,
    posexplode,
    sort_array,
)

from rimewatch.functions.arrays import to_list_array, to_matrix
from rimewatch.functions.values import finite, record, safe_divide
from rimewatch.models.forest import FLAG, SCORE, Forest
from rimewatch.models.scaling import SCALING_STATS_COL
from rimewatch.models.trees import Trees
from rimewatch.operators.verdicts import filter_positives
from rimewatch.schema import SENSOR_SERIES, SeriesSpec


def explain_outliers(
    scored_df: DataFrame, forest: Forest, spec: SeriesSpec = SENSOR_SERIES
) -> DataFrame:
    """Return one row per flagged reading and contributing feature, ranked by contribution.

    A reading is flagged when few splits isolate it. ``contribution`` is a feature's share of the
    reduction in path length. The top feature is always included, along with any other that exceeds
    an equal share. ``usual_value`` is the sensor's median, and ``deviations`` the signed z-score.
    """
    scaling = forest.scaling
    trees = Trees.from_nodes(forest.nodes) if len(forest.nodes) else None

    @arrow_udf("array<double>")
    def compute_path_reductions(*features: pa.Array) -> pa.Array:
        reductions = np.maximum(trees.shortcuts(to_matrix(features)), 0)
        return to_list_array(
            reductions.ravel(), np.full(len(reductions), len(features))
        )

    reductions = col("_saved")
    attributions = (
        record(
            contribution=safe_divide(reductions[index], col("_all_saved")),
            feature=lit(name),
            value=finite(name).cast("double"),
            usual_value=col(f"{SCALING_STATS_COL}.{name}.median"),
            deviations=col(f"scaled_{name}"),
        )
        for index, name in enumerate(scaling.features)
    )
    ranked = posexplode(sort_array(array(*attributions), asc=False))
    equal_share = 1 / len(scaling.features)
    return (
        scaling.standardize(filter_positives(scored_df, FLAG), keep_statistics=True)
        .withColumn("_saved", compute_path_reductions(*scaling.columns))
        .withColumn(
            "_all_saved", aggregate(reductions, lit(0.0), lambda acc, x: acc + x)
        )
        .select(*spec.identity, SCORE, ranked.alias("_index", "_finding"))
        .filter((col("_index") == 0) | (col("_finding.contribution") > equal_share))
        .select(
            *spec.identity,
            SCORE,
            (col("_index") + 1).alias("rank"),
            col("_finding.feature").alias("channel"),
            "_finding.contribution",
            "_finding.value",
            "_finding.usual_value",
            "_finding.deviations",
        )
    )
