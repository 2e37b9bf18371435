"""Manually entered ground-truth labels, used for evaluation only and never read by detectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    last,
    lit,
    min_by,
    struct,
    when,
)

from rimewatch.functions.values import flag
from rimewatch.partitioning.blocks import IS_OWNED, Blocks
from rimewatch.partitioning.heavy import find_heavy_groups, max_group_rows
from rimewatch.partitioning.joins import (
    broadcast_if_small,
    hint_hash_join_if_bounded,
    null_safe_join,
    enable_skew_join_optimization,
)
from rimewatch.schema import LABEL_SERIES, SeriesSpec

LABEL_COL = "is_anomaly"
FAULT_TYPES_COL = "anomaly_type"

# Expected sample size for a (series, timestamp) key at the group size limit. A quarter of this is
# the threshold for treating the key as skewed.
_SAMPLE_PER_SKEWED_BLOCK = 256
# Up to this many labels, no join hint is set, so Spark may broadcast the fault labels.
_FEW_LABELS = 1_000_000
# Labels allowed per block, as a multiple of its reading limit, before they are pruned.
_LABELS_PER_READING = 2


def _first_label_aggregates(labels: DataFrame, spec: SeriesSpec) -> list[Column]:
    """Build a separate first-value aggregate per column so that Spark can prune unused columns."""
    value_cols = (name for name in labels.columns if name not in spec.instant)
    return [min_by(name, spec.input_order()).alias(name) for name in value_cols]


def get_first_labels(labels: DataFrame, spec: SeriesSpec = LABEL_SERIES) -> DataFrame:
    """Return the first label entered per series and timestamp, even if later labels conflict."""
    return labels.groupBy(*spec.instant).agg(*_first_label_aggregates(labels, spec))


def _null_safe_join_keys(labels: DataFrame, spec: SeriesSpec) -> dict[str, Column]:
    """Build non-null join keys equivalent to null-safe equality on series and timestamp."""
    join_keys = {}
    for name, dtype in labels.select(*spec.instant).dtypes:
        placeholder = lit(
            "1970-01-01" if dtype.startswith(("date", "time")) else "0"
        ).cast(dtype)
        join_keys |= {
            f"_{name}_or_filler": coalesce(name, placeholder),
            f"_no_{name}": isnull(name),
        }
    return join_keys


def attach_labels[Rows: (DataFrame, Blocks)](
    readings: Rows, labels: DataFrame, spec: SeriesSpec = LABEL_SERIES
) -> Rows:
    """Join each reading to its first label, avoiding fan-out on duplicate timestamps.

    ``spec`` describes the labels. Readings with a missing or undecided label count as normal. Label
    columns that collide with reading columns get the suffix ``_truth``. Labels are grouped and
    joined on the same keys, so each side is shuffled once. Skewed (series, timestamp) keys use a
    broadcast join instead. Readings already in blocks of the labels' series are not reshuffled.
    """
    if isinstance(readings, Blocks):
        return _attach_labels_in_blocks(readings, labels, spec)
    rename_map = _resolve_name_collisions(readings, labels, spec)
    join_keys = _null_safe_join_keys(labels, spec)
    sample_fraction = min(
        1.0, _SAMPLE_PER_SKEWED_BLOCK / max_group_rows(readings.sparkSession)
    )
    sample = readings.select(*spec.instant).sample(sample_fraction, seed=0)
    skewed_keys = find_heavy_groups(sample, spec.instant, _SAMPLE_PER_SKEWED_BLOCK // 4)

    first_labels = (
        labels.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(*_first_label_aggregates(labels, spec))
    )
    non_skewed = (
        skewed_keys.outside(readings) if skewed_keys else readings
    ).withColumns(join_keys)
    labelled = non_skewed.join(
        first_labels.withColumnsRenamed(rename_map), list(join_keys), "left"
    ).drop(*join_keys)
    if skewed_keys:
        skewed_labels = get_first_labels(
            skewed_keys.inside(labels), spec
        ).withColumnsRenamed(rename_map)
        skewed_labels = broadcast_if_small(skewed_labels, skewed_keys.count)
        labelled = labelled.unionByName(
            null_safe_join(
                skewed_keys.inside(readings), skewed_labels, spec.instant, "left"
            )
        )
    label_col = rename_map.get(LABEL_COL, LABEL_COL)
    return labelled.withColumn(label_col, flag(col(label_col) == 1))


def _resolve_name_collisions(
    readings: DataFrame, labels: DataFrame, spec: SeriesSpec
) -> dict[str, str]:
    colliding_cols = (set(readings.columns) & set(labels.columns)) - set(spec.instant)
    return {name: f"{name}_truth" for name in colliding_cols}


def _attach_labels_in_blocks(
    blocks: Blocks, labels: DataFrame, spec: SeriesSpec
) -> Blocks:
    """Union labels with the readings and forward-fill the first label within each timestamp.

    The first label sorts immediately before its readings. The readings end up in series order, so
    downstream row windows reuse this sort. Overlap rows that a block does not own may be left
    unlabelled.
    """
    if spec.instant != blocks.spec.instant:
        return blocks.with_rows(attach_labels(blocks.rows, labels, spec))
    rename_map = _resolve_name_collisions(blocks.rows, labels, spec)
    value_cols = [
        rename_map.get(name, name)
        for name in labels.columns
        if name not in spec.instant
    ]
    block_labels = blocks.locate(labels.filter(spec.input_order().isNotNull()))
    combined = blocks.with_guests(
        _limit_labels_per_block(blocks, block_labels, spec).withColumnsRenamed(
            rename_map
        )
    )

    label = col("_label")
    is_label = isnull(IS_OWNED)
    latest_first = (desc(rename_map.get(name, name)) for name in spec.order)
    sort_order = asc_nulls_last(spec.time), *blocks.spec.order, IS_OWNED, *latest_first
    running_window = blocks.window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_label = last(when(is_label, struct(spec.time, *value_cols)), True).over(
        running_window
    )
    is_same_timestamp = label[spec.time].eqNullSafe(col(spec.time))
    label_col = rename_map.get(LABEL_COL, LABEL_COL)
    return blocks.with_rows(
        combined.rows.withColumn("_label", preceding_label)
        .filter(~is_label)
        .withColumns(
            {name: when(is_same_timestamp, label[name]) for name in value_cols}
        )
        .withColumn(label_col, flag(col(label_col) == 1))
        .drop("_label")
    )


def _limit_labels_per_block(
    blocks: Blocks, block_labels: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """In blocks with too many labels, keep only the first per timestamp that has a reading."""
    max_labels = _LABELS_PER_READING * max_group_rows(block_labels.sparkSession)
    oversized_blocks = find_heavy_groups(block_labels, blocks.partition, max_labels)
    if oversized_blocks is None:
        return block_labels
    reading_keys = null_safe_join(
        blocks.rows.select(*spec.instant),
        oversized_blocks.sizes,
        spec.keys,
        "left_semi",
    )
    first_labels = get_first_labels(oversized_blocks.inside(block_labels), spec)
    matched_labels = null_safe_join(
        first_labels, reading_keys.distinct(), spec.instant, "left_semi"
    )
    return oversized_blocks.outside(block_labels).unionByName(matched_labels)


def get_fault_labels(labels: DataFrame, spec: SeriesSpec = LABEL_SERIES) -> DataFrame:
    """Return the first labels that report a fault, the small subset needed for evaluation."""
    faults = get_first_labels(labels, spec).filter(col(LABEL_COL) == 1)
    return faults.drop(*spec.order)


def add_anomaly_labels(
    rows: DataFrame, labels: DataFrame, spec: SeriesSpec = LABEL_SERIES
) -> DataFrame:
    """Add ``is_anomaly`` and, for faults, ``anomaly_type``. Cheaper than :func:`attach_labels`."""
    return _join_anomaly_labels(rows, labels, spec, "left").withColumn(
        LABEL_COL, flag(col(LABEL_COL) == 1)
    )


def filter_labelled_anomalies(
    rows: DataFrame, labels: DataFrame, spec: SeriesSpec = LABEL_SERIES
) -> DataFrame:
    """Return the rows whose first label reports a fault, joined with that label."""
    return _join_anomaly_labels(rows, labels, spec, "inner")


def _join_anomaly_labels(
    rows: DataFrame, labels: DataFrame, spec: SeriesSpec, how: str
) -> DataFrame:
    faults = get_fault_labels(labels, spec)
    n_labels = labels.count()
    if n_labels > _FEW_LABELS:
        faults = hint_hash_join_if_bounded(faults, n_labels)
    return null_safe_join(
        enable_skew_join_optimization(rows), faults, spec.instant, how
    )


def label_coverage(
    readings: DataFrame, labels: DataFrame, spec: SeriesSpec = LABEL_SERIES
) -> DataFrame:
    """Count unlabelled readings, orphan labels and timestamps with label conflicts per series."""
    is_label = col("_is_label")
    label_value = col(LABEL_COL)
    combined = readings.select(
        *spec.instant, lit(False).alias("_is_label")
    ).unionByName(
        labels.select(*spec.instant, lit(True).alias("_is_label"), LABEL_COL),
        allowMissingColumns=True,
    )
    timestamp_counts = combined.groupBy(*spec.instant).agg(
        count_if(~is_label).alias("_readings"),
        count_if(is_label).alias("_labels"),
        (bool_or(label_value == 1) & bool_or(label_value == 0)).alias("_conflict"),
    )
    n_readings = col("_readings")
    n_labels = col("_labels")
    return timestamp_counts.groupBy(*spec.keys).agg(
        F.sum(n_readings).alias("n_readings"),
        F.sum(n_labels).alias("n_labels"),
        F.sum(n_readings * flag(n_labels == 0)).alias("n_unlabelled"),
        F.sum(n_labels * flag(n_readings == 0)).alias("n_orphan_labels"),
        count_if("_conflict").alias("n_conflicts"),
    )
