"""Tests that labelling results is lossless and needs only one shuffle of the packed readings."""

import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rimewatch.operators.labels import attach_labels
from rimewatch.partitioning.blocks import Blocks, split_into_blocks
from rimewatch.partitioning.packing import Packing
from rimewatch.plans.detection import run_detection
from rimewatch.queries import inputs
from rimewatch.runtime import materialize, session_settings
from rimewatch.schema import CHANNELS, SENSOR_SERIES, SeriesSpec
from rimewatch.sources.tables import publish
from tests.building import make_readings
from tests.comparing import assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_keys(df: DataFrame, capsys) -> list[str]:
    """Return the first partition key of each hash shuffle in the physical plan."""
    df.explain()
    return re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)


def test_run_detection_does_not_shuffle_verdicts(
    spark, odd_dir, odd_readings, tmp_path, capsys
):
    shuffle_keys = {}

    def spy_publish(df: DataFrame, folder: str, name: str) -> DataFrame:
        if name == "results":
            shuffle_keys[name] = get_shuffle_keys(df, capsys)
        return publish(df, folder, name)

    with session_settings(spark, NO_BROADCAST_CONF):
        run_detection(
            odd_readings,
            inputs.labels(spark, odd_dir),
            str(tmp_path),
            publisher=spy_publish,
        )
    assert shuffle_keys == {"results": []}


def make_events(
    spark, id_column: str, count: int, sensor_expr: str, minute_expr: str
) -> DataFrame:
    return spark.range(count).selectExpr(
        f"xxhash64(id, {count}) AS {id_column}",
        f"string({sensor_expr}) AS sensor_id",
        f"TIMESTAMP_NTZ '2025-03-30 00:00:00' + INTERVAL 1 MINUTE * ({minute_expr}) AS ts",
        "'store ' || id % 5 AS facility",
    )


def make_labels(spark, count: int, sensor_expr: str, minute_expr: str) -> DataFrame:
    labels = make_events(spark, "label_id", count, sensor_expr, minute_expr)
    return labels.withColumn("is_anomaly", expr("int(nullif(pmod(label_id, 3), 2))"))


@pytest.mark.parametrize("packed", [False, True])
def test_labels_attach_to_every_block_with_matching_timestamp(
    spark, tiny_groups, packed
):
    sensor_expr = "if(id % 50 = 0, 9, nullif(id % 2, 1))"
    minute_expr = "CASE id % 3 WHEN 0 THEN 70 WHEN 1 THEN id div 9 END"
    readings = make_events(spark, "reading_id", 3000, sensor_expr, minute_expr)
    labels = make_labels(spark, 900, sensor_expr, "nullif(id div 4, 5)")
    blocks = split_into_blocks(readings, SENSOR_SERIES, 3, 1, packed=packed)
    assert blocks.heavy.count == 2
    assert_same_rows(
        attach_labels(blocks, labels).to_rows(), attach_labels(readings, labels)
    )


@pytest.mark.parametrize("n_readings, n_labels", [(400, 0), (0, 10)])
def test_attach_labels_handles_empty_inputs(spark, tiny_groups, n_readings, n_labels):
    readings = materialize(
        make_events(spark, "reading_id", n_readings, "id < 20", "id")
    )
    labels = materialize(make_labels(spark, n_labels, "true", "id"))
    blocks = split_into_blocks(readings, SENSOR_SERIES, packed=True)
    assert_same_rows(
        attach_labels(blocks, labels).to_rows(), attach_labels(readings, labels)
    )


def test_labels_can_match_multiple_series(spark):
    readings = make_events(spark, "reading_id", 60, "id % 3", "id div 15")
    labels = make_labels(spark, 20, "0", "id div 5").drop("sensor_id")
    facility_spec = SeriesSpec(keys=("facility",), order=("label_id",))
    labelled = attach_labels(
        split_into_blocks(readings, SENSOR_SERIES), labels, facility_spec
    ).to_rows()
    assert labelled.dropna(subset="label_id").count() == 60
    assert_same_rows(labelled, attach_labels(readings, labels, facility_spec))


def test_block_size_is_bounded_with_duplicate_and_unmatched_labels(
    spark, tiny_groups, monkeypatch
):
    readings = make_events(
        spark, "reading_id", 1000, "id < 20", "if(id % 2 = 0, id, 7)"
    )
    duplicates = make_labels(spark, 4000, "false", "7")
    unmatched = make_labels(spark, 5000, "true", "id")
    labels = materialize(duplicates.union(unmatched))
    sizes = []
    original_with_guests = Blocks.with_guests

    def spy_with_guests(blocks: Blocks, labels_df: DataFrame) -> Blocks:
        combined = original_with_guests(blocks, labels_df)
        sizes.extend(
            row["count"]
            for row in combined.rows.groupBy(*combined.partition).count().collect()
        )
        return combined

    monkeypatch.setattr(Blocks, "with_guests", spy_with_guests)
    labelled = attach_labels(split_into_blocks(readings, SENSOR_SERIES), labels)
    assert max(sizes) < 3 * tiny_groups
    assert_same_rows(labelled.to_rows(), attach_labels(readings, labels))


def test_packing_encodes_short_decimals_and_strings(spark):
    channels = dict.fromkeys(CHANNELS, [-18.27, 0.001, 1048.575, -1048.575])
    df = make_readings(spark, **channels).select("facility", *CHANNELS)
    packed = Packing.fit(df).pack(df)
    assert len(packed.columns) == len(df.columns) + 4
    assert packed.select(*df.columns).dropna("all").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_packing_round_trip_is_lossless(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "rimewatch.partitioning.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    numbers = [
        -18.27,
        1048.575,
        -1048.575,
        1048.576,
        -1048.576,
        9999.0,
        0.1 + 0.2,
        0.0005,
        0.0,
    ]
    numbers += [-0.0, 5e-324, 1.7e308, math.inf, -math.inf, math.nan, None]
    channels = {name: numbers[i:] + numbers[:i] for i, name in enumerate(CHANNELS)}
    facilities = [
        "Quay",
        "quay",
        " Quay ",
        "",
        None,
        '冷蔵, "Ost"',
        "x" * 400,
        "unlisted",
    ] * 2
    df = make_readings(spark, facility=facilities, **channels)
    packing = Packing.fit(df.filter("facility != 'unlisted'"))
    restored = packing.unpack(packing.pack(df).repartition(3))
    assert restored.dtypes == df.dtypes
    assert sorted(map(repr, restored.collect())) == sorted(map(repr, df.collect()))
