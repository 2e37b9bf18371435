"""Synthetic test data for a small sensor fleet, covering all known edge cases."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from rimewatch.schema import (
    AIRFLOW,
    CHANNELS,
    CO2,
    DOOR,
    HUMIDITY,
    MEASUREMENTS,
    POWER,
    PRESSURE,
    TEMPERATURE,
    VIBRATION,
)

START = datetime(2025, 3, 29)
MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)

_CHANNEL_BASELINES = dict(zip(CHANNELS, (-20.0, 85.0, 3.5, 550.0, 2.5, 2.0, 28.0)))
_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()

READINGS_SCHEMA = pa.schema(
    {"reading_id": _ID, "ts": _TIME, "sensor_id": _TEXT, "facility": _TEXT}
    | {name: pa.int32() if name == DOOR else pa.float64() for name in MEASUREMENTS}
    | {"received_at": _TIME}
)

HEADER = ",".join(("ts", "sensor_id", "facility", *MEASUREMENTS))


def make_csv_line(**overrides: str) -> str:
    """Build a CSV line matching ``HEADER`` from valid defaults and the given overrides."""
    fields = {"ts": "2025-03-30 02:30:00", "sensor_id": "plain", "facility": "Quay"}
    fields |= {name: str(_CHANNEL_BASELINES.get(name, 0)) for name in MEASUREMENTS}
    return ",".join((fields | overrides).values())


# Deliberately malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    make_csv_line()[:25]: "wrong_field_count",
    make_csv_line(temperature_c="-20,5"): "wrong_field_count",
    " ": "wrong_field_count",
    '"' + 'x""' * 20_000: "bad_quoting",
    make_csv_line(facility='"Open'): "bad_quoting",
    make_csv_line(facility='Mid"dle'): "bad_quoting",
    make_csv_line(facility='"Closed" early'): "bad_quoting",
    HEADER: "bad_ts",
    make_csv_line(ts="2025-02-30 00:00:00"): "bad_ts",
    make_csv_line(ts="2025-03-30 24:00:00"): "bad_ts",
    make_csv_line(ts="2025-03-30 23:59:60"): "bad_ts",
    make_csv_line(ts="2025-03-30T02:30:00"): "bad_ts",
    make_csv_line(ts="2025-03-30 02:30:00.1234567"): "bad_ts",
    make_csv_line(sensor_id=""): "bad_sensor_id",
    make_csv_line(sensor_id='""'): "bad_sensor_id",
    make_csv_line(door_status="1.0"): "bad_door_status",
    make_csv_line(door_status="NaN"): "bad_door_status",
    make_csv_line(door_status="2147483648"): "bad_door_status",
    make_csv_line(airflow_ms=" 2.0"): "bad_airflow_ms",
    make_csv_line(airflow_ms="2d"): "bad_airflow_ms",
    make_csv_line(airflow_ms="nan"): "bad_airflow_ms",
    make_csv_line(airflow_ms="Infinity"): "bad_airflow_ms",
    make_csv_line(airflow_ms="1e999"): "bad_airflow_ms",
    make_csv_line(airflow_ms='"2,5"'): "bad_airflow_ms",
}
GOOD_LINES = (
    make_csv_line(),
    make_csv_line(),
    make_csv_line(ts=""),
    make_csv_line(ts='""', facility="NaN"),
    make_csv_line(ts="2025-03-30 02:31:00.5", facility='" Dock ""A"", 冷蔵 "'),
    make_csv_line(
        ts="2025-03-30 02:31:00.500000", facility="back\\slash\\", door_status="-7"
    ),
    make_csv_line(
        sensor_id="upload only",
        temperature_c="NaN",
        humidity_pct="",
        airflow_ms='"+.5e1"',
    ),
)


def _make_healthy_readings(
    sensor_id: str,
    num_rows: int,
    interval: timedelta = 15 * MINUTE,
    start: datetime = START,
):
    """Generate healthy readings with a two-hour cycle, noise and a one-minute arrival delay."""
    rng = np.random.default_rng([num_rows, *sensor_id.encode()])
    index = np.arange(num_rows)
    readings = pd.DataFrame(
        {"ts": [start + interval * int(i) for i in index], "sensor_id": sensor_id}
    )
    for channel, baseline in _CHANNEL_BASELINES.items():
        variation = np.sin(index * np.pi / 4) + rng.normal(size=num_rows)
        readings[channel] = (baseline + abs(baseline) / 50 * variation).round(2)
    return readings.assign(
        facility="Quay", door_status=0.0, received_at=readings["ts"] + MINUTE
    )


def _make_skewed_readings() -> pd.DataFrame:
    """Generate a skewed sensor with half of all rows, and faults and duplicate groups longer than a block."""
    readings = _make_healthy_readings(
        "rig", 1500, timedelta(seconds=170, microseconds=250_001)
    )
    readings.loc[100:450, AIRFLOW] = np.nan
    readings.loc[300:700, TEMPERATURE] = -12.1
    readings.loc[500:900, DOOR] = 1
    readings.loc[1000:1330, "ts"] = readings.loc[1000, "ts"]
    readings.loc[1000:1330, "received_at"] = readings.loc[1000, "received_at"]
    readings.loc[1100:1400, PRESSURE] -= np.arange(301) * 0.5
    null_ts_readings = (
        _make_healthy_readings("rig", 200).assign(ts=pd.NaT).astype(readings.dtypes)
    )
    return pd.concat([readings, null_ts_readings]).assign(facility="Trial store")


def _make_faulty_readings() -> pd.DataFrame:
    readings = _make_healthy_readings("faulty", 300)
    readings.loc[20:26, [TEMPERATURE, DOOR]] = [-9.0, 1]
    readings.loc[23, [TEMPERATURE, DOOR]] = np.nan
    readings.loc[[40, 250], POWER] = 11.0
    readings.loc[60, [HUMIDITY, CO2]] = [np.inf, -np.inf]
    readings.loc[[70, 140], [TEMPERATURE, VIBRATION]] = [[-999.0, 9999.0]] * 2
    readings.loc[80:84, AIRFLOW] = [0.0, -0.0, 0.0, -0.0, 0.0]
    readings.loc[200:225, PRESSURE] -= np.arange(26) * 0.4
    readings.loc[[0, 1, 298, 299], list(CHANNELS)] = np.nan
    readings.loc[150:155, "facility"] = [
        None,
        "",
        " QUAY ",
        'a "b",\r\nc\nd\re',
        "#冷\\",
        '"',
    ]
    delays = [60 * MINUTE, 60 * MINUTE + MICROSECOND, 50 * MINUTE, 30 * 60 * MINUTE]
    for i in range(5, 280, 9):
        readings.loc[i, "received_at"] = readings.loc[i, "ts"] + delays[i % 4]
    duplicates = readings.loc[[10, 10, 11]].assign(
        temperature_c=[-21.0, np.nan, readings.loc[11, TEMPERATURE]]
    )
    return pd.concat([readings.drop(range(100, 112)), duplicates])


def _make_boundary_readings() -> pd.DataFrame:
    """Generate over-temperature readings with gaps of exactly and just over 20, 40, 60 and 120 minutes."""
    gaps = [
        minutes * MINUTE + offset
        for minutes in (20, 40, 60, 120)
        for offset in (timedelta(), MICROSECOND)
    ]
    readings = _make_healthy_readings("borderline", 8).assign(
        temperature_c=np.arange(8.0), door_status=1.0
    )
    readings["ts"] = START + 280 * MINUTE + pd.Series(gaps).cumsum()
    return readings.assign(received_at=readings["ts"])


def _make_readings() -> pd.DataFrame:
    fast_clock = _make_healthy_readings("fast clock", 200).assign(facility=None)
    fast_clock["received_at"] -= 300 * MINUTE
    sensor_readings = [
        _make_skewed_readings(),
        _make_faulty_readings(),
        _make_boundary_readings(),
        fast_clock,
        _make_healthy_readings("plain", 120).assign(
            co2_level_ppm=np.nan, door_status=np.nan
        ),
        _make_healthy_readings("constant", 200).assign(
            **{
                channel: baseline + 0.1
                for channel, baseline in _CHANNEL_BASELINES.items()
            }
        ),
        _make_healthy_readings(
            "clock reset", 30, start=datetime(1969, 12, 31, 21, 7)
        ).assign(received_at=START),
        _make_healthy_readings("", 2),
        _make_healthy_readings("single", 1),
        _make_healthy_readings("untimed", 14),
    ]
    readings = pd.concat(sensor_readings, ignore_index=True)
    readings.loc[readings["sensor_id"] == "untimed", "ts"] = pd.NaT
    readings = readings.sample(frac=1, random_state=1, ignore_index=True)
    return readings.assign(reading_id=readings.index * 7 - 1000).sample(
        frac=1, random_state=2
    )


def _make_readings_table(readings: pd.DataFrame) -> pa.Table:
    """Convert readings to Arrow, storing missing values as NaN or null in alternating channels."""
    columns = [
        pa.array(
            readings[field.name],
            field.type,
            from_pandas=field.name not in CHANNELS[::2],
        )
        for field in READINGS_SCHEMA
    ]
    return pa.table(columns, READINGS_SCHEMA)


def _make_labels(readings: pd.DataFrame) -> pa.Table:
    rng = np.random.default_rng(3)
    labels = readings.sample(frac=1.5, replace=True, random_state=4, ignore_index=True)
    labels.loc[:20, "sensor_id"] = "RIG"
    is_anomaly = (
        (labels[DOOR] == 1) | (labels[PRESSURE] < 24) | (rng.random(len(labels)) < 0.1)
    )
    null_mask = rng.random(len(labels)) < 0.05
    anomaly_types = ["leak", "leak|door", "leak|leak", "door|", " Door", "", None]
    return pa.table(
        {
            "label_id": rng.permutation(len(labels)),
            "ts": pa.array(labels["ts"], _TIME),
            "sensor_id": labels["sensor_id"],
            "is_anomaly": pa.array(is_anomaly.astype("int32"), mask=null_mask),
            "anomaly_type": pa.array(rng.choice(anomaly_types, len(labels)), _TEXT),
        }
    )


def _make_table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.table([list(column) for column in zip(*rows)], pa.schema(column_types))


def _make_files_table(contents: list[str | None]) -> pa.Table:
    rows = [
        (file_id, "export.csv", START + (file_id * 5 % 13) * 300 * MINUTE, content)
        for file_id, content in enumerate(contents)
    ]
    return _make_table(
        rows, file_id=_ID, file_name=_TEXT, uploaded_at=_TIME, content=_TEXT
    )


def _make_reading_files() -> pa.Table:
    def reverse_and_pad_fields(line: str, extra_field: str) -> str:
        return ",".join([extra_field, *reversed(line.split(",")), extra_field])

    exported_readings = (
        _make_faulty_readings()
        .replace([np.inf, -np.inf], np.nan)
        .assign(facility="Quay", door_status=0)
    )
    return _make_files_table(
        [
            "\n".join([HEADER, *GOOD_LINES, "", *BAD_LINES]),
            "\ufeff"
            + "\r\n".join([HEADER.replace("ts", '"ts"', 1), "", *GOOD_LINES, ""]),
            "\n".join(
                [
                    reverse_and_pad_fields(HEADER, "battery"),
                    reverse_and_pad_fields(GOOD_LINES[-1], "?"),
                ]
            ),
            None,
            "",
            "\ufeff",
            HEADER,
            f"\n{HEADER}\n{make_csv_line()}\n",
            f"{HEADER},ts\n{make_csv_line()},\n",
            f"{HEADER.upper()}\n{make_csv_line()}\n\n{make_csv_line()}",
            exported_readings.assign(sensor_id="exported")[HEADER.split(",")].to_csv(
                index=False
            ),
        ]
    )


def _make_label_files() -> pa.Table:
    lines = [
        "anomaly_type,junk,is_anomaly,sensor_id,ts",
        '"leak|door, ajar",?,1,plain,2025-03-30 02:30:00',
        ",?,0,plain,2025-03-30 02:30:00",
        " padded ,,,plain,",
        ",?,2,plain,2025-03-30 02:30:00",
        ",?,01,plain,2025-03-30 02:30:00",
        ",?,1,,2025-03-30 02:30:00",
        *(f"door,,1,exported,{START + step * 15 * MINUTE}" for step in range(20, 27)),
    ]
    return _make_files_table(
        ["\n".join(lines), None, f"{HEADER},is_anomaly\n{make_csv_line()},1"]
    )


def _make_sensors() -> pa.Table:
    rows = [
        ("rig", "Trial store", "frozen", date(2024, 1, 1)),
        ("faulty", None, "frozen", None),
        ("borderline", None, "frozen", None),
        ("fast clock", None, "Frozen", None),
        ("constant", "Quay", None, None),
        ("plain", "Quay", "chilled", None),
        ("spare", "Quay", "produce", None),
    ]
    return _make_table(
        rows, sensor_id=_TEXT, facility=_TEXT, zone_kind=_TEXT, installed_on=pa.date32()
    )


def _make_channel_limits() -> pa.Table:
    rows = [
        (1, None, PRESSURE, 24.0, None),
        (2, None, TEMPERATURE, -45.0, 5.0),
        (3, "frozen", TEMPERATURE, float("nan"), -17.0),
        (4, "chilled", TEMPERATURE, float("inf"), float("-inf")),
        (5, "chilled", AIRFLOW, 2.05, 1.95),
        (6, None, DOOR, None, 0.0),
        (7, "ripening", CO2, None, 1.0),
    ]
    limit_fields = {"low_limit": pa.float64(), "high_limit": pa.float64()}
    return _make_table(
        rows, limit_id=_ID, zone_kind=_TEXT, channel=_TEXT, **limit_fields
    )


def _make_service_visits() -> pa.Table:
    """Generate visits on the readings' 15-minute grid, with some duplicates, null ends and negative durations."""
    rng, rows = np.random.default_rng(5), []
    for visit_id, sensor_id in enumerate(
        ["rig"] * 200 + ["faulty"] * 9 + ["constant", "gone", None]
    ):
        start = START + int(rng.integers(-100, 220)) * 15 * MINUTE
        end = start + int(rng.integers(-3, 8)) * 15 * MINUTE if visit_id % 7 else None
        work_kind = ("repair", "inspection", "Repair", None)[visit_id % 4]
        rows.append(
            (
                visit_id,
                sensor_id,
                start if visit_id % 11 else None,
                end,
                work_kind,
                "made up",
            )
        )
    visit_fields = {
        "started_at": _TIME,
        "ended_at": _TIME,
        "work_kind": _TEXT,
        "note": _TEXT,
    }
    return _make_table(rows + rows[::5], visit_id=_ID, sensor_id=_TEXT, **visit_fields)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all seven tables to ``output_dir`` as Parquet files."""
    readings = _make_readings()
    tables = {
        "readings": _make_readings_table(readings),
        "reading_labels": _make_labels(readings),
        "reading_files": _make_reading_files(),
        "label_files": _make_label_files(),
        "sensors": _make_sensors(),
        "channel_limits": _make_channel_limits(),
        "service_visits": _make_service_visits(),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
