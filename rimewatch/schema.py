"""Telemetry column names, schemas and time series specifications."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

TEMPERATURE = "temperature_c"
HUMIDITY = "humidity_pct"
DOOR = "door_status"
POWER = "power_consumption_kwh"
CO2 = "co2_level_ppm"
VIBRATION = "compressor_vibration_mms"
AIRFLOW = "airflow_ms"
PRESSURE = "refrigerant_pressure_psi"

# Channels are the continuous measurements. Door status is not a channel, but is a model feature.
CHANNELS = (TEMPERATURE, HUMIDITY, POWER, CO2, VIBRATION, AIRFLOW, PRESSURE)
FEATURES = (*CHANNELS, DOOR)

# All measurement columns, in the order used by tables and exports.
MEASUREMENTS = (TEMPERATURE, HUMIDITY, DOOR, POWER, CO2, VIBRATION, AIRFLOW, PRESSURE)

DOOR_SENSITIVE_CHANNELS = (TEMPERATURE, HUMIDITY, CO2, POWER)
WEAR_CHANNELS = (PRESSURE, VIBRATION)
CHART_CHANNELS = (TEMPERATURE, PRESSURE, VIBRATION, POWER)

READINGS_SCHEMA = (
    "reading_id bigint, ts timestamp_ntz, sensor_id string, facility string, "
    + "".join(
        f"{name} {'int' if name == DOOR else 'double'}, " for name in MEASUREMENTS
    )
    + "received_at timestamp_ntz"
)
UPLOADS_SCHEMA = (
    "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string"
)


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys and sort order that define a time series.

    Rows with equal ``keys`` form a series, ordered by ``time`` (a ``timestamp_ntz``, nulls last)
    and then by ``order``. The ``order`` columns represent input order and must uniquely identify
    a row.
    """

    keys: tuple[str, ...] = ("sensor_id",)
    time: str = "ts"
    order: tuple[str, ...] = ("reading_id",)

    def __post_init__(self) -> None:
        if not self.keys or not self.order:
            raise ValueError(
                "a series needs key and order columns; a constant key will do"
            )

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that identify a row in the output."""
        return (*self.order, *self.keys, self.time)

    @property
    def instant(self) -> tuple[str, ...]:
        """The key columns for deduplicating readings and joining them to labels."""
        return (*self.keys, self.time)

    def input_order(self) -> Column:
        """Return a single sort key that orders rows by input order."""
        return col(self.order[0]) if len(self.order) == 1 else struct(*self.order)

    def timed(self, df: DataFrame) -> DataFrame:
        """Return the rows with a non-null timestamp."""
        return df.filter(col(self.time).isNotNull())


SENSOR_SERIES = SeriesSpec()
LABEL_SERIES = SeriesSpec(order=("label_id",))
UPLOAD_SERIES = SeriesSpec(order=("file_id", "line_no"))


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: tuple[str, ...], input_name: str) -> None:
    """Fail fast with :class:`MissingColumnsError` if ``df`` is missing any of ``columns``."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{input_name}: required columns are absent: {', '.join(missing_columns)}"
        )
