"""Range checks against static per-channel limits, defined globally or per zone kind."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit, when

from rimewatch.functions.values import (
    any_of,
    finite,
    flag,
    nullify_non_finite,
    explode_by_name,
)
from rimewatch.partitioning.joins import broadcast_if_small, lookup_join
from rimewatch.schema import CHANNELS, SENSOR_SERIES, SeriesSpec


@dataclass(frozen=True)
class Limits:
    """Allowed ranges and the sensor lookup table that determines which of them apply.

    ``ranges`` has limit_id, zone_kind (null for global limits), channel, low_limit and high_limit.
    ``sensors`` has one row per sensor_id, with its zone_kind.
    """

    ranges: DataFrame
    sensors: DataFrame

    def lowest_ceiling(self, channel: str) -> float | None:
        """Return a channel's minimum high limit. Values up to it are not too high in any zone."""
        ranges = self.ranges.filter(col("channel") == channel)
        return ranges.agg(F.min(finite("high_limit"))).first()[0]

    def attach(
        self,
        readings: DataFrame,
        channels: Sequence[str] = CHANNELS,
        spec: SeriesSpec = SENSOR_SERIES,
    ) -> DataFrame:
        """Add ``zone_kind`` and the tightest ``low_<channel>`` and ``high_<channel>`` that apply.

        Non-finite measurements become null. ``readings`` may be a streaming DataFrame. If the
        sensor table is too large to broadcast, skewed sensors are salted by timestamp.
        """
        ranges = nullify_non_finite(self.ranges, ("low_limit", "high_limit"))
        bound_aggs = []
        for channel in channels:
            is_channel = col("channel") == channel
            bound_aggs.append(
                F.max(when(is_channel, col("low_limit"))).alias(f"low_{channel}")
            )
            bound_aggs.append(
                F.min(when(is_channel, col("high_limit"))).alias(f"high_{channel}")
            )

        global_bounds = (
            ranges.filter(isnull("zone_kind")).agg(*bound_aggs).first().asDict()
        )
        zone_bounds = broadcast_if_small(
            ranges.groupBy("zone_kind").agg(*bound_aggs), ranges.count()
        )
        sensor_zones = self.sensors.select("sensor_id", "zone_kind")
        effective_bounds = {
            name: (greatest if name.startswith("low_") else least)(name, lit(bound))
            for name, bound in global_bounds.items()
            if bound is not None
        }
        readings_with_zone = lookup_join(
            nullify_non_finite(readings, channels),
            sensor_zones,
            ["sensor_id"],
            spec.time,
        )
        return readings_with_zone.join(zone_bounds, "zone_kind", "left").withColumns(
            effective_bounds
        )


def is_below_limit(channel: str) -> Column:
    """Return whether a measurement is below its attached lower bound."""
    return col(channel) < col(f"low_{channel}")


def is_above_limit(channel: str) -> Column:
    """Return whether a measurement is above its attached upper bound."""
    return col(channel) > col(f"high_{channel}")


def flag_out_of_range(
    readings: DataFrame, limits: Limits, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Add ``zone_kind`` and ``flag_out_of_range``, which marks readings that breach any limit."""
    breach_flag = flag(
        any_of(
            is_below_limit(channel) | is_above_limit(channel) for channel in channels
        )
    )
    readings_with_bounds = limits.attach(readings, channels)
    return readings_with_bounds.select(
        *readings.columns, "zone_kind", breach_flag.alias("flag_out_of_range")
    )


def limit_breaches(
    readings: DataFrame,
    limits: Limits,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return one row per reading and breached limit.

    Only out-of-range readings are joined to the limits table.
    """
    ranges = limits.ranges.withColumnRenamed("zone_kind", "_for_zone")
    value = col("value")
    low = finite("low_limit")
    high = finite("high_limit")
    return (
        flag_out_of_range(readings, limits, channels)
        .filter(col("flag_out_of_range") == 1)
        .unpivot([*spec.identity, "zone_kind"], list(channels), "channel", "value")
        .join(broadcast_if_small(ranges), "channel")
        .filter(isnull("_for_zone") | (col("_for_zone") == col("zone_kind")))
        .filter((value < low) | (value > high))
        .select(
            *spec.identity,
            "limit_id",
            "channel",
            "value",
            when(value < low, "low").otherwise("high").alias("side"),
            when(value < low, low).otherwise(high).alias("limit_value"),
        )
    )


def threshold_alerts(
    readings: DataFrame,
    limits: Limits,
    spec: SeriesSpec = SENSOR_SERIES,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return one alert per missing or out-of-range measurement. Stateless, so streaming-safe."""

    def get_alert_type(channel: str) -> Column:
        when_missing = when(isnull(channel), "missing")
        return when_missing.when(is_below_limit(channel), "low").when(
            is_above_limit(channel), "high"
        )

    return (
        limits.attach(readings, channels, spec)
        .select(
            *spec.identity,
            explode_by_name("channel", channels, value=col, alert=get_alert_type),
        )
        .filter(col("alert").isNotNull())
    )
