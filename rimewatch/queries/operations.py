"""Operational queries for incidents, facility reports and maintenance."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.operators import episodes, facilities, maintenance
from rimewatch.operators.verdicts import detect_rules
from rimewatch.queries import inputs
from rimewatch.sources.tables import read_table


def anomaly_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive rule-flagged readings into intervals, listing the detectors that fired."""
    return episodes.anomaly_intervals(inputs.readings(spark, data_dir))


def door_open_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each door opening with its peak temperature and whether the door was left open."""
    return episodes.door_openings(inputs.readings(spark, data_dir))


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals above the storage temperature limit, with exposure in degree-minutes."""
    readings = inputs.readings(spark, data_dir)
    return episodes.temperature_excursions(readings, inputs.limits(spark, data_dir))


def facility_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged readings and sensors per facility and day, with facility and fleet totals."""
    return facilities.daily_report(detect_rules(inputs.readings(spark, data_dir)))


def facility_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute windows in which most of a facility's sensors breach a limit."""
    readings = inputs.readings(spark, data_dir)
    return facilities.site_wide_events(readings, inputs.limits(spark, data_dir))


def maintenance_attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three units per facility by drift-flagged readings since their last repair."""
    return maintenance.rank_maintenance_priorities(
        detect_rules(inputs.readings(spark, data_dir)),
        read_table(spark, data_dir, "sensors"),
        read_table(spark, data_dir, "service_visits"),
    )


def anomaly_service_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each anomaly interval to any overlapping service work and its follow-up visit."""
    visits = read_table(spark, data_dir, "service_visits")
    return maintenance.service_followup(anomaly_intervals(spark, data_dir), visits)
