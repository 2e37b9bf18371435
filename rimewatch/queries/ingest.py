"""Queries that ingest uploaded CSV exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from rimewatch.plans.backfill import ReadingHistory
from rimewatch.plans.loading import load_labels, load_readings
from rimewatch.queries import inputs
from rimewatch.runtime import new_work_folder
from rimewatch.sources import uploads
from rimewatch.sources.tables import read_table


def load_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from all uploaded reading files and quarantine the rest."""
    files = read_table(spark, data_dir, "reading_files")
    return load_readings(files, new_work_folder(spark, "load-readings")).rows


def load_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from all uploaded label files and quarantine the rest."""
    files = read_table(spark, data_dir, "label_files")
    return load_labels(files, new_work_folder(spark, "load-labels")).rows


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and line counts of each uploaded reading file."""
    files = read_table(spark, data_dir, "reading_files")
    return uploads.audit_files(uploads.validate_lines(files, uploads.READING_FIELDS))


def merge_file_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading history, backfilled with uploaded readings that the collector missed."""
    history = ReadingHistory(spark, new_work_folder(spark, "history"))
    history.store(inputs.readings(spark, data_dir))
    history.merge(read_table(spark, data_dir, "reading_files"))
    return history.read()
