"""Load CSV exports and logs into typed tables, writing rejected lines to quarantine tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rimewatch.runtime import ScratchSpace, run_concurrently
from rimewatch.schema import require_columns
from rimewatch.sources import uploads
from rimewatch.sources.csv_logs import validate_log_lines
from rimewatch.sources.tables import publish


class LoadResult(NamedTuple):
    """The accepted rows, and the quarantined lines with their position, text and reject reason."""

    rows: DataFrame
    quarantine: DataFrame


def load_readings(files: DataFrame, output_dir: str) -> LoadResult:
    """Overwrite the ``readings`` and ``readings_quarantine`` tables from uploaded files."""
    return _load(files, uploads.READING_FIELDS, output_dir, "readings")


def load_labels(files: DataFrame, output_dir: str) -> LoadResult:
    """Overwrite the ``labels`` and ``labels_quarantine`` tables from uploaded files."""
    return _load(files, uploads.LABEL_FIELDS, output_dir, "labels")


def load_reading_logs(
    spark: SparkSession, input_path: str, output_dir: str
) -> LoadResult:
    """Like :func:`load_readings`, but read a plain CSV file or a directory of CSV files."""
    with ScratchSpace() as scratch:
        lines = validate_log_lines(spark, input_path, uploads.READING_FIELDS, scratch)
        return _publish(scratch.store(lines), output_dir, "readings")


def load_label_logs(
    spark: SparkSession, input_path: str, output_dir: str
) -> LoadResult:
    """Like :func:`load_labels`, but read a plain CSV file or a directory of CSV files."""
    with ScratchSpace() as scratch:
        lines = validate_log_lines(spark, input_path, uploads.LABEL_FIELDS, scratch)
        return _publish(scratch.store(lines), output_dir, "labels")


def _load(
    files: DataFrame, fields: Sequence[uploads.Field], output_dir: str, name: str
) -> LoadResult:
    require_columns(files, uploads.UPLOAD_COLUMNS, f"uploaded {name}")
    with ScratchSpace() as scratch:
        return _publish(
            scratch.store(uploads.validate_lines(files, fields)), output_dir, name
        )


def _publish(lines: DataFrame, output_dir: str, name: str) -> LoadResult:
    writes = (
        lambda: publish(uploads.get_accepted_rows(lines), output_dir, name),
        lambda: publish(
            uploads.get_rejected_lines(lines), output_dir, f"{name}_quarantine"
        ),
    )
    return LoadResult(*run_concurrently(lines.sparkSession, writes))
