"""Backfill the stored history with readings that were lost in transmission but uploaded later."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from rimewatch.functions.values import nullify_non_finite
from rimewatch.operators.quality import deduplicate_readings
from rimewatch.runtime import materialize, run_concurrently
from rimewatch.schema import CHANNELS, MEASUREMENTS, SENSOR_SERIES, UPLOAD_SERIES
from rimewatch.sources import uploads
from rimewatch.sources.tables import BatchTable, publish

_KEY = list(SENSOR_SERIES.instant)
_COLUMNS = (*_KEY, "facility", *MEASUREMENTS)


@dataclass(frozen=True)
class ReadingHistory:
    """One row per sensor and timestamp: the collector's first record, otherwise the first uploaded.

    Uploads never overwrite collector records, so the large collector table is written once. A merge
    reads only that table's keys and upserts into the small table of uploaded records.
    """

    spark: SparkSession
    folder: str

    @property
    def quarantine(self) -> BatchTable:
        """Rejected files and lines, and uploaded rows without a timestamp."""
        return BatchTable(self.spark, f"{self.folder}/file_quarantine")

    @property
    def _from_files(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/from_files")

    def _from_collector(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/from_collector")

    def store(self, readings: DataFrame) -> None:
        """Initialize the history from the collector's table, quarantining rows without a timestamp."""
        if self._from_files.batches():
            raise FileExistsError(
                f"files were already merged into the history at {self.folder}"
            )
        deduplicated = deduplicate_readings(
            nullify_non_finite(SENSOR_SERIES.timed(readings), CHANNELS)
        )
        rejected = readings.filter(isnull("ts")).withColumn("reason", lit("bad_ts"))
        writes = (
            lambda: publish(
                deduplicated.select(*_COLUMNS), self.folder, "from_collector"
            ),
            lambda: publish(rejected, self.folder, "collector_quarantine"),
        )
        run_concurrently(self.spark, writes)

    def merge(self, files: DataFrame) -> None:
        """Upsert uploaded readings. The merge is idempotent and independent of batching and order."""
        lines = materialize(uploads.validate_lines(files, uploads.TIMED_READING_FIELDS))
        upserts = deduplicate_readings(uploads.get_accepted_rows(lines), UPLOAD_SERIES)
        upserts = upserts.join(self._from_collector(), _KEY, "left_anti")
        if self._from_files.batches():
            input_order = UPLOAD_SERIES.input_order()
            existing = (
                self._from_files.read()
                .groupBy(*_KEY)
                .agg(F.min(input_order).alias("_held"))
            )
            is_new_or_earlier = isnull("_held") | (input_order < col("_held"))
            upserts = (
                upserts.join(existing, _KEY, "left")
                .filter(is_new_or_earlier)
                .drop("_held")
            )

        rejected = uploads.get_rejected_lines(lines)
        if self.quarantine.batches():
            rejected = rejected.join(
                self.quarantine.read(), list(UPLOAD_SERIES.order), "left_anti"
            )
        writes = (
            lambda: self._from_files.append(upserts),
            lambda: self.quarantine.append(rejected),
        )
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        """Return the full history, with each row's ``origin``."""
        history = self._from_collector().withColumn("origin", lit("collector"))
        if not self._from_files.batches():
            return history
        uploaded = self._from_files.current(_KEY).select(
            *_COLUMNS, lit("file").alias("origin")
        )
        return history.unionByName(uploaded)
