"""Read the fleet's Parquet input tables and write job outputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from rimewatch.partitioning.tasks import in_bounded_tasks
from rimewatch.runtime import hadoop_path

BATCH = "batch"
REPLACED = "_replaced"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the fleet's input tables."""
    return spark.read.parquet(table_path(data_dir, name))


def prepare_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path for the output ``name``, moving any existing data to a backup first.

    Backups go under ``_replaced``, which Spark's readers ignore, so a mistyped path or a failed
    run never causes data loss.
    """
    target, fs = hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target):
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        backup_path, _ = hadoop_path(spark, f"{folder}/{REPLACED}/{name}-{timestamp}")
        if not (fs.mkdirs(backup_path.getParent()) and fs.rename(target, backup_path)):
            raise OSError(f"cannot set the earlier {folder}/{name} aside")
    return f"{folder}/{name}"


def publish(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the table ``name`` in ``folder``, replacing any existing version, and read it back."""
    path = prepare_output_path(rows.sparkSession, folder, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table partitioned by batch ID.

    Readers see only committed batches (those with a ``_SUCCESS`` marker), which are never
    rewritten. Writes are therefore idempotent: replaying the last batch after a restart neither
    loses nor duplicates rows. To upsert, write new and changed rows and read with :meth:`current`.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._complete("*")

    def has(self, batch_id: int) -> bool:
        """Check whether a batch is committed, without listing the others."""
        return bool(self._complete(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            rows.write.parquet(
                prepare_output_path(self.spark, self.path, f"{BATCH}={batch_id}")
            )

    def append(self, rows: DataFrame) -> None:
        """Write rows as the next batch."""
        self.write(rows, max(self.batches(), default=-1) + 1)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._numbered(batch_ids).drop(BATCH)

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, by batch ID."""
        df = in_bounded_tasks(self._numbered(None), keys)
        columns = df.drop(BATCH).columns
        agg_exprs = (
            max_by(name, BATCH).alias(name) for name in columns if name not in keys
        )
        return df.groupBy(*keys).agg(*agg_exprs).select(*columns)

    def _complete(self, pattern: int | str) -> list[int]:
        marker_glob, fs = hadoop_path(
            self.spark, f"{self.path}/{BATCH}={pattern}/_SUCCESS"
        )
        markers = fs.globStatus(marker_glob) or ()
        folders = (marker.getPath().getParent().getName() for marker in markers)
        return sorted(int(folder.removeprefix(f"{BATCH}=")) for folder in folders)

    def _numbered(self, batch_ids: Sequence[int] | None) -> DataFrame:
        folders = [
            f"{self.path}/{BATCH}={batch_id}"
            for batch_id in batch_ids or self.batches()
        ]
        if not folders:
            raise FileNotFoundError(f"{self.path} holds no complete batch yet")
        return self.spark.read.option("basePath", self.path).parquet(*folders)
