"""Spark session setup, shared scratch storage and lineage truncation."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# These settings improve performance and cleanup; they do not affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    SKEW_SETTING: "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# For steps that end by writing a table, after which their shuffle files are no longer needed.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BYTES_PER_SPLIT = 8 * 2**20
_ROWS_PER_TASK = 1_000_000
_MAX_LOCAL_ROWS = 10_000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` may supply the master."""
    builder = SparkSession.builder.appName("rimewatch")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary directory, since its executors share one disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rimewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """Return a unique working path for ``job`` under the shared directory."""
    return f"{shared_folder(spark)}/rimewatch/{job}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _store(rows: DataFrame) -> tuple[DataFrame, Callable[[], object]]:
    """Write ``rows`` to a new table in the shared directory and return it with a cleanup callback."""
    spark = rows.sparkSession
    location = new_work_folder(spark, "scratch")
    rows.write.parquet(location)
    path, fs = hadoop_path(spark, location)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(location), lambda: fs.delete(
        path, True
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory, so it survives executor loss.

    Later reads benefit from column pruning, and the planner knows the table's actual size.
    The table is deleted when the application exits.
    """
    return _store(rows)[0]


class ScratchSpace(AbstractContextManager):
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._removers: dict[DataFrame, Callable[[], object]] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` like :func:`materialize`, but delete the table when the context exits."""
        table, cleanup = _store(rows)
        self._removers[table] = cleanup
        return table

    def store_parts(
        self, rows: DataFrame, partition_col: Column
    ) -> dict[int, DataFrame]:
        """Like :meth:`store`, but write one table per integer ``partition_col`` value in a single job."""
        spark, partitions = rows.sparkSession, {}
        location = new_work_folder(spark, "scratch")
        rows.withColumn("_part", partition_col).write.partitionBy("_part").parquet(
            location
        )
        path, fs = hadoop_path(spark, location)
        fs.deleteOnExit(path)
        for partition_dir in (
            entry.getPath() for entry in fs.listStatus(path) if entry.isDirectory()
        ):
            table = spark.read.schema(rows.schema).parquet(
                f"{location}/{partition_dir.getName()}"
            )
            self._removers[table] = partial(fs.delete, partition_dir, True)
            partitions[int(partition_dir.getName().removeprefix("_part="))] = table
        return partitions

    def release(self, table: DataFrame) -> None:
        """Delete a table returned by :meth:`store` before the context exits."""
        self._removers.pop(table)()

    def __exit__(self, *exc_info: object) -> None:
        for table in list(self._removers):
            self.release(table)


def checkpoint(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Checkpoint ``rows``, as an alternative to :func:`materialize` for tables that are read in full.

    Spark's context cleaner deletes the checkpoint. If the upper bound ``max_rows`` is small enough,
    the data is embedded in the plan as a local relation, which can be read without a Spark job.
    """
    if max_rows is not None and max_rows <= _MAX_LOCAL_ROWS:
        return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def task_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the partition count for a CPU-bound stage that must not be coalesced by size.

    The count covers all cores and scales with ``row_count``. A cluster's core count can vary, so
    on a cluster Spark's default number of shuffle partitions is also a lower bound.
    """
    sc = spark.sparkContext
    required_partitions = math.ceil(row_count / _ROWS_PER_TASK)
    is_local_default = sc.master.startswith("local") and not spark.conf.get(
        _PARTITIONS_SETTING, None
    )
    shuffle_partitions = (
        0 if is_local_default else int(spark.conf.get(_PARTITIONS_SETTING))
    )
    return max(shuffle_partitions, sc.defaultParallelism, required_partitions)


def ensure_parallelism(
    rows: DataFrame, by: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Repartition to spread expensive per-row work across all cores if the input has too few splits.

    Input size is estimated from ``source`` if given, otherwise from ``rows``. Large inputs are
    returned unchanged to avoid a shuffle.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        (source or rows)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        rows.repartition(cores, *by) if size_bytes < cores * _BYTES_PER_SPLIT else rows
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
