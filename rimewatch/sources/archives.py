"""Restore text files from an archive table that stores them in chunks."""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rimewatch.runtime import hadoop_path, task_count


def unpack_files(
    chunks: DataFrame, folders: Sequence[str], target_dir: str
) -> list[str]:
    """Restore each ``<target_dir>/<folder>/<file_id>.csv`` byte for byte and return the folder paths.

    Each file is rebuilt by concatenating its chunks' ``content`` in ``piece_id`` order. A single
    task streams it to a hidden temporary file and then renames it, so a failed or retried task
    never exposes a partial file.
    """
    spark = chunks.sparkSession
    for folder in folders:
        path, hadoop_fs = hadoop_path(spark, f"{target_dir}/{folder}")
        hadoop_fs.mkdirs(path)
    path, hadoop_fs = hadoop_path(spark, target_dir)
    target_uri = hadoop_fs.makeQualified(path).toUri().toString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(target_uri)
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (folder, file_id), file_chunks in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            temp_path = f"{root}/{folder}/_{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path) as stream:
                for _, _, content in file_chunks:
                    stream.write(content.as_buffer())
            arrow_fs.move(temp_path, f"{root}/{folder}/{file_id}.csv")
            yield pa.record_batch({"file_id": [file_id]})

    (
        chunks.filter(col("folder").isin(*folders))
        .repartition(task_count(spark), "folder", "file_id")
        .sortWithinPartitions("folder", "file_id", "piece_id")
        .select("folder", "file_id", "content")
        .mapInArrow(write_partition, "file_id long")
        .write.format("noop")
        .save(mode="append")
    )
    return [f"{target_dir}/{folder}" for folder in folders]
