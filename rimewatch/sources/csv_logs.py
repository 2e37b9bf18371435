"""Parse and validate directories of plain CSV logs, whose files may span multiple input splits.

Spark's CSV reader would misalign the fields of a malformed line, and supports neither line numbers
nor per-file headers. Files are therefore read as text and validated line by line, like uploads.
Header names are case-insensitive, the time column is named ``timestamp``, and a single unit's
log may omit ``sensor_id`` and ``facility``.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_replace,
)

from rimewatch.partitioning.joins import lookup_join
from rimewatch.runtime import ScratchSpace, ensure_parallelism
from rimewatch.sources.uploads import Field, validate_numbered_lines, with_header_layout

_OPTIONAL = ("sensor_id", "facility")
_NUMBERED_NAME = re.compile(r"/(-?[0-9]{1,19})(?:\.[A-Za-z][^/]*)?$")


def validate_log_lines(
    spark: SparkSession, location: str, fields: Sequence[Field], scratch: ScratchSpace
) -> DataFrame:
    """Validate the lines of a file or directory, numbering them independently of input splits.

    ``file_id`` represents input order. It is parsed from the file name if all names are distinct
    integers, such as ``17.csv``; otherwise it is the file's index in the sorted list of paths.
    """
    raw_lines = spark.read.text(location, lineSep="\n")
    lines = scratch.store(
        raw_lines.select(
            input_file_name().alias("file_name"),
            input_file_block_start().alias("_split"),
            monotonically_increasing_id().alias("_row"),
            regexp_replace("value", r"\r\z", "").alias("text"),
        )
    )
    fields = [
        field._replace(
            heading="timestamp" if field.name == "ts" else None,
            optional=field.name in _OPTIONAL,
        )
        for field in fields
    ]
    split_offsets = scratch.store(_split_line_offsets(lines))
    numbered_lines = lookup_join(
        lines, split_offsets, ["file_name", "_split"], "_row", "inner"
    ).select("file_name", (col("_row") + col("_shift")).alias("line_no"), "text")
    headers = _list_input_files(raw_lines).join(
        numbered_lines.filter(col("line_no") == 1), "file_name", "left"
    )
    headers = with_header_layout(headers, col("text"), fields, ignore_case=True)
    headers = scratch.store(headers.fillna({"line_no": 1, "text": ""}))

    data_lines = numbered_lines.filter((col("line_no") > 1) & (col("text") != ""))
    data_lines = lookup_join(
        data_lines, headers.drop("line_no", "text"), ["file_name"], "line_no", "inner"
    )
    all_lines = ensure_parallelism(
        data_lines.unionByName(headers), ["line_no"], source=lines
    )
    return validate_numbered_lines(all_lines, fields)


def _split_line_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset that converts each split's consecutive ``_row`` IDs to file line numbers."""
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("_split")
    ) - col("lines")
    return (
        lines.groupBy("file_name", "_split")
        .agg(count("*").alias("lines"), F.min("_row").alias("first"))
        .select(
            "file_name", "_split", (preceding_lines + 1 - col("first")).alias("_shift")
        )
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the name and ID of each input file of ``df``, including empty files."""
    paths = sorted(df.inputFiles())
    file_ids = [
        int(match[1]) for path in paths if (match := _NUMBERED_NAME.search(path))
    ]
    if len({file_id for file_id in file_ids if -(2**63) <= file_id < 2**63}) < len(
        paths
    ):
        file_ids = range(len(paths))
    columns = {
        "file_name": pa.array(paths, pa.string()),
        "file_id": pa.array(file_ids, pa.int64()),
    }
    return df.sparkSession.createDataFrame(pa.table(columns))
