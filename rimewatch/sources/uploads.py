"""Validate and parse uploaded CSV exports, which arrive as a table with one whole file per row.

Each file has its own header and every line must be traceable by line number, which Spark's CSV
reader does not support. Files are instead exploded into lines and parsed with built-in functions.
"""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    bool_or,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

from rimewatch.functions.values import all_of, flag
from rimewatch.runtime import ensure_parallelism
from rimewatch.schema import DOOR, MEASUREMENTS, UPLOAD_SERIES

UPLOAD_COLUMNS = ("file_id", "file_name", "uploaded_at", "content")

_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\A\uFEFF"
# A quoted (inner quotes doubled) or unquoted field and its comma, anchored to the previous match.
_NEXT_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_BINARY_LABEL = r"\A[01]\z"


class Field(NamedTuple):
    """A CSV column to load.

    ``convert`` returns null for invalid text; only values in ``blanks`` are accepted as nulls.
    ``heading`` overrides the name expected in the header. An ``optional`` column may be absent.
    """

    name: str
    convert: Callable[[Column], Column]
    blanks: tuple[str, ...] = ("",)
    heading: str | None = None
    optional: bool = False


def _parse_text(text: Column) -> Column:
    return when(text != "", text)


def _make_typed_parser(pattern: str, data_type: str) -> Callable[[Column], Column]:
    return lambda text: when(text.rlike(pattern), text.try_cast(data_type))


def _parse_number(text: Column) -> Column:
    number = _make_typed_parser(_DECIMAL, "double")(text)
    return when(F.abs(number) < float("inf"), number)


_SERIES_FIELDS = (
    Field("ts", _make_typed_parser(_TIME, "timestamp_ntz")),
    Field("sensor_id", _parse_text, ()),
)
READING_FIELDS = (
    *_SERIES_FIELDS,
    Field("facility", _parse_text),
    *(
        (
            Field(name, _make_typed_parser(_INTEGER, "int"))
            if name == DOOR
            else Field(name, _parse_number, ("", "NaN"))
        )
        for name in MEASUREMENTS
    ),
)
# For tables keyed by timestamp: lines with a missing timestamp are rejected.
TIMED_READING_FIELDS = (READING_FIELDS[0]._replace(blanks=()), *READING_FIELDS[1:])
LABEL_FIELDS = (
    *_SERIES_FIELDS,
    Field("is_anomaly", _make_typed_parser(_BINARY_LABEL, "int")),
    Field("anomaly_type", _parse_text),
)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes and stopping at the first malformed field."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def with_header_layout(
    files: DataFrame,
    first_line: Column,
    fields: Sequence[Field],
    ignore_case: bool = False,
) -> DataFrame:
    """Parse each header once, adding its column count, field indexes and any file-level error.

    ``first_line`` is null for an empty file.
    """
    header = col("_header")
    raw_names = col("_raw_names")
    names = col("_names")
    headings = [field.heading or field.name for field in fields]
    has_expected_columns = all_of(
        (size(names) - size(array_remove(names, heading))).between(
            1 - field.optional, 1
        )
        for heading, field in zip(headings, fields)
    )
    is_invalid = (array_join(raw_names, ",") != header) | ~has_expected_columns
    layout = {
        "_file_fault": when(header.isNull(), "empty").when(is_invalid, "bad_header"),
        "_width": size(names),
        "_indexes": array(
            *(array_position(names, h).cast("int") - 1 for h in headings)
        ),
    }
    if ignore_case:
        first_line = translate(
            first_line, string.ascii_uppercase, string.ascii_lowercase
        )
    return (
        files.withColumn("_header", regexp_replace(first_line, _BYTE_ORDER_MARK, ""))
        .withColumn("_raw_names", _split_fields(header))
        .withColumn("_names", transform(raw_names, _unquote))
        .withColumns(layout)
        .drop("_header", "_raw_names", "_names")
    )


def validate_lines(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate files, returning a row for each first line and each subsequent non-empty line.

    Rejected lines have a ``reason`` and their raw ``text``; accepted lines have the typed fields.
    """
    content = col("content")
    line_no = col("line_no")
    first_line = when(content != "", split(content, _LINE_END, 2)[0])
    lines = (
        with_header_layout(
            files.select(*UPLOAD_COLUMNS).fillna("", "content"), first_line, fields
        )
        .select("*", posexplode(split(content, _LINE_END)).alias("line_no", "text"))
        .drop("content")
        .withColumn("line_no", line_no + 1)
        .filter((line_no == 1) | (col("text") != ""))
    )
    return validate_numbered_lines(
        ensure_parallelism(lines, UPLOAD_SERIES.order, source=files), fields
    )


def validate_numbered_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Like :func:`validate_lines`, for rows with ``line_no``, ``text`` and the header layout."""
    text = col("text")
    raw_cells = col("_raw")
    line_no = col("line_no")
    cells = {field: col(f"_cell_{field.name}") for field in fields}
    unquoted = when(text.contains('"'), transform(raw_cells, _unquote)).otherwise(
        raw_cells
    )
    cell_exprs = {
        f"_cell_{field.name}": get("_cells", get("_indexes", index))
        for index, field in enumerate(fields)
    }
    reason = (
        when(isnotnull("_file_fault") | (line_no == 1), col("_file_fault"))
        .when(array_join(raw_cells, ",") != text, "bad_quoting")
        .when(size(raw_cells) != col("_width"), "wrong_field_count")
    )
    for field, cell in cells.items():
        has_value = all_of(
            [cell.isNotNull(), *(cell != blank for blank in field.blanks)]
        )
        reason = reason.when(isnull(field.name) & has_value, f"bad_{field.name}")
    return (
        lines.withColumn("_raw", _split_fields(text))
        .withColumn("_cells", unquoted)
        .withColumns(cell_exprs)
        .withColumns({field.name: field.convert(cell) for field, cell in cells.items()})
        .withColumn("reason", reason)
        .select(
            *(name for name in UPLOAD_COLUMNS if name in lines.columns),
            "line_no",
            "reason",
            when(isnotnull("reason"), text).alias("text"),
            *(field.name for field in fields),
        )
    )


def _is_accepted() -> Column:
    return isnull("reason") & (col("line_no") > 1)


def get_accepted_rows(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return valid typed rows, keyed by file_id and line_no, plus the file columns in ``also``."""
    field_names = lines.drop(*UPLOAD_COLUMNS, "line_no", "reason", "text").columns
    return lines.filter(_is_accepted()).select(
        *UPLOAD_SERIES.order, *also, *field_names
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines and all lines of invalid files, with the reason, for quarantine."""
    return lines.dropna(subset="reason").select(
        "file_id", "file_name", "line_no", "reason", "text"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's status and its accepted, rejected and duplicate-timestamp line counts."""
    is_header = col("line_no") == 1
    is_accepted = _is_accepted()
    counts_by_timestamp = lines.groupBy(
        "file_id",
        "file_name",
        *(when(is_accepted, col(c)) for c in UPLOAD_SERIES.instant),
    ).agg(
        count_if(~is_header).alias("_lines"),
        count_if(is_accepted).alias("_accepted"),
        bool_or(col("reason") == "empty").alias("_empty"),
        bool_or(col("reason") == "bad_header").alias("_bad_header"),
    )
    status = when(bool_or("_empty"), "empty").when(bool_or("_bad_header"), "bad_header")
    accepted_count = col("_accepted")
    return counts_by_timestamp.groupBy("file_id", "file_name").agg(
        status.otherwise("loaded").alias("status"),
        F.sum("_lines").alias("n_lines"),
        F.sum(accepted_count).alias("n_accepted"),
        F.sum(col("_lines") - accepted_count).alias("n_rejected"),
        F.sum(accepted_count - flag(accepted_count > 0)).alias("surplus_duplicates"),
    )
