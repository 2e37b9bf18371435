"""Read and write WARC files, uncompressed or with one gzip member per record as in web archives."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnotnull, length, substring
from pyspark.sql.pandas.types import from_arrow_schema

from rimewatch.llm.warc import RECORD_END, Message, parse_content_length
from rimewatch.llm.words import text_slices
from rimewatch.runtime import hadoop_path

_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_RECORD_START = re.compile(rb"WARC/[01]\.[0-9]+\r?\n")
_PADDING = re.compile(rb"\0*")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MEMBER_END = b"\0"
_COMPRESSED_CHUNK_BYTES = 2**14
_BYTES_PER_BATCH = 4 * 2**20

_ROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "offset": pa.int64(),
        "record": pa.binary(),
        "file_problem": pa.string(),
    }
)


def read_warc(spark: SparkSession, input_path: str) -> DataFrame:
    """Read WARC files into rows of ``path``, ``record_no``, ``offset`` and ``record``.

    ``offset`` is the byte position in the stored file of the record, or of the gzip member it
    starts in. Each corrupt section produces a row with a ``file_problem`` instead of a record, and
    reading resumes at the next record or member. Empty files produce no rows.

    Files are not split across tasks: a task loads the whole stored file, which Spark limits to
    2 GB, and decompresses it one record at a time.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record_no, row in enumerate(
                    _iter_file_rows(content.as_buffer()), start=1
                ):
                    rows.append({"path": path, "record_no": record_no, **row})
                    buffered_bytes += len(row.get("record", b""))
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)

    files_df = (
        spark.read.format("binaryFile").load(input_path).select("path", "content")
    )
    return files_df.mapInArrow(parse_files, from_arrow_schema(_ROW_SCHEMA))


def write_warc(records: DataFrame, output_dir: str, compress: bool = True) -> None:
    """Write the non-null records to a new ``output_dir``, one WARC file per task.

    Spark commits the files, so a lost executor leaves no partial output. With ``compress``, each
    record is a separate gzip member and can be fetched by its offset alone.
    """
    df = records.where(isnotnull("record"))
    record = col("record")
    terminator = RECORD_END
    if compress:
        df = df.select(_compress_records(record).alias("record"))
        terminator = _MEMBER_END
    # Strip each record's terminator, since the text writer appends it again as the line separator.
    unterminated = substring(record, 1, length(record) - len(terminator))
    df.select(unterminated.cast("string")).write.text(
        output_dir, "none", lineSep=terminator.decode()
    )

    spark = records.sparkSession
    suffix = ".warc.gz" if compress else ".warc"
    output_path, fs = hadoop_path(spark, output_dir)
    for path in (status.getPath() for status in fs.listStatus(output_path)):
        if (name := path.getName()).endswith(".txt"):
            target, _ = hadoop_path(
                spark, f"{output_dir}/{name.removesuffix('.txt')}{suffix}"
            )
            if not fs.rename(path, target):
                raise OSError(f"cannot give {output_dir}/{name} the suffix {suffix}")


def _compress_member(record: bytes) -> bytes:
    """Gzip a record so that the output ends in a zero byte.

    This is normally the high byte of the gzip size field; otherwise an empty member is appended.
    """
    compressed = gzip.compress(record, compresslevel=6, mtime=0)
    return (
        compressed
        if compressed.endswith(_MEMBER_END)
        else compressed + gzip.compress(b"", mtime=0)
    )


def _compress_records(record: Column) -> Column:
    @arrow_udf("binary")
    def compress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for records in text_slices(batches):
            yield pa.array(map(_compress_member, records.to_pylist()), pa.binary())

    return compress_batches(record)


class _GzipMemberStream(io.RawIOBase):
    """Read gzip members from ``start`` as one stream. ``offset`` locates the last member read."""

    def __init__(self, content: pa.Buffer, start: int) -> None:
        self.offset = self._position = start
        self._content = memoryview(content)
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = b""
        while not chunk:
            if self._inflater.eof:
                self._position = _PADDING.match(self._content, self._position).end()
                if self._position == len(self._content):
                    return 0
                self.offset, self._inflater = self._position, zlib.decompressobj(
                    _GZIP_FORMAT
                )
            inflater = self._inflater
            compressed = self._content[self._position :][:_COMPRESSED_CHUNK_BYTES]
            chunk = inflater.decompress(compressed, len(buffer))
            self._position += len(compressed) - len(
                inflater.unused_data or inflater.unconsumed_tail
            )
            if not (chunk or compressed or inflater.eof):
                raise EOFError("the file ends within a record")
        buffer[: len(chunk)] = chunk
        return len(chunk)


def _iter_file_rows(content: pa.Buffer) -> Iterator[dict]:
    """Yield one row per record or corrupt section of a file.

    Each record is buffered until the next one starts, because its gzip checksum follows the data.
    """
    is_gzipped = _GZIP_START.match(content) is not None
    start = 0
    while start is not None:
        raw = (
            _GzipMemberStream(content, start)
            if is_gzipped
            else pa.BufferReader(content[start:])
        )
        stream, offset, pending = io.BufferedReader(raw), None, []
        try:
            while line := stream.readline(_BYTES_PER_BATCH):
                if pending and line.startswith(b"WARC/"):
                    yield pending.pop()
                if line.strip():
                    offset = (
                        raw.offset if is_gzipped else start + stream.tell() - len(line)
                    )
                    pending.append(
                        {"offset": offset, "record": _read_record(line, stream)}
                    )
                    offset = None
            yield from pending
            return
        except (ValueError, EOFError, zlib.error) as error:
            offset = raw.offset if offset is None else offset
            yield from (row for row in pending if row["offset"] != offset)
            yield {"offset": offset, "file_problem": str(error)}
            is_gzipped, start = _find_next_record(content, offset + 1, is_gzipped)


def _read_record(line: bytes, stream: BinaryIO) -> bytes:
    """Read one record, given its first ``line`` and the ``stream`` containing the rest."""
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    chunks = [line]
    while line.strip(b"\r\n"):
        chunks.append(line := stream.readline())
    remaining = parse_content_length(Message.parse(b"".join(chunks)).by_name())
    if remaining is None:
        raise ValueError("a record has no Content-Length")
    while remaining and (chunk := stream.read(min(remaining, _BYTES_PER_BATCH))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise EOFError("the file ends within a record")
    return b"".join([*chunks, RECORD_END])


def _find_next_record(
    content: pa.Buffer, position: int, is_gzipped: bool
) -> tuple[bool, int | None]:
    """Return whether the next record from ``position`` is gzipped, and its offset (None if absent).

    A file that looked uncompressed may be a gzip file with a corrupt header.
    """
    gzip_or_warc = re.compile(b"%b|(%b)" % (_GZIP_START.pattern, _RECORD_START.pattern))
    for match in (_GZIP_START if is_gzipped else gzip_or_warc).finditer(
        content, position
    ):
        if match.lastindex:
            return False, match.start()
        try:
            if _GzipMemberStream(content, match.start()).read(len("WARC/")) == b"WARC/":
                return True, match.start()
        except (EOFError, zlib.error):
            continue
    return is_gzipped, None
