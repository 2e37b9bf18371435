"""Tests for reading and writing WARC files. All records and corruption are synthetic."""

import gzip
import random
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest

from rimewatch.llm.warc_derivatives import _build_derived_rows
from rimewatch.llm.warc_files import _iter_file_rows, read_warc, write_warc
from tests.llm.test_warc import PAGE, make_response_record

RECORDS = [make_response_record(f"{PAGE} {i}".encode()) for i in range(3)]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]


def read_records(*parts: bytes) -> list[bytes | None]:
    return [row.get("record") for row in _iter_file_rows(pa.py_buffer(b"".join(parts)))]


def table(spark, records):
    return spark.createDataFrame([(record,) for record in records], "record binary")


@pytest.mark.parametrize("compress, suffix", [(True, ".warc.gz"), (False, ".warc")])
def test_round_trip_preserves_record_bytes(spark, tmp_path, compress, suffix):
    nested_record = make_response_record(
        bytes(range(256)) + b"\r\n\r\n" + make_response_record(b"inner")
    )
    records = [
        nested_record,
        make_response_record(b""),
        *(row["record"] for row in _build_derived_rows(make_response_record(b"<p>a"))),
    ]
    write_warc(table(spark, [*records, None]).coalesce(2), f"{tmp_path}/out", compress)
    rows = read_warc(spark, f"{tmp_path}/out").collect()
    assert sorted(row.record for row in rows) == sorted(records)
    assert all(row.path.endswith(suffix) for row in rows)


def test_records_of_any_size_can_be_read_by_offset(spark, tmp_path):
    records = [
        make_response_record(b"a" * 2**24),
        make_response_record(random.Random(1).randbytes(10**5)),
        *RECORDS,
    ]
    write_warc(table(spark, records).coalesce(1), f"{tmp_path}/out")
    (content,) = (path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    rows = read_warc(spark, f"{tmp_path}/out").orderBy("record_no").collect()
    fetched_records = [
        zlib.decompressobj(31).decompress(content[row.offset :]) for row in rows
    ]
    assert fetched_records == [row.record for row in rows] == records
    assert gzip.decompress(content) == b"".join(records)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(table(spark, []), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").isEmpty()


def test_truncated_file_returns_complete_records(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(GZIP_MEMBERS)[:-40])
    rows = read_warc(spark, str(tmp_path)).orderBy("record_no").collect()
    assert [(bool(row.record), bool(row.file_problem)) for row in rows] == [
        (1, 0),
        (1, 0),
        (0, 1),
    ]


def test_gzip_members_need_not_align_with_record_boundaries():
    content = b"".join(RECORDS)
    members = [
        gzip.compress(content[start : start + 50])
        for start in range(0, len(content), 50)
    ]
    assert (
        read_records(gzip.compress(content), bytes(9))
        == read_records(*members)
        == RECORDS
    )


@pytest.mark.parametrize("hit", range(3))
def test_corrupt_byte_in_gzip_member_affects_only_its_record(hit):
    records_with_gap = [*RECORDS[:hit], None, *RECORDS[hit + 1 :]]
    for offset in range(len(GZIP_MEMBERS[hit])):
        corrupt_member = bytearray(GZIP_MEMBERS[hit])
        corrupt_member[offset] ^= 0xFF
        # Gzip header bytes 4 to 9 are metadata (MTIME, XFL, OS) and do not affect decompression.
        expected = RECORDS if 4 <= offset < 10 else records_with_gap
        assert (
            read_records(*GZIP_MEMBERS[:hit], corrupt_member, *GZIP_MEMBERS[hit + 1 :])
            == expected
        )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize(
    "damaged",
    [
        b"\x00noise\r\n\x1f\x8b\x08 more noise",
        b"WARC/1.1\r\nWARC-Type: response\r\n\r\nno length\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 999999\r\n\r\nfar shorter\r\n\r\n",
    ],
)
def test_reader_resumes_after_corrupt_record(pack, damaged):
    parts = [*map(pack, [RECORDS[0], damaged, *RECORDS[1:]])]
    rows = list(_iter_file_rows(pa.py_buffer(b"".join(parts))))
    assert [row.get("record") for row in rows] == [RECORDS[0], None, *RECORDS[1:]]
    assert [row["offset"] for row in rows] == [0, *accumulate(map(len, parts[:-1]))]
