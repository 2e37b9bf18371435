"""Test derived WARC records. All input records, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import re

import pytest

from rimewatch.llm import http_bodies
from rimewatch.llm.warc_derivatives import _build_derived_rows, derive_records
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns

PAGE = '<title> Café </title><script>x</script><p>Crème <a href="/a?b&amp;c">glacée</a><p>Fin'
TEXT = "Crème glacée\nFin"
SOURCE_ID = "<urn:uuid:00000000-0000-4000-8000-000000000001>"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(body: bytes, *headers: str, kind: str = "response") -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: {SOURCE_ID}\r\n"
        "WARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.org/é\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    warc_header, _, rest = bytes(record).partition(b"\r\n\r\n")
    fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", warc_header.decode()))
    block = rest[: int(fields["Content-Length"])]
    assert rest == block + b"\r\n\r\n" and fields["WARC-Block-Digest"] == sha1(block)
    return fields, block


def test_derived_records_reference_response_and_preserve_headers():
    headers = ["Content-Type: text/html", "Link: a", "link: b,", "\tc"]
    (meta_fields, meta), (text_fields, text) = (
        parse_record(row["record"])
        for row in _build_derived_rows(make_response_record(PAGE.encode(), *headers))
    )
    assert (meta_fields["WARC-Type"], text_fields["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    for fields in (meta_fields, text_fields):
        assert fields["WARC-Refers-To"] == SOURCE_ID != fields["WARC-Record-ID"]
        assert fields["WARC-Target-URI"] == "http://example.org/é"
        assert fields["WARC-Date"] == "2025-01-02T03:04:05Z"
    meta = json.loads(meta)
    assert text.decode() == TEXT and meta["conversion"] == text_fields["WARC-Record-ID"]
    assert meta["http"]["headers"][1:] == [["Link", "a"], ["link", "b, c"]]
    assert meta["warc"]["headers"][1] == ["warc-record-id", SOURCE_ID]
    assert meta["digests"]["payload"] == sha1(PAGE.encode()) and not meta["problems"]
    assert meta["page"] == {"title": "Café", "links": ["/a?b&c"]}


def encode_chunked(body: bytes) -> bytes:
    return b"".join(
        b"%x;note\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (body[:9], body[9:], b"")
    )


@pytest.mark.parametrize(
    "body, headers",
    [
        (PAGE.encode(), []),
        (PAGE.encode("latin-1"), ["content-type: TEXT/HTML; charset=ISO-8859-1"]),
        (
            f'<meta charset="cp1252">{PAGE}'.encode("cp1252"),
            ["Content-Type: text/html"],
        ),
        (PAGE.encode("utf-16"), ["Content-Type: text/html; charset=latin-1"]),
        (TEXT.encode(), ["Content-Type: text/plain; charset=unheard-of"]),
        (PAGE.encode(), ["Transfer-Encoding: chunked"]),
        (
            encode_chunked(gzip.compress(PAGE.encode(), mtime=0)),
            ["Transfer-Encoding: chunked", "Content-Encoding: gzip"],
        ),
    ],
)
def test_decodes_charset_transfer_and_content_encodings(body, headers):
    _, conversion = _build_derived_rows(make_response_record(body, *headers))
    assert (
        parse_record(conversion["record"])[1].decode() == TEXT
        and conversion["problem"] is None
    )


def test_reports_body_exceeding_decompression_limit(monkeypatch):
    monkeypatch.setattr(http_bodies, "MAX_INFLATED_BYTES", 1000)
    (meta,) = _build_derived_rows(
        make_response_record(gzip.compress(b"<" * 5000), "Content-Encoding: gzip")
    )
    assert "too large" in meta["problem"]


def test_handles_malformed_and_edge_case_records(spark):
    valid_record = make_response_record(PAGE.encode())
    records = [
        (1, valid_record),
        (1, valid_record),
        (2, None),
        (3, b"\xff\x00 noise"),
        (4, make_response_record(b"", kind="request")),
        (5, make_response_record(b"\x89PNG", "Content-Type: image/png")),
        (6, valid_record.replace(b"Fin", b"End")),
        (7, valid_record[:-10]),
        (None, make_response_record(f"<p>{generate_text(1, 600_000)}".encode())),
    ]
    records_df = with_conflicting_columns(
        spark.createDataFrame(records, "n long, record binary")
    )
    derived_df = derive_records(
        records_df.withColumnRenamed("key", "problem"), carry=["n", "problem"]
    )
    digest_error = "the payload digest does not match"
    truncation_error = f"the record is cut off; {digest_error}"
    convertible_cases = [
        (1, None),
        (1, None),
        (6, digest_error),
        (7, truncation_error),
        (None, None),
    ]
    expected = [
        *(
            (n, warc_type, error)
            for n, error in convertible_cases
            for warc_type in ("metadata", "conversion")
        ),
        *((n, None, "not a WARC record") for n in (2, 3)),
        (5, "metadata", None),
    ]
    assert sort_rows(derived_df.select("n", "warc_type", "problem")) == sort_rows(
        expected
    )
    assert derived_df.filter("n = 1").distinct().count() == 2
    assert (
        derive_records(records_df.limit(0)).isEmpty()
        and derive_records(records_df.filter("n = 4")).isEmpty()
    )
