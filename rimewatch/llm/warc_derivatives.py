"""Derive metadata and plain-text records from archived responses, as in WAT and WET files.

Responses are converted map-side, without a shuffle. Record IDs are derived from the response and
nothing depends on the current time, so a retried task produces identical bytes.
"""

import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from rimewatch.llm.html_tree import parse, collapse_whitespace
from rimewatch.llm.http_bodies import decode_body, decode_text
from rimewatch.llm.warc import (
    Message,
    build_record,
    parse_content_length,
    digest_matches,
    compute_digest,
)
from rimewatch.llm.words import row_slices

_STRING_FIELDS = "warc_type record_id refers_to target_uri warc_date block_digest source_digest problem"
_DERIVED_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _STRING_FIELDS.split()), ("record", pa.binary())]
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Derive a metadata and a conversion record from each response in the ``record`` column.

    The metadata record contains JSON with all WARC and HTTP headers in their original order, the
    digests, the page title and links, and the ID of the conversion record. The conversion record
    contains the visible text, one block per line, and is produced only for HTML and plain text.
    Both refer to the source response.

    The output has the ``carry`` columns, except those that collide with the derived columns:
    ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``warc_date``, the new
    ``block_digest``, ``source_digest`` (the response's payload digest), ``problem`` and the full
    new ``record``. Truncated responses and those with a digest mismatch are still converted, with
    ``problem`` set. Null or non-WARC input produces one row with only ``problem`` set. Other
    record types are skipped. Duplicates are preserved.
    """
    carry_cols = [name for name in carry if name.lower() not in _DERIVED_SCHEMA.names]
    input_df = records.select(*carry_cols, col("record").cast("binary"))

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "record"):
            derived = [
                _build_derived_rows(record or b"")
                for record in batch["record"].to_pylist()
            ]
            source_indices = pa.array(
                [i for i, rows in enumerate(derived) for _ in rows], pa.int32()
            )
            derived_batch = pa.RecordBatch.from_pylist(
                [row for rows in derived for row in rows], _DERIVED_SCHEMA
            )
            carry_arrays = [batch[name].take(source_indices) for name in carry_cols]
            yield pa.record_batch(
                [*carry_arrays, *derived_batch.columns],
                [*carry_cols, *_DERIVED_SCHEMA.names],
            )

    return input_df.mapInArrow(
        derive_batches,
        StructType([*input_df.schema[:-1], *from_arrow_schema(_DERIVED_SCHEMA)]),
    )


def _build_derived_rows(record: bytes) -> list[dict]:
    source = Message.parse(record)
    fields = source.by_name()
    length = parse_content_length(fields)
    if not source.first_line.startswith("WARC/") or length is None:
        return [{"problem": "not a WARC record"}]
    if fields.get("warc-type", "").lower() != "response":
        return []

    block = source.body[:length]
    is_http = block.startswith(b"HTTP/")
    response = Message.parse(block) if is_http else Message("", [], block)
    problems = ["the record is cut off"] if len(block) < length else []
    if "warc-record-id" not in fields:
        problems.append("the record has no id")
    digests = {}
    for part, data in (("block", block), ("payload", response.body)):
        declared_digest = fields.get(f"warc-{part}-digest")
        digests[part] = declared_digest or compute_digest(data)
        if digest_matches(declared_digest, data) is False:
            problems.append(f"the {part} digest does not match")
    try:
        text, page = _parse_payload(
            response.body, response.by_name() if is_http else fields
        )
    except ValueError as error:
        text, page = None, None
        problems.append(str(error))

    common_fields = {
        "refers_to": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "warc_date": fields.get("warc-date"),
        "source_digest": digests["payload"],
        "problem": "; ".join(problems) or None,
    }
    conversions = []
    if text is not None:
        conversions.append(
            _build_row("conversion", "text/plain; charset=utf-8", text, common_fields)
        )
    metadata = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": (
            {"status": response.first_line, "headers": response.fields}
            if is_http
            else None
        ),
        "digests": digests,
        "payload_length": len(response.body),
        "page": page,
        "conversion": conversions[0]["record_id"] if conversions else None,
        "problems": problems,
    }
    return [
        _build_row("metadata", "application/json", json.dumps(metadata), common_fields),
        *conversions,
    ]


def _parse_payload(
    body: bytes, headers: dict[str, str]
) -> tuple[str | None, dict | None]:
    """Extract a payload's plain text and, for HTML, the page title and links."""
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/plain", *_HTML_TYPES):
        return None, None
    text = decode_text(decode_body(body, headers), content_type)
    if media_type == "text/plain":
        return text, None
    if not media_type and not text.lstrip().startswith("<"):
        return None, None
    elements = parse(text)
    titles = (
        collapse_whitespace(element.children[0])
        for element in elements
        if element.tag == "title"
    )
    hrefs = (
        element.attributes().get("href") for element in elements if element.tag == "a"
    )
    page = {"title": next(titles, None), "links": [href for href in hrefs if href]}
    return "\n".join(elements[0].blocks()), page


def _build_row(
    warc_type: str, content_type: str, content: str, common_fields: dict
) -> dict:
    block = content.encode()
    digest = compute_digest(block)
    uuid_name = f"{warc_type} {common_fields['refers_to']} {common_fields['target_uri']} {digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": common_fields["warc_date"],
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Refers-To-Payload-Digest": common_fields["source_digest"],
        "WARC-Block-Digest": digest,
        "Content-Type": content_type,
    }
    record_fields = {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": digest,
    }
    return (
        common_fields | record_fields | {"record": build_record(headers.items(), block)}
    )
