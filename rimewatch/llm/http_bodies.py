"""Decode archived HTTP response bodies to text."""

import codecs
import re
import zlib

# Reject bodies that decompress beyond this size, as they could exhaust a task's memory.
MAX_INFLATED_BYTES = 256 * 2**20

_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_META_CHARSET = re.compile(r"<meta[^>]*?" + _CHARSET.pattern, _CHARSET.flags)
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_LE: "utf-16",
    codecs.BOM_BE: "utf-16",
}


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while (size_line := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_line[1], 16)
    ):
        position = size_line.end() + size
        chunks.append(body[size_line.end() : position])
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or size_line else body


def _decompress(body: bytes) -> bytes:
    # Try a gzip or zlib header first, then raw deflate.
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    raise ValueError("the compressed body is damaged or too large")


def decode_body(body: bytes, headers: dict[str, str]) -> bytes:
    """De-chunk and decompress the body. Raises ValueError if it cannot be decoded."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    return _decompress(body)


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the charset from the BOM, Content-Type or meta tag, falling back to UTF-8."""
    declared = _CHARSET.search(content_type) or _META_CHARSET.search(
        content[:1024].decode("latin-1")
    )
    bom_charsets = (
        charset for bom, charset in _BOM_ENCODINGS.items() if content.startswith(bom)
    )
    try:
        text = content.decode(
            next(bom_charsets, declared[1] if declared else "utf-8"), "replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    # Some codecs can produce lone surrogates, which cannot be encoded as UTF-8.
    return text.encode(errors="replace").decode()
