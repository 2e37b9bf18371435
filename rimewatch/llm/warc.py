"""Parse and build WARC records (ISO 28500). Tables store them in a binary ``record`` column."""

import base64
import hashlib
import re
from collections.abc import Iterable
from typing import NamedTuple, Self

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,15}")


class Message(NamedTuple):
    """A WARC record or HTTP message: a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse a message, joining folded lines and preserving header order, case and duplicates."""
        separator = _BLANK_LINE.search(data)
        header, body = (
            (data[: separator.start()], data[separator.end() :])
            if separator
            else (data, b"")
        )
        try:
            first_line, *lines = header.decode().split("\n")
        except UnicodeDecodeError:
            first_line, *lines = header.decode("latin-1").split("\n")
        fields = []
        for line in lines:
            if line.startswith((" ", "\t")) and fields:
                fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
            elif line.strip():
                name, _, value = line.partition(":")
                fields.append((name.strip(), value.strip()))
        return cls(first_line.strip(), fields, body)

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_content_length(fields: dict[str, str]) -> int | None:
    """The Content-Length, if it is a number."""
    length = fields.get("content-length", "")
    return int(length) if _CONTENT_LENGTH_PATTERN.fullmatch(length) else None


def compute_digest(data: bytes) -> str:
    """Compute a digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Check a base32 or hex digest against ``data``; return None if it is missing or unsupported."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == (
        base64.b32encode(digest).decode().lower().rstrip("=")
    )


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Build a complete WARC 1.1 record with Content-Length, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])
