"""Parsing and serialisation of WARC records and the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from contextlib import suppress
from dataclasses import dataclass

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# Maximum decompressed body size. Larger bodies are reported as invalid so they cannot exhaust executor memory.
LARGEST_BODY = 256 << 20

_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")
_LENGTH = re.compile(r"[0-9]{1,18}")
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class InvalidRecordError(ValueError):
    """Raised when a record cannot be processed. The message is a short reason code."""


@dataclass(frozen=True)
class Message:
    """A start line, header fields and a body. Represents either a WARC record or an HTTP response."""

    first_line: str
    fields: list[tuple[str, str]]
    by_name: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header_bytes, *body = _BLANK_LINE.split(data, maxsplit=1)
        try:
            header_text = header_bytes.decode()
        except UnicodeDecodeError:
            header_text = header_bytes.decode("latin-1")
        first_line, *header_lines = _HEADER_FOLD.sub(" ", header_text).split("\n")
        header_parts = (line.partition(":") for line in header_lines)
        fields = [
            (name.strip(), value.strip())
            for name, colon, value in header_parts
            if colon
        ]
        by_name = {name.lower(): value for name, value in reversed(fields)}
        return cls(first_line.strip(), fields, by_name, body[0] if body else b"")

    def get(self, name: str) -> str | None:
        """Return the value of the first header with this name (case-insensitive)."""
        return self.by_name.get(name.lower())

    def declared_length(self) -> int | None:
        length = self.get("Content-Length") or ""
        return int(length) if _LENGTH.fullmatch(length) else None


def parse_record(data: bytes) -> Message:
    """Parse and validate a WARC record, trimming its body to the content block."""
    if not data.startswith(b"WARC/"):
        raise InvalidRecordError("not_warc")
    record = Message.parse(data)
    length = record.declared_length()
    if length is None or not record.get("WARC-Record-ID"):
        raise InvalidRecordError("bad_header")
    if len(record.body) < length:
        raise InvalidRecordError("cut_off")
    return Message(
        record.first_line, record.fields, record.by_name, record.body[:length]
    )


def parse_response(block: bytes) -> tuple[int, Message]:
    """Parse an HTTP response and return its status code and the parsed message."""
    response = Message.parse(block)
    if not (status := _STATUS.match(response.first_line)):
        raise InvalidRecordError("not_http")
    return int(status[1]), response


def decode_transfer_encoding(response: Message) -> bytes:
    """Decode the body if it is chunked. Some crawlers store it already decoded but keep the header."""
    body = response.body
    if "chunked" not in (
        response.get("Transfer-Encoding") or ""
    ).lower() or not _CHUNK.match(body):
        return body
    chunks, offset = [], 0
    while (chunk_header := _CHUNK.match(body, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks)


def decompress_entity(entity: bytes, encoding: str | None) -> tuple[bytes, bool]:
    """Return the decompressed entity body and whether the stream was complete."""
    encoding = (encoding or "identity").lower()
    if encoding == "identity" or not entity:
        return entity, True
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise InvalidRecordError("unknown_encoding")
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            return _decompress_members(entity, window_bits)
    raise InvalidRecordError("bad_encoding")


def _decompress_members(entity: bytes, window_bits: int) -> tuple[bytes, bool]:
    """Decompress a body that may contain many gzip members. Reading it in chunks keeps the runtime linear."""
    content = bytearray()
    offset = 0
    decompressor = zlib.decompressobj(window_bits)
    while offset < len(entity) and not decompressor.eof:
        chunk = entity[offset : offset + _DECOMPRESS_CHUNK_BYTES]
        content += decompressor.decompress(chunk)
        if len(content) > LARGEST_BODY:
            raise InvalidRecordError("body_too_large")
        offset += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof and entity.startswith(GZIP_MAGIC, offset):
            decompressor = zlib.decompressobj(window_bits)
    return bytes(content), decompressor.eof


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(declared_digest: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against ``data``. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, adding the block digest and content length. Fields set to None are omitted."""
    fields = fields | {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header_text}\r\n".encode(), block, RECORD_END])
