"""Building, parsing and serializing WARC records, stored as one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
INFO = "warcinfo"
# Extension field that links a record to its row in the pages table.
PAGE_ID = "WARC-Page-ID"

# Standard profile URI for a revisit whose payload is identical to an earlier capture's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, corrupt, or not a gzip-compressed WARC file."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its header fields, excluding ``Content-Length``, and its content block."""

    fields: tuple[tuple[str, str], ...]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = re.split("\r\n(?![ \t])", header.decode(errors="replace"))
        fields = (line.partition(":") for line in lines)
        record = cls(
            tuple((name, value.strip(" \t")) for name, _, value in fields), body[:-4]
        )
        is_valid = body.endswith(_BLANK_LINE) and record.get("Content-Length") == str(
            len(body) - 4
        )
        if not version.startswith("WARC/1.") or not is_valid:
            raise CorruptArchiveError(
                "a gzip member does not hold exactly one WARC record"
            )
        return record.changed({"Content-Length": None})

    def get(self, name: str) -> str | None:
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )

    def changed(
        self, fields: dict[str, str | None], block: bytes | None = None
    ) -> "Record":
        """Return a copy with the given fields set, or removed where their value is ``None``."""
        names = {name.lower() for name in fields}
        unchanged = (field for field in self.fields if field[0].lower() not in names)
        updated = (field for field in fields.items() if field[1] is not None)
        return Record((*unchanged, *updated), self.block if block is None else block)

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the content block into the HTTP header (empty if absent) and the payload."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        header, separator, payload = self.block.partition(_BLANK_LINE)
        return header + separator, payload

    def compressed(self, level: int) -> bytes:
        fields = "".join(f"{name}: {value}\r\n" for name, value in self.fields)
        header = (
            f"WARC/1.1\r\n{fields}Content-Length: {len(self.block)}\r\n\r\n".encode()
        )
        return zlib.compress(header + self.block + _BLANK_LINE, level, _GZIP_WBITS)


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def info_record(file_name: str, date: str) -> Record:
    block = b"software: ridelake\r\nformat: WARC File Format 1.1\r\n"
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _new_record(INFO, date, fields, block)


def response_record(
    page_id: int | None, url: str | None, payload: bytes, date: str
) -> Record:
    """Build an HTTP 200 response record, escaping spaces and control characters in the URL."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    fields = {
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        PAGE_ID: None if page_id is None else str(page_id),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    return _new_record(RESPONSE, date, fields, http_header.encode() + payload)


def with_digests(response: Record) -> Record:
    """Return a copy of the response with its payload and block digests recomputed."""
    _, payload = response.split_block()
    contents = {"WARC-Payload-Digest": payload, "WARC-Block-Digest": response.block}
    return response.changed(
        {name: f"sha1:{digest(data)}" for name, data in contents.items()}
    )


def as_revisit(record: Record, payload_digest: str, original: dict) -> Record:
    """Convert a capture to a revisit, replacing its payload with a reference to ``original``."""
    http_header, _ = record.split_block()
    fields = {
        "WARC-Type": REVISIT,
        "WARC-Record-ID": _new_id(),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(http_header)}",
        "WARC-Truncated": "length",
    }
    return record.changed(fields, http_header)


def read_records(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (file offset, compressed length, record), holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise CorruptArchiveError(f"the record at byte {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at byte {offset} is damaged"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length


def _new_record(
    record_type: str, date: str, fields: dict[str, str | None], block: bytes
) -> Record:
    required = (
        ("WARC-Type", record_type),
        ("WARC-Record-ID", _new_id()),
        ("WARC-Date", date),
    )
    return Record(required, block).changed(
        fields | {"WARC-Block-Digest": f"sha1:{digest(block)}"}
    )


def _new_id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"
