"""Split large CSV files into self-contained CSV parts.

A monthly file has millions of records, too many for one task to convert. It cannot be split at an
arbitrary newline, because quoted fields may contain newlines. Instead, one lightweight pass tracks
only the quote state, splits at record boundaries and prepends the header to each part. All further
processing runs on the parts in parallel.
"""

import codecs
import re
import sys
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ridelake.sources.file_rows import in_parts

PART_BYTES = 4 * 1024 * 1024

# Matches through the next unquoted newline. Only a quote at the start of a field begins quoting.
_LINE_PATTERN = rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
_HEADER_RE = re.compile(rb"(?:\r?\n)*+" + _LINE_PATTERN)
_LINES_RE = re.compile(rb"(?:" + _LINE_PATTERN + rb")*+")
# Sync point: this quote either closes a field or is a literal, so what follows is always unquoted.
_SYNC_QUOTE_RE = re.compile(rb'[^,\n"]"(?=[^"])')
_TAIL_BYTES = 64 * 1024
# Matches through the opening quote of an unterminated field.
_UNTIL_OPEN_QUOTE_RE = re.compile(
    rb'(?:[^"]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+"'
)
# Once the buffer exceeds this many parts, look ahead to check that the record terminates.
_MAX_PARTS_BEFORE_LOOKAHEAD = 4

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_csv_into_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return one row per file part, with its bytes in ``content`` and other columns repeated."""
    return in_parts(files, partial(cut_stream, part_bytes=part_bytes)).drop("part_no")


def cut_stream(stream: BinaryIO, part_bytes: int = PART_BYTES) -> Iterator[bytes]:
    """Split a CSV stream into one or more parts. Records are never split, regardless of length.

    An unterminated quoted field causes the file to be rejected, so it is truncated to the bytes
    needed to determine the rejection reason.
    """
    buffer = stream.read(len(codecs.BOM_UTF8) + part_bytes)
    bom = codecs.BOM_UTF8 if buffer.startswith(codecs.BOM_UTF8) else b""
    buffer = buffer.removeprefix(bom)
    # Grow the read size with the buffer so rescanning an incomplete record stays linear overall.
    while chunk := stream.read(max(part_bytes, len(buffer) // 2)):
        if header := _HEADER_RE.match(buffer):
            end = _find_last_line_end(buffer)
            yield bom + buffer[:end]
            buffer = header.group() + buffer[end:]
        buffer += chunk
        if len(buffer) > _MAX_PARTS_BEFORE_LOOKAHEAD * part_bytes:
            buffer = _truncate_unterminated_field(buffer, stream, part_bytes)
    yield bom + buffer


def _find_last_line_end(buffer: bytes) -> int:
    """Return the offset of the last record boundary, trying the tail first to avoid a full scan."""
    if sync_match := _SYNC_QUOTE_RE.search(
        buffer, max(len(buffer) - _TAIL_BYTES, len(buffer) // 2)
    ):
        lines_match = _LINES_RE.match(buffer, sync_match.end())
        if lines_match.group():
            return lines_match.end()
    return _LINES_RE.match(buffer).end()


def _truncate_unterminated_field(
    buffer: bytes, stream: BinaryIO, chunk_bytes: int
) -> bytes:
    """If a quoted field in ``buffer`` is still open at EOF, truncate it and drain the stream."""
    if not (open_quote_match := _UNTIL_OPEN_QUOTE_RE.match(buffer)):
        return buffer
    start_offset = stream.tell()
    decoder = codecs.getincrementaldecoder("utf-8")("ignore")
    chunk = buffer[open_quote_match.end() :]
    unpaired_quote = b""
    n_invalid = 0
    while chunk or (chunk := stream.read(chunk_bytes)):
        n_invalid += len(chunk) - len(decoder.decode(chunk).encode())
        without_escapes = (unpaired_quote + chunk).replace(b'""', b"")
        chunk = b""
        unpaired_quote = b'"' if b'"' in without_escapes else b""
        if b'"' in without_escapes[:-1]:
            break
    if unpaired_quote:
        stream.seek(start_offset)
        return buffer
    return open_quote_match.group() + (b"\xff" if n_invalid else b"")
