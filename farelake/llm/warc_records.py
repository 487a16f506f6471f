"""Serialise and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10


class WarcRecord(NamedTuple):
    """A parsed record: status (`ok` or an error code), headers by lowercase name, and payload."""

    status: str
    fields: dict[str, str] = {}
    payload: bytes | None = None


class GzipMember(NamedTuple):
    """A byte range of a file and its decompressed content, or None if decompression failed."""

    offset: int
    length: int
    content: bytes | None


def compress_record(fields: dict[str, str], block: bytes, level: int) -> bytes:
    """Serialise a record as one gzip member, adding the block's length and digest to the header."""
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in (fields | block_fields).items()
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    record = b"".join((b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE))
    return compressor.compress(record) + compressor.flush()


def iter_gzip_members(stream: BinaryIO) -> Iterator[GzipMember]:
    """Yield the gzip members of a seekable stream in order, holding only one in memory at a time.

    A corrupt or truncated member extends to the next gzip header, where reading resumes.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        bytes_read = 0
        try:
            while pending and not decompressor.eof:
                chunks.append(decompressor.decompress(pending))
                bytes_read += len(pending)
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
        except zlib.error:
            chunks.clear()
        if decompressor.eof:
            member = GzipMember(offset, bytes_read - len(pending), b"".join(chunks))
        else:
            member = GzipMember(offset, _seek_header(stream, offset + 1) - offset, None)
            pending = b""
        yield member
        offset += member.length


def parse_records(content: bytes | None) -> Iterator[WarcRecord]:
    """Parse the records in a gzip member, framed by Content-Length, and verify their digests."""
    if content is None:
        yield WarcRecord("bad_gzip")
        return
    start = 0
    while start < len(content):
        header_end = content.find(_BLANK_LINE, start)
        if header_end < 0 or not content.startswith(b"WARC/", start):
            yield WarcRecord("bad_header")
            return
        fields = _parse_fields(content[start:header_end])
        declared_length = fields.get("content-length", "")
        block_start = header_end + len(_BLANK_LINE)
        block_end = (
            block_start + int(declared_length)
            if declared_length.isdecimal()
            else len(content)
        )
        if not content.startswith(_BLANK_LINE, block_end):
            yield WarcRecord("bad_length", fields)
            return
        yield _verify_record(fields, content[block_start:block_end])
        start = block_end + len(_BLANK_LINE)


def _seek_header(stream: BinaryIO, offset: int) -> int:
    """Seek to the first gzip header at or after `offset`, or to EOF, and return that position."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_READ_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < _READ_BYTES:
            return stream.seek(
                offset + (magic_index if magic_index >= 0 else len(chunk))
            )
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _verify_record(fields: dict[str, str], block: bytes) -> WarcRecord:
    if not _digest_matches(fields.get("warc-block-digest"), block):
        return WarcRecord("bad_digest", fields)
    if fields.get("warc-type") == "revisit":
        return WarcRecord("ok", fields)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(fields.get("warc-payload-digest"), payload):
        return WarcRecord("bad_digest", fields)
    return WarcRecord("ok", fields, payload)


def _digest_matches(declared_digest: str | None, data: bytes) -> bool:
    """Check `data` against a hex or Base32 digest such as `sha1:...`. A missing digest passes."""
    if declared_digest is None:
        return True
    name, _, expected = declared_digest.lower().partition(":")
    algorithm = name.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
