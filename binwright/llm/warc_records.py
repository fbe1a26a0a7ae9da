"""Read and write individual WARC 1.1 records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
MAX_HEADER_BYTES = 2**24

_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*+)*+)"
)
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 4096
_MAX_READ_BYTES = 4 * 2**20


class NoRecordError(ValueError):
    """Raised when no complete, valid record starts at the given offset."""


def format_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest as Base32, the format used in WARC headers."""
    return base64.b32encode(sha1).decode()


def build_page_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record with its ``payload``, or as a revisit record if ``refers_to`` is set."""
    digest = format_digest(page["sha1"])
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_header.encode()
        + _HEADER_TERMINATOR
        + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], digest) if is_revisit else None
        ),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as a standalone gzip member so that readers can seek directly to it."""
    return zlib.compress(record, level, _GZIP_WBITS)


class Split:
    """An input split of the records that start in one byte range of an archive. Records may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._is_gzip = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self._held = file.read_at(stop - start + _READ_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record, including false positives inside payloads."""
        for match in re.finditer(
            re.escape(GZIP_MAGIC if self._is_gzip else PLAIN_MAGIC), self._held
        ):
            if (offset := self._start + match.start()) < self._stop:
                try:
                    yield offset, (
                        self._inflate(offset, keep=False)[1]
                        if self._is_gzip
                        else self._plain_end(offset)
                    )
                except NoRecordError:
                    continue

    def records(self) -> Iterator[tuple[int, bytes]]:
        """Yield the offset and bytes of each record, reading sequentially from the start of the split."""
        offset = self._start
        while offset < self._stop:
            if self._is_gzip:
                record, next_offset = self._inflate(offset, keep=True)
            else:
                next_offset = self._plain_end(offset)
                record = self._read(offset, next_offset - offset)
            yield offset, record
            offset = next_offset

    def _read(self, offset: int, num_bytes: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset + num_bytes <= len(self._held):
            return self._held[buffer_offset : buffer_offset + num_bytes]
        return (
            self._file.read_at(min(num_bytes, self._size - offset), offset)
            if offset < self._size
            else b""
        )

    def _pieces(self, offset: int) -> Iterator[bytes]:
        """Yield small chunks for decompression, starting at ``offset``. The read size grows to limit remote calls."""
        read_size = _READ_BYTES
        while data := self._read(offset, read_size):
            for start in range(0, len(data), _READ_BYTES):
                yield data[start : start + _READ_BYTES]
            offset = offset + len(data)
            read_size = min(2 * read_size, _MAX_READ_BYTES)

    def _plain_end(self, offset: int) -> int:
        read_size = _READ_BYTES
        while (header := _parse_header(data := self._read(offset, read_size))) is None:
            if len(data) < read_size or read_size >= MAX_HEADER_BYTES:
                raise NoRecordError(f"The header at byte {offset} does not end.")
            read_size *= 4
        block_end = offset + header[2]
        if self._read(block_end, len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            raise NoRecordError(
                f"The record at byte {offset} does not have its stated length."
            )
        return block_end + len(_HEADER_TERMINATOR)

    def _inflate(self, offset: int, keep: bool) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        position = offset
        for chunk in self._pieces(offset):
            position += len(chunk)
            try:
                part = decompressor.decompress(chunk)
            except zlib.error as error:
                raise NoRecordError(
                    f"The record at byte {offset} cannot be inflated."
                ) from error
            if keep:
                parts.append(part)
            if decompressor.eof:
                return b"".join(parts), position - len(decompressor.unused_data)
        raise NoRecordError(f"The record at byte {offset} is cut off.")


def parse_record(record: bytes) -> dict:
    """Parse a record's main fields and payload. The digest is computed, or read from the header for revisits."""
    header = _parse_header(record)
    if header is None or record[header[2] :] != _HEADER_TERMINATOR:
        raise NoRecordError("A gzip member must hold exactly one record.")
    fields, block_start, block_end = header
    payload = record[block_start:block_end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    is_revisit = fields.get("warc-type") == "revisit"
    header_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("warc-page-id", "")),
        "revisited_record": fields.get("warc-refers-to") if is_revisit else None,
        "payload_digest": (
            header_digest
            if is_revisit
            else format_digest(hashlib.sha1(payload).digest())
        ),
        "payload": payload,
    }


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return the fields keyed by lowercase name and the content block bounds, or None if the header is truncated."""
    match = _HEADER_PATTERN.match(data)
    if match and data.find(b"\n", match.end()) < 0:
        return None
    if not match or not data.startswith(b"\r\n", match.end()):
        raise NoRecordError("This is not a record's header.")
    unfolded = re.sub(r"\r\n[ \t]+", " ", match[1].decode(errors="replace"))
    fields = {
        name.lower(): value.strip(" \t")
        for name, value in re.findall(r"([^:]+):(.*)\r\n", unfolded)
    }
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        raise NoRecordError("The header states no length.")
    block_start = match.end() + 2
    return fields, block_start, block_start + int(fields["content-length"])


def _parse_page_id(field: str) -> int | None:
    """Parse the field as a 64-bit integer, or return None, since other crawlers use different ID formats."""
    return (
        int(field)
        if re.fullmatch(r"-?[0-9]{1,19}", field) and -(2**63) <= int(field) < 2**63
        else None
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
