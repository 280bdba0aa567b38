"""WARC record (ISO 28500) serialization, and a fault-tolerant reader that recovers records from corrupt archives."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa

WINDOW_BYTES = 1 << 20
HEADER_BYTES = 1 << 20

# Compressed bytes per decompression step. A step that hits corruption yields nothing, so recovery uses small steps.
INFLATE_STEP, RESCUE_STEP = 1 << 14, 128

GZIP_MAGIC, GZIP_FORMAT = b"\x1f\x8b\x08", 31
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION.pattern)
_MAX_START_MARKER_BYTES = 11
_FOLD = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_INTEGER = re.compile(r"-?[0-9]{1,19}")

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "damage": pa.string(),
        "inner_offset": pa.int64(),
        "inner_bytes": pa.int64(),
        "verified": pa.bool_(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record; the message names the failed check."""


def _digest(data: bytes, algorithm: str = "sha1") -> str:
    return b32encode(hashlib.new(algorithm, data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record or, if ``refers_to`` is set, a revisit record containing only the HTTP header."""
    digest = _digest(payload)
    is_revisit = refers_to is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Page-ID": page_id,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "WARC-Refers-To-Page-ID": refers_to,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record, appending an empty member if needed so the last byte (the size field's high byte) is zero."""
    member = zlib.compress(record, level, GZIP_FORMAT)
    return member + zlib.compress(b"", level, GZIP_FORMAT) if member[-1] else member


class _BufferedFileReader:
    """Random-access file reader backed by a single bounded buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self.size = file.size()
        self._start = 0
        self._data = b""

    def read(self, start: int, count: int) -> bytes:
        end = min(start + count, self.size)
        if start < end and not self._start <= start <= end <= self._start + len(
            self._data
        ):
            self._start, self._data = start, self._file.read_at(
                min(max(count, WINDOW_BYTES), self.size - start), start
            )
        return (
            self._data[start - self._start : end - self._start] if start < end else b""
        )

    def release(self, before: int) -> None:
        """No-op: the file can be re-read, so there is nothing to release."""


class _GzipMember:
    """Iterable over the decompressed chunks of the gzip member at ``start``. Once exhausted, ``end`` is its end offset."""

    def __init__(
        self,
        archive: _BufferedFileReader,
        start: int,
        stop: int,
        step: int = INFLATE_STEP,
    ) -> None:
        self._archive = archive
        self._start = start
        self._stop = stop
        self._step = step
        self.end = stop

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        offset = self._start
        while not decompressor.eof:
            if not (
                data := self._archive.read(offset, min(self._step, self._stop - offset))
            ):
                raise CorruptRecordError("truncated member")
            try:
                yield decompressor.decompress(data)
            except zlib.error as error:
                raise CorruptRecordError("corrupt member") from error
            offset += len(data) - len(decompressor.unused_data)
        self.end = offset


class _MemberReader:
    """Reads a member's decompressed content up to its end or first corruption, buffering only unreleased bytes."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._start = 0
        self._data = bytearray()

    def read(self, start: int, count: int) -> bytes:
        start -= self._start
        with suppress(CorruptRecordError, StopIteration):
            while len(self._data) < start + count:
                self._data += next(self._pieces)
        return bytes(memoryview(self._data)[start : start + count])

    def release(self, before: int) -> None:
        del self._data[: before - self._start]
        self._start = before


_Source = _BufferedFileReader | _MemberReader
_Reader = Callable[[_Source, int, int], tuple[Iterable[dict], int]]


def scan_archive(
    name: str, file: pa.NativeFile, max_record_bytes: int
) -> Iterator[dict]:
    """Yield an archive's valid records and the corrupt gaps between them, in order; together they cover every byte."""
    archive = _BufferedFileReader(file)
    for start, end, entry in _resynchronise(archive, _read_unit, max_record_bytes):
        location = {"file": name, "offset": start, "n_bytes": end - start}
        if "damage" in entry and "inner_offset" not in entry:
            yield from (
                record | location
                for record in _recover_records(archive, start, end, max_record_bytes)
            )
        yield entry | location


def _resynchronise(
    source: _Source, read: _Reader, limit: int
) -> Iterator[tuple[int, int, dict]]:
    """Yield (start, end, entry) for each entry ``read`` parses, and for each gap from a failure to the next success."""
    offset, last_end, gap = 0, 0, None
    while source.read(offset, 1):
        source.release(offset)
        try:
            entries, end = read(source, offset, limit)
        except CorruptRecordError as error:
            offset, gap = _find_next_start(source, offset + 1), gap or {
                "damage": str(error)
            }
            continue
        if gap:
            yield last_end, offset, gap
        yield from ((offset, end, entry) for entry in entries)
        offset, last_end, gap = end, end, None
    if gap:
        yield last_end, offset, gap


def _find_next_start(source: _Source, at: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or the end of the source."""
    step = 256
    while True:
        source.release(at)
        data = source.read(at, step + _MAX_START_MARKER_BYTES)
        if match := _RECORD_START.search(data):
            return at + match.start()
        if len(data) <= step:
            return at + len(data)
        at = at + step
        step = min(2 * step, WINDOW_BYTES // 2)


def _read_unit(
    archive: _BufferedFileReader, at: int, limit: int
) -> tuple[Iterable[dict], int]:
    """Read the gzip member or uncompressed record at offset ``at``, and return its entries and end offset.

    A member is fully validated first. If it is too large to buffer, it is then decompressed again as a stream.
    """
    if archive.read(at, len(GZIP_MAGIC)) != GZIP_MAGIC:
        return _read_plain_record(archive, at, limit)
    member = _GzipMember(archive, at, archive.size)
    buffered_chunks = []
    size = 0
    has_records = False
    for chunk in member:
        size = size + len(chunk)
        has_records = has_records or bool(_VERSION.search(chunk))
        if size > limit and not has_records:
            raise CorruptRecordError("oversized member")
        if size <= WINDOW_BYTES:
            buffered_chunks.append(chunk)
    entries = _read_member_entries(
        buffered_chunks if size <= WINDOW_BYTES else member, limit
    )
    first_entries = list(islice(entries, 2))
    if len(first_entries) == 1 and "damage" in first_entries[0]:
        raise CorruptRecordError(first_entries[0]["damage"])
    return chain(first_entries, entries), member.end


def _read_plain_record(source: _Source, at: int, limit: int) -> tuple[list[dict], int]:
    record, end = _read_record(source, at, limit)
    return [record], end


def _read_member_entries(chunks: Iterable[bytes], limit: int) -> Iterator[dict]:
    for start, end, entry in _resynchronise(
        _MemberReader(chunks), _read_plain_record, limit
    ):
        yield entry | {"inner_offset": start, "inner_bytes": end - start}


def _recover_records(
    archive: _BufferedFileReader, at: int, end: int, limit: int
) -> Iterator[dict]:
    """Yield the records with a verified block digest from the corrupt members in a gap.

    A member with only one such record is skipped: the corruption may be in the record header, which no digest covers.
    """
    while at < end:
        entries = _read_member_entries(
            _GzipMember(archive, at, end, RESCUE_STEP), limit
        )
        records = (entry for entry in entries if entry.get("verified"))
        if len(first_records := list(islice(records, 2))) == 2:
            yield from chain(first_records, records)
        at = _find_next_start(archive, at + 1)


def _read_record(source: _Source, at: int, limit: int) -> tuple[dict, int]:
    prefix = source.read(at, 2048)
    if not _VERSION.match(prefix):
        raise CorruptRecordError("no version line")
    header, terminator, _ = (
        prefix if BLANK_LINE in prefix else source.read(at, HEADER_BYTES)
    ).partition(BLANK_LINE)
    # A version line inside a header means this record was truncated and the next one has started.
    fields = _fields(header) if terminator and not _VERSION.search(header, 1) else {}
    length = _parse_int_field(fields, "content-length")
    if (
        length is None
        or length < 0
        or not {"warc-type", "warc-record-id", "warc-date"} <= fields.keys()
    ):
        raise CorruptRecordError("bad header")
    if length > limit:
        raise CorruptRecordError("oversized record")
    start = at + len(header) + len(BLANK_LINE)
    if source.read(start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong length")
    block = source.read(start, length)
    verified = _verify_digest(fields, "block", block)
    return _parse_record(fields, block) | {"verified": verified}, start + length + len(
        BLANK_LINE
    )


def _parse_record(fields: Mapping[str, str], block: bytes) -> dict:
    http_header, payload = b"", block
    is_declared_http = fields.get("content-type", "").startswith("application/http")
    # A header that has lost its optional fields is still valid, so also inspect the block.
    if (
        is_declared_http
        or block.startswith(b"HTTP/")
        and fields["warc-type"] != "resource"
    ):
        http_header, payload, *_ = *_HTTP_HEADER_END.split(block, maxsplit=1), b""
    if fields["warc-type"] == "revisit":
        payload = None
        n_bytes = _parse_int_field(_fields(http_header), "content-length")
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        n_bytes, digest = len(payload), _digest(payload)
        # The declared digest of a truncated, segmented or chunked payload does not match the stored bytes.
        if (
            fields.keys().isdisjoint(("warc-truncated", "warc-segment-number"))
            and b"chunked" not in http_header.lower()
        ):
            _verify_digest(fields, "payload", payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "page_id": _parse_int_field(fields, "warc-page-id"),
        "refers_to": _parse_int_field(fields, "warc-refers-to-page-id"),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _verify_digest(fields: Mapping[str, str], part: str, data: bytes) -> bool:
    """Return whether the header declares a supported digest; raise ``CorruptRecordError`` on a mismatch."""
    algorithm, _, expected = (
        fields.get(f"warc-{part}-digest", "").lower().partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    if expected.rstrip("=") not in (
        b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise CorruptRecordError(f"wrong {part} digest")
    return True


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in _FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    text = fields.get(name, "")
    return (
        int(text)
        if _INTEGER.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def to_record_batches(
    entries: Iterable[dict], n_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for entry in entries:
        buffer.append(entry)
        size += 512 + len(entry.get("payload") or b"")
        if size >= n_bytes:
            yield pa.RecordBatch.from_pylist(buffer, ENTRY_SCHEMA)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, ENTRY_SCHEMA)
