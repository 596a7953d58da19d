"""Serialize WARC records (ISO 28500) and recover valid records from possibly corrupt files."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from io import SEEK_CUR, SEEK_END, BytesIO
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = zlib.MAX_WBITS + 16
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES)))
)
REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
DIGESTS = ("md5", "sha1", "sha256", "sha512")
MAX_HEADER_BYTES = 1 << 22
CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record and its byte range in the file."""

    offset: int
    length: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A skipped byte range and the first validation error found in it."""

    offset: int
    length: int
    fault: str


class _CorruptRecordError(Exception):
    pass


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, `sha1:<base32>`."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting null fields."""
    fields = fields | {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE))


def _check_digest(digest_header: str, content: bytes, error_message: str) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in DIGESTS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            b32encode(digest).decode().rstrip("=").lower(),
            digest.hex(),
        ):
            raise _CorruptRecordError(error_message)


def _read_fields(source: BinaryIO) -> dict[str, str]:
    if source.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = {}
    name = ""
    remaining_bytes = MAX_HEADER_BYTES
    while (line := source.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if not text.endswith("\r\n") or line.endswith(VERSION_LINES):
            raise _CorruptRecordError("broken header")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        if not colon:
            raise _CorruptRecordError("broken header")
        name = name.lower()
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    if REQUIRED_FIELDS - fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("broken header")
    return fields


def _read_uncompressed_record(source: BinaryIO, max_bytes: int) -> list[Record]:
    start = source.tell()
    fields = _read_fields(source)
    size = int(fields["content-length"])
    if size > max_bytes:
        raise _CorruptRecordError("too large")
    block = source.read(size)
    if source.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("cut off" if len(block) < size else "wrong length")
    _check_digest(fields.get("warc-block-digest", ""), block, "wrong block digest")
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    has_full_payload = (
        fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    )
    if has_full_payload and b"transfer-encoding" not in http_head.lower():
        _check_digest(
            fields.get("warc-payload-digest", ""), payload, "wrong payload digest"
        )
    return [Record(start, source.tell() - start, fields, http_head, payload)]


def _read_gzip_member(source: BinaryIO, max_bytes: int) -> list[Record | Gap]:
    """Return the records and gaps in one gzip member. zlib validates its CRC and length."""
    start = source.tell()
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = BytesIO()
    while not decompressor.eof:
        if not (chunk := source.read(CHUNK_BYTES)):
            raise _CorruptRecordError("cut off")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("broken gzip member") from error
        if content.tell() > max_bytes:
            raise _CorruptRecordError("too large")
    length = source.seek(-len(decompressor.unused_data), SEEK_CUR) - start
    entries = recover_records(content, max_bytes, inflate=False)
    return [entry._replace(offset=start, length=length) for entry in entries]


def _find_next_candidate_offset(source: BinaryIO, position: int, end: int) -> int:
    for start in range(position, end, CHUNK_BYTES):
        source.seek(start)
        if match := RECORD_START_PATTERN.search(
            source.read(CHUNK_BYTES + len(VERSION_LINES[0]))
        ):
            return start + match.start()
    return end


def recover_records(
    source: BinaryIO, max_bytes: int, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield records and gaps in order, covering every byte of a seekable file.

    A corrupt record's declared length can't be trusted, so scanning resumes one byte after its
    start offset and tries each subsequent gzip member or version line.
    """
    position = 0
    end = source.seek(0, SEEK_END)
    gap = None
    while position < end:
        source.seek(position)
        is_gzip = inflate and source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        source.seek(position)
        try:
            entries = (_read_gzip_member if is_gzip else _read_uncompressed_record)(
                source, max_bytes
            )
        except _CorruptRecordError as error:
            gap = gap or Gap(position, 0, str(error))
            entries, position = [], _find_next_candidate_offset(
                source, position + 1, end
            )
            gap = gap._replace(length=position - gap.offset)
            if position < end:
                continue
        else:
            position = source.tell()
        yield from [gap, *entries] if gap else entries
        gap = None
