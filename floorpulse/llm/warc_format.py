"""Serialization and parsing of WARC 1.1 archives with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"
READ_BYTES = 16 << 10
MAX_HEADER_BYTES = 16 << 20


class Record(NamedTuple):
    """A WARC record at byte `offset` in its archive. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


class CorruptRecordError(ValueError):
    pass


def format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_gzip_member(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress one record, omitting None headers and adding the length and block digest."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        level,
        GZIP_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, keeping one in memory at a time.

    A member that is truncated, malformed or fails digest verification yields a record with an `error`
    and no payload. Reading resumes at the next member.
    """
    offset = _find_next_member(archive, 0)
    if offset > 0:
        yield Record(0, {}, None, "not a gzip member")
    while member := _Member.at(archive, offset):
        headers: dict[str, str] = {}
        try:
            if member.has_more():
                headers = _parse_headers(member.read_head())
                yield Record(
                    offset,
                    headers,
                    _extract_verified_payload(headers, _extract_block(member, headers)),
                    None,
                )
        except (CorruptRecordError, zlib.error) as error:
            yield Record(offset, headers, None, str(error))
        offset = member.end or _find_next_member(archive, offset + 1)


class _Member:
    """A gzip member that is decompressed lazily as it is read."""

    def __init__(self, archive: BinaryIO, compressed: bytes):
        self._archive = archive
        self._compressed = compressed
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        self._inflated = bytearray()

    @classmethod
    def at(cls, archive: BinaryIO, offset: int) -> "_Member | None":
        archive.seek(offset)
        compressed = archive.read(READ_BYTES)
        return cls(archive, compressed) if compressed else None

    @property
    def end(self) -> int | None:
        """The offset just past the member, or None until it is fully decompressed."""
        return (
            self._archive.tell() - len(self._inflater.unused_data)
            if self._inflater.eof
            else None
        )

    def has_more(self) -> bool:
        return bool(self._inflated) or self._inflate()

    def read_head(self) -> bytes:
        while (size := self._inflated.find(HEADER_TERMINATOR)) < 0:
            if len(self._inflated) > MAX_HEADER_BYTES or not self._inflate():
                raise CorruptRecordError("the header does not end")
        return self.read(size + len(HEADER_TERMINATOR))[:size]

    def read(self, size: int) -> bytes:
        """Read the next `size` decompressed bytes, or fewer if the member ends first."""
        while len(self._inflated) < size and self._inflate():
            pass
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def _inflate(self) -> bool:
        while not self._inflater.eof:
            compressed = self._compressed or self._archive.read(READ_BYTES)
            data = self._inflater.decompress(compressed, 8 * READ_BYTES)
            self._compressed = self._inflater.unconsumed_tail
            if data:
                self._inflated += data
                return True
            if not compressed:
                raise CorruptRecordError("the gzip member is cut short")
        return False


def _find_next_member(archive: BinaryIO, offset: int) -> int:
    """Return the position of the next gzip magic bytes at or after `offset`, or EOF if there are none."""
    while True:
        archive.seek(offset)
        data = archive.read(READ_BYTES)
        if GZIP_MAGIC in data:
            return offset + data.index(GZIP_MAGIC)
        if len(data) < READ_BYTES:
            return offset + len(data)
        offset += len(data) - len(GZIP_MAGIC) + 1


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _extract_block(member: _Member, headers: Mapping[str, str]) -> bytes:
    length = headers.get("content-length", "")
    if not (length.isdecimal() and len(length) < 19):
        raise CorruptRecordError("no valid Content-Length")
    block = member.read(int(length))
    if member.read(len(HEADER_TERMINATOR)) != HEADER_TERMINATOR or member.has_more():
        raise CorruptRecordError("the record does not end where Content-Length says")
    return block


def _extract_verified_payload(headers: Mapping[str, str], block: bytes) -> bytes | None:
    """Verify the digests and return the block without its HTTP header.

    Returns None for a revisit, which has no payload; its payload digest refers to another record.
    """
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") == "revisit":
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(HEADER_TERMINATOR)[2] if is_http else block
    _verify_digest(headers, "warc-payload-digest", payload)
    return payload


def _verify_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    if name not in headers:
        return
    algorithm, _, expected = headers[name].lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"{name} uses an unknown algorithm")
    digest = hashlib.new(algorithm, data).digest()
    if expected.rstrip("=") not in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    ):
        raise CorruptRecordError(f"{name} does not match")
