"""Encode and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAGIC, GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_PATTERN = re.compile(rb"([A-Za-z0-9!#$%&'*+.^_`|~-]+):(.*)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_CHUNK_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if present."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize one record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = header + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, 4, _GZIP_WBITS) if compress else record


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse a header through its closing blank line, or return ``None`` if it is invalid.
    Reading stops at the first malformed line."""
    if not _VERSION_PATTERN.fullmatch(stream.read(10)):
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if field_match := _FIELD_PATTERN.fullmatch(line):
            name = field_match[1].decode().lower()
            fields[name] = field_match[2].strip().decode(errors="replace")
        elif name and line[:1] in (b" ", b"\t"):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    return (
        fields
        if _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
        else None
    )


class WarcReader:
    """Random-access reader for a single WARC file."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.size = stream.seek(0, io.SEEK_END)
        stream.seek(0)
        self._compressed = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record that begins in the range."""
        magic = GZIP_MAGIC if self._compressed else MAGIC
        self._stream.seek(start)
        for match in re.finditer(
            re.escape(magic), self._stream.read(end - start + len(magic) - 1)
        ):
            self._stream.seek(start + match.start())
            if self._skip_member() if self._compressed else self._skip_record():
                yield start + match.start(), self._stream.tell()

    def records(self, start: int, end: int) -> Iterator[tuple[int, WarcRecord]]:
        """Yield (offset, record) for each record between two verified boundaries."""
        self._stream.seek(start)
        while (offset := self._stream.tell()) < end:
            source = (
                io.BytesIO(b"".join(self._inflate()))
                if self._compressed
                else self._stream
            )
            while True:
                if (fields := _read_header_fields(source)) is None:
                    raise ValueError(
                        f"The record at byte {offset} has a malformed header."
                    )
                yield offset, WarcRecord(
                    fields, source.read(int(fields["content-length"]))
                )
                source.read(len(_BLANK_LINE))
                if not self._compressed or source.tell() == len(source.getvalue()):
                    break

    def _skip_record(self) -> bool:
        fields = _read_header_fields(self._stream)
        if (
            not fields
            or self._stream.tell() + int(fields["content-length"]) > self.size
        ):
            return False
        self._stream.seek(int(fields["content-length"]), io.SEEK_CUR)
        return self._stream.read(len(_BLANK_LINE)) == _BLANK_LINE

    def _skip_member(self) -> bool:
        prefix = b""
        try:
            for chunk in self._inflate():
                prefix += chunk[: len(MAGIC) - len(prefix)]
                if not MAGIC.startswith(prefix):
                    return False
        except zlib.error:
            return False
        return prefix == MAGIC

    def _inflate(self) -> Iterator[bytes]:
        """Yield decompressed chunks of the current gzip member, leaving the stream at its end."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not (chunk := self._stream.read(_CHUNK_BYTES)):
                raise zlib.error("The file ends inside a gzip member.")
            yield decompressor.decompress(chunk)
        self._stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
