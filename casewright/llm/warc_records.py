"""Serialize and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 8192

VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
FIELD_LINE = re.compile(r"([!-9;-~]+):(.*)\r\n", re.DOTALL)
UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


class WarcRecord(NamedTuple):
    headers: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if any. Transfer and content encodings are not decoded."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def escape_uri(uri: str) -> str:
    return UNSAFE_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", uri)


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers whose value is ``None``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def _read_plain(
    file: BinaryIO, offset: int, file_size: int, with_block: bool
) -> WarcRecord:
    file.seek(offset)
    if not VERSION_LINE.fullmatch(file.readline(16)):
        raise CorruptRecordError("no record starts here")
    headers, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if field := FIELD_LINE.fullmatch(line):
            name = field[1].lower()
            value = field[2].strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        elif name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        else:
            raise CorruptRecordError("the header is malformed or cut short")
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("the header gives no length")
    start = file.tell()
    length = int(headers["content-length"])
    if start + length + len(BLANK_LINE) > file_size:
        raise CorruptRecordError("the record is cut short")
    block = file.read(length) if with_block else b""
    file.seek(start + length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("the record does not end where its length says")
    return WarcRecord(headers, block, file.tell())


def _inflate(file: BinaryIO, offset: int) -> Iterator[bytes]:
    """Decompress the gzip member at ``offset`` in chunks, leaving the file positioned at the end of the member."""
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        if not (chunk := file.read(READ_BYTES)):
            raise CorruptRecordError("the record is cut short")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("no intact gzip member starts here") from error
    file.seek(file.tell() - len(decompressor.unused_data))


def find_next_offset(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int:
    """Return the next record's offset, assuming a record starts at ``offset``. The block is not held in memory."""
    if not compressed:
        return _read_plain(file, offset, file_size, with_block=False).successor
    for _ in _inflate(file, offset):
        pass
    return file.tell()


def read_record(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> WarcRecord:
    if not compressed:
        return _read_plain(file, offset, file_size, with_block=True)
    content = b"".join(_inflate(file, offset))
    record = _read_plain(BytesIO(content), 0, len(content), with_block=True)
    if record.successor < len(content):
        raise CorruptRecordError(
            "the gzip member holds more than one record; unpack the file first"
        )
    return record._replace(successor=file.tell())
