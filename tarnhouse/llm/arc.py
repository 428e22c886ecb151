"""Reader for the legacy ARC format, versions 1 and 2.

Each record is a header line ending in the content length, followed by the content. The first record
describes the file itself; its content starts with the version, which determines the header fields.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO

# Header fields by version. Old crawlers left unescaped spaces in URLs and content types.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>[\dA-Fa-f.:]+|-) (?P<date>\d{8,17}) (?P<type>.*?)"
)
_V2_FIELDS = rb" (?:\d+|-) \S+ .*? (?:\d+|-) \S+"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _V2_FIELDS + _LENGTH_FIELD),
}

_FILEDESC_PREFIX = "filedesc://"
_LONGEST_HEADER, _READ_BYTES = 2**22, 2**24


@dataclass(frozen=True)
class Record:
    """An ARC record. ``offset`` is in uncompressed bytes; ``date`` is UTC, or None if invalid."""

    offset: int
    url: str
    ip_address: str
    date: datetime | None
    content_type: str
    content: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this is the ``filedesc://`` record at the start of a file."""
        return self.url.startswith(_FILEDESC_PREFIX)


@dataclass(frozen=True)
class CorruptRecord:
    """The offset and error message for a record that could not be parsed."""

    offset: int
    problem: str


def read_records(stream: BinaryIO) -> Iterator[Record | CorruptRecord]:
    """Yield records from an uncompressed stream, which may contain concatenated ARC files.

    After malformed lines, parsing resumes at the next valid header. It stops if the stream is
    truncated or fails to decompress. Both cases yield a ``CorruptRecord``.
    """
    version, position, skipping = 1, 0, False
    try:
        while line := stream.readline(_LONGEST_HEADER):
            offset, position = position, position + len(line)
            is_filedesc = line.startswith(_FILEDESC_PREFIX.encode())
            fields = _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(line)
            if not fields:
                if line.strip() and not skipping:
                    skipping = True
                    yield CorruptRecord(
                        offset, f"not a header line of version {version}"
                    )
                continue
            content = read_exactly(stream, int(fields["length"]))
            position, skipping = position + len(content), False
            if is_filedesc:
                version = 2 if content.startswith(b"2 ") else 1
                fields = _HEADER_PATTERNS[version].fullmatch(line) or fields
            url, ip_address, date, content_type = (
                fields[name].decode(errors="surrogateescape")
                for name in ("url", "ip", "date", "type")
            )
            yield Record(offset, url, ip_address, _time(date), content_type, content)
    except (EOFError, zlib.error, BadGzipFile) as error:
        yield CorruptRecord(position, str(error))


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length can't force a huge allocation."""
    chunks, remaining = [], length
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_BYTES)))
        if not chunks[-1]:
            raise EOFError(f"a record of {length} bytes lacks the last {remaining}")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _time(digits: str) -> datetime | None:
    """Parse ``YYYYMMDDhhmmss``; some crawlers truncated it and others appended milliseconds."""
    digits = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
    except ValueError:
        return None
