"""Read and write WARC (ISO 28500) records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from gzip import BadGzipFile
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.llm.arc import read_exactly
from tarnhouse.llm.archive_files import list_archives, open_archive
from tarnhouse.schemas import Schema
from tarnhouse.sources.tasks import map_rows

HTTP_RESPONSE = "application/http; msgtype=response"

# Maps output columns to the WARC header fields they are copied from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
RECORD_SCHEMA: Schema = {"path": "string"} | dict.fromkeys(_FIELDS, "string")
RECORD_SCHEMA |= {
    "http_header": "string",
    "payload_bytes": "bigint",
    "problem": "string",
}

_EMPTY_LINE = re.compile(rb"\n\r?\n")


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with a ``sha1:`` prefix, as is conventional in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header (including the terminating empty line) and payload."""
    empty_line = _EMPTY_LINE.search(message)
    end = empty_line.end() if empty_line else len(message)
    return message[:end], message[end:]


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(errors="replace"), block)


def read_archives(
    spark: SparkSession, directory: str, include_payloads: bool = True
) -> DataFrame:
    """Read a directory's WARC files into one row per record, optionally including ``payload``.

    Tasks stream the files record by record. A block digest mismatch is reported in ``problem``.
    If the rest of a file is unreadable, an error row with only ``path`` and ``problem`` is emitted.
    """

    def read_files(archives: Iterator[dict]) -> Iterator[dict]:
        for archive in archives:
            with open_archive(archive["path"]) as stream:
                try:
                    yield from (
                        archive | _record_to_row(*record)
                        for record in _read_records(stream)
                    )
                except (EOFError, ValueError, zlib.error, BadGzipFile) as error:
                    yield archive | {"problem": str(error)}

    schema = RECORD_SCHEMA | ({"payload": "binary"} if include_payloads else {})
    return map_rows(list_archives(spark, directory, "warc"), read_files, schema)


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.decode(errors="replace"))
        unfolded = re.sub(r"\r?\n[ \t]+", " ", "".join(lines))
        pairs = (field.partition(":") for field in unfolded.split("\n"))
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record does not declare its length")
        yield fields, read_exactly(stream, int(fields["content-length"]))


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    header, payload = split_http(block) if is_http else (b"", block)
    expected = fields.get("warc-block-digest", "")
    digest_mismatch = re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected
    ) and expected != digest(block)
    return {column: fields.get(name) for column, name in _FIELDS.items()} | {
        "http_header": header.decode("latin-1") if is_http else None,
        "payload": payload,
        "payload_bytes": len(payload),
        "problem": "the block does not match its digest" if digest_mismatch else None,
    }
