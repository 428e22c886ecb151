"""Convert legacy ARC files to WARC, deduplicating payloads.

The first pass extracts payload digests, which Spark uses to find duplicate responses. The second
pass converts each file independently, writing those duplicates as revisit records. Payloads are
never shuffled. Record IDs are derived from each record's location and content, so reruns produce
byte-identical output.
"""

import ipaddress
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from tarnhouse.llm import arc, warc
from tarnhouse.llm.archive_files import list_archives, open_archive, write_archive
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.schemas import Schema
from tarnhouse.sources.tasks import map_rows
from tarnhouse.storage.files import resolve_arrow_path
from tarnhouse.storage.scratch import IntermediateTables, materialize

REPORT_SCHEMA: Schema = {"path": "string", "warc_path": "string"}
REPORT_SCHEMA |= dict.fromkeys(
    ("warcinfo", "response", "revisit", "resource", "problems"), "bigint"
)
REPORT_SCHEMA |= {"first_problem": "string"}

_CAPTURE_SCHEMA: Schema = dict.fromkeys(
    ("path", "record_id", "url", "date", "http_header"), "string"
)
_CAPTURE_SCHEMA |= {
    "offset": "bigint",
    "payload_digest": "string",
    "payload_bytes": "bigint",
}

# The WARC profile for a revisit record whose payload digest matches another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_TIME = datetime(1970, 1, 1)


def convert(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    order_by: Column | None = None,
) -> DataFrame:
    """Write a ``.warc.gz`` under ``target`` for each ``.arc`` or ``.arc.gz`` under ``source``.

    File descriptions map to ``warcinfo`` records, HTTP and DNS responses to ``response``, and
    everything else to ``resource``. HTTP payloads of at least ``min_revisit_bytes`` (including
    empty ones by default) are deduplicated: one response is kept, and the rest become ``revisit``
    records that refer to it. The kept response has the lowest ``order_by``, an expression over
    ``url``, ``date`` and ``http_header`` that defaults to ``date``. Ties go to the lowest record ID.

    Returns record counts by type for each file. Corrupt records are skipped and counted in
    ``problems``. Invalid dates are also counted there and replaced with the Unix epoch.
    """
    archives = list_archives(spark, source, "arc")
    with IntermediateTables() as scratch:
        captures = map_rows(
            archives, partial(_list_captures, source), _CAPTURE_SCHEMA, batch_rows=2048
        )
        precedence = col("date") if order_by is None else order_by
        candidate = struct(
            precedence.alias("precedence"), "record_id", "url", "date"
        ).alias("own")
        captures = captures.filter(col("payload_bytes") >= min_revisit_bytes)
        captures = scratch.store(
            captures.select("path", "offset", "payload_digest", candidate)
        )

        payloads = captures.groupBy("payload_digest").agg(
            F.min("own").alias("original"), count("*").alias("captures")
        )
        duplicates = scratch.store(payloads.filter(col("captures") > 1))
        revisit = struct(
            "offset", "original.record_id", "original.url", "original.date"
        )
        revisits = (
            join_group_aggregates(captures, duplicates, ["payload_digest"], "captures")
            .filter(col("own.record_id") != col("original.record_id"))
            .groupBy("path")
            .agg(collect_list(revisit).alias("revisits"))
        )
        # Each row represents a whole file, so stop Spark from coalescing these small partitions.
        num_partitions = max(1, archives.rdd.getNumPartitions())
        files = archives.join(revisits, "path", "left").repartitionByRange(
            num_partitions, "path"
        )
        return materialize(
            map_rows(files, partial(_convert_files, source, target), REPORT_SCHEMA)
        )


class _Capture:
    """An ARC record enriched with the WARC metadata that ARC does not provide."""

    def __init__(self, file_name: str, record: arc.Record):
        self.record = record
        self.is_http = not record.describes_file and record.content.startswith(b"HTTP/")
        parts = (
            warc.split_http(record.content) if self.is_http else (b"", record.content)
        )
        self.http_header, self.payload = parts
        self.payload_digest = warc.digest(self.payload)
        self.url = quote(record.url, punctuation, errors="surrogateescape")
        self.date = f"{(record.date or _UNKNOWN_TIME).isoformat()}Z"
        record_key = (
            f"{file_name} {record.offset} {self.url} {self.date} {self.payload_digest}"
        )
        self.record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"

    def as_warc(
        self, warc_name: str, warcinfo_id: str | None, original: dict | None
    ) -> tuple:
        """Return the record's WARC header fields and content block."""
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.date,
        }
        if self.record.describes_file:
            fields |= {"WARC-Filename": warc_name, "Content-Type": "text/plain"}
            return fields, self.record.content

        is_response = self.is_http or self.url.startswith("dns:")
        fields |= {
            "WARC-Type": "response" if is_response else "resource",
            "WARC-Target-URI": self.url,
            "WARC-Warcinfo-ID": warcinfo_id,
            "WARC-IP-Address": self._known_address(),
            "WARC-Payload-Digest": self.payload_digest,
            "Content-Type": warc.HTTP_RESPONSE if self.is_http else self._media_type(),
        }
        if original is None:
            return fields, self.record.content
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
        return fields, self.http_header

    def _known_address(self) -> str | None:
        try:
            address = ipaddress.ip_address(self.record.ip_address)
        except ValueError:
            return None
        return None if address.is_unspecified else str(address)

    def _media_type(self) -> str:
        content_type = self.record.content_type
        is_valid = "/" in content_type and content_type.isprintable()
        return content_type if is_valid else "application/octet-stream"


def _read_captures(source: str, path: str) -> Iterator[_Capture | arc.CorruptRecord]:
    file_name = _relative_path(source, path)
    with open_archive(path) as stream:
        for record in arc.read_records(stream):
            if isinstance(record, arc.CorruptRecord):
                yield record
                continue
            if record.date is None:
                yield arc.CorruptRecord(record.offset, "an impossible date")
            yield _Capture(file_name, record)


def _relative_path(base_dir: str, path: str) -> str:
    return resolve_arrow_path(path)[1].partition(f"{resolve_arrow_path(base_dir)[1]}/")[
        2
    ]


def _list_captures(source: str, archives: Iterator[dict]) -> Iterator[dict]:
    for archive in archives:
        for capture in _read_captures(source, archive["path"]):
            if isinstance(capture, _Capture) and capture.is_http:
                yield archive | {
                    "offset": capture.record.offset,
                    "record_id": capture.record_id,
                    "url": capture.url,
                    "date": capture.date,
                    "http_header": capture.http_header.decode("latin-1"),
                    "payload_digest": capture.payload_digest,
                    "payload_bytes": len(capture.payload),
                }


def _convert_files(
    source: str, target: str, archives: Iterator[dict]
) -> Iterator[dict]:
    for archive in archives:
        # Uncompressed files keep their extension to avoid colliding with a same-named gzipped file.
        warc_name = (
            _relative_path(source, archive["path"]).removesuffix(".arc.gz") + ".warc.gz"
        )
        report = {
            column: 0 for column, dtype in REPORT_SCHEMA.items() if dtype == "bigint"
        }
        write_archive(
            f"{target}/{warc_name}",
            _convert_records(source, archive, warc_name, report),
        )
        yield dict(report, path=archive["path"], warc_path=f"{target}/{warc_name}")


def _convert_records(
    source: str, archive: dict, warc_name: str, report: dict
) -> Iterator[bytes]:
    originals = {revisit["offset"]: revisit for revisit in archive["revisits"] or ()}
    warcinfo_id = None
    for capture in _read_captures(source, archive["path"]):
        if isinstance(capture, arc.CorruptRecord):
            report["problems"] += 1
            report.setdefault(
                "first_problem", f"at byte {capture.offset}: {capture.problem}"
            )
            continue
        if capture.record.describes_file:
            warcinfo_id = capture.record_id
        fields, block = capture.as_warc(
            warc_name, warcinfo_id, originals.get(capture.record.offset)
        )
        report[fields["WARC-Type"]] += 1
        yield warc.format_record(fields, block)
