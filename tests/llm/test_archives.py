"""Tests for ARC to WARC conversion using synthetic archives, some deliberately corrupted."""

import gzip
import zlib

import pytest

from tarnhouse.llm import arc_to_warc, warc
from tests.compare import collect_rows

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(header: str, content: bytes) -> bytes:
    return f"{header} {len(content)}\n".encode() + content + b"\n"


ARC_V1_HEADER = record(
    "filedesc://a.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Test\nURL and so on\n"
)
ARC_V2_HEADER = record(
    "filedesc://b.arc 0.0.0.0 19990101000000 text/plain 200 - - 0 b.arc", b"2 0 Test\n"
)


def page(name: str, year: int, payload: bytes) -> bytes:
    return record(
        f"http://{name}.example/ 192.0.2.1 {year}0101000000 text/html",
        HTTP_OK_HEADER + payload,
    )


@pytest.fixture
def convert(spark, tmp_path):
    """Convert ``{name: content}`` ARC files and return the report and the records in read order."""

    def run_conversion(files, **options):
        source_dir = tmp_path / "old files"
        target_dir = tmp_path / "new"
        for directory in (source_dir / "below", target_dir):
            directory.mkdir(parents=True, exist_ok=True)
        for name, content in files.items():
            (source_dir / name).write_bytes(content)
        report_df = arc_to_warc.convert(
            spark, str(source_dir), str(target_dir), **options
        )
        records = warc.read_archives(spark, str(target_dir)).collect()
        return report_df.orderBy("path"), sorted(records, key=lambda r: r.path)

    return run_conversion


def test_converts_arc_v1_and_v2_losslessly(convert):
    edge_case_payload = (
        b"\r\n\r\n" + page("inner", 2000, b"x") + bytes(range(256)) * 20_000
    )
    v1_archive = ARC_V1_HEADER + record(
        "http://a.example/a b 192.0.2.7 199611041421 text/html; x=1",
        HTTP_OK_HEADER + edge_case_payload,
    )
    v1_archive += record(
        "dns:a.example 192.0.2.53 19961104142103123 text/dns", b"A 192.0.2.7"
    )
    v2_records = record(
        "ftp://b.example/f - 19990203040506 no-type 200 fac0 - 209 b.arc", b"file"
    )
    redirect_response = b"HTTP/1.0 302\n\n"
    v2_records += record(
        "http://b.example/ ::1 19990203040507 text/html 302 - /x 300 b.arc",
        redirect_response,
    )
    report_df, records = convert(
        {
            "a.arc": v1_archive,
            "below/b.arc.gz": gzip.compress(ARC_V2_HEADER + v2_records),
        }
    )

    assert [(r.record_type, r.url, r.date, r.content_type) for r in records] == [
        ("warcinfo", None, "1996-09-23T14:21:03Z", "text/plain"),
        (
            "response",
            "http://a.example/a%20b",
            "1996-11-04T14:21:00Z",
            warc.HTTP_RESPONSE,
        ),
        ("response", "dns:a.example", "1996-11-04T14:21:03Z", "text/dns"),
        ("warcinfo", None, "1999-01-01T00:00:00Z", "text/plain"),
        (
            "resource",
            "ftp://b.example/f",
            "1999-02-03T04:05:06Z",
            "application/octet-stream",
        ),
        ("response", "http://b.example/", "1999-02-03T04:05:07Z", warc.HTTP_RESPONSE),
    ]
    assert (records[1].http_header.encode(), records[1].payload) == (
        HTTP_OK_HEADER,
        edge_case_payload,
    )
    assert records[5].payload_digest == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert len({r.record_id for r in records}) == 6
    assert not any(r.problem for r in records)
    counts_df = report_df.select("warcinfo", "response", "resource", "problems")
    assert collect_rows(counts_df) == [(1, 2, 0, 0), (1, 1, 1, 0)]


def test_duplicate_payloads_become_revisits_of_earliest_capture_across_files(convert):
    files = {
        "a.arc": ARC_V1_HEADER
        + page("late", 2003, b"same") * 2
        + page("tiny", 2000, b"x") * 2,
        "b.arc": ARC_V1_HEADER + page("early", 2001, b"same"),
    }
    _, records = convert(files, min_revisit_bytes=2)
    record_types = [r.record_type for r in records if r.url]
    assert record_types == ["revisit", "revisit", "response", "response", "response"]
    revisit, original = records[1], records[-1]
    assert revisit.refers_to == original.record_id
    assert revisit.payload_digest == original.payload_digest
    assert (revisit.http_header.encode(), revisit.payload) == (HTTP_OK_HEADER, b"")


def test_conversion_is_idempotent_and_writes_one_gzip_member_per_record(
    convert, tmp_path
):
    files = {
        "a.arc.gz": gzip.compress(ARC_V1_HEADER)
        + gzip.compress(page("a", 2000, b"hello"))
    }
    convert(files)
    first_output = (tmp_path / "new/a.warc.gz").read_bytes()
    convert(files)
    assert [file.read_bytes() for file in (tmp_path / "new").iterdir()] == [
        first_output
    ]
    decompressor = zlib.decompressobj(31)
    assert decompressor.decompress(first_output).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    response = gzip.decompress(decompressor.unused_data)
    assert response.endswith(
        b"Content-Length: 49\r\n\r\n" + HTTP_OK_HEADER + b"hello\r\n\r\n"
    )
    assert b"\r\nWARC-IP-Address: 192.0.2.1\r\n" in response


def test_reports_corruption_and_keeps_readable_records(convert):
    files = {
        "cut.arc": ARC_V1_HEADER
        + page("a", 2000, b"1")
        + page("b", 2000, b"a longer payload")[:-9],
        "date.arc": ARC_V1_HEADER
        + record("http://c.example/ 0 20001340000000 text/html", HTTP_OK_HEADER + b"2"),
        "noise.arc": ARC_V1_HEADER + b"two lines\nof noise\n" + page("d", 2000, b"3"),
        "zip.arc.gz": gzip.compress(ARC_V1_HEADER + page("e", 2000, b"4"))
        + b"\x1f\x8b\x08 broken member",
    }
    report_df, records = convert(files)
    assert collect_rows(report_df.select("response", "problems")) == [(1, 1)] * 4
    assert [r.payload for r in records if r.url] == [b"1", b"2", b"3", b"4"]


def test_reader_detects_digest_mismatch_and_truncation(spark, tmp_path):
    valid_record = warc.format_record({"WARC-Type": "resource"}, b"payload")
    (tmp_path / "a.warc").write_bytes(
        valid_record + valid_record.replace(b"payload", b"PAYLOAD") + valid_record[:-6]
    )
    problems = [r.problem for r in warc.read_archives(spark, str(tmp_path)).collect()]
    digest_error = "the block does not match its digest"
    truncation_error = "a record of 7 bytes lacks the last 2"
    assert problems == [None, digest_error, truncation_error]


def test_empty_input(convert):
    report_df, records = convert({})
    assert report_df.count() == 0 and records == []
