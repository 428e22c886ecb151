"""Pure Python reference implementations over the raw files, for results that SQL can't express."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from tests.samples import SALES_HEADER

SALES_COLUMNS = SALES_HEADER.split(",")
ENTITIES = ["agency", "calendar", "routes", "stop_times", "stops", "transfers", "trips"]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_decimal(text: str | None) -> Decimal | None:
    match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip())
    return Decimal(match[0]) if match else None


def parse_csv_records(content: bytes, errors: str = "strict"):
    """Parse CSV records with a regex, independently of the CSV reader that the library uses."""
    text = content.decode("utf-8-sig", errors)
    offset = 0
    record = []
    field_pattern = re.compile(
        r'(?:"((?:[^"]|"")*+)"|(?!"))((?:[^,\r\n]|\r(?!\n))*)(,|\r?\n|\Z)'
    )
    while offset < len(text) or record:
        if not (match := field_pattern.match(text, offset)):
            raise csv.Error("a quote that never closes")
        quoted, unquoted, delimiter = match.groups()
        record.append((quoted or "").replace('""', '"') + unquoted)
        if delimiter != ",":
            if record != [""] or quoted is not None:
                yield record
            record = []
        offset = match.end()


def find_missing_columns(content: bytes) -> list[str]:
    try:
        header = next(parse_csv_records(content, "surrogateescape"), [])
        "".join(header).encode()
    except (csv.Error, UnicodeError):
        header = []
    return [name for name in SALES_COLUMNS if name not in map(str.strip, header)]


def _parse_sales_field(column: str, text: str | None) -> object:
    if text in (None, "", "NA", "N/A", "NULL", "null", "NaN"):
        return None
    number = parse_decimal(text)
    if column == "unit_price":
        return None if number is None else float(number)
    if column == "quantity":
        is_int32 = (
            number is not None and number == int(number) and -(2**31) <= number < 2**31
        )
        return int(number) if is_int32 else None
    if column == "sale_date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None
    return text


def _load_sales_file(content: bytes) -> tuple[str, list[tuple]]:
    if find_missing_columns(content):
        return "rejected", []
    try:
        header, *records = parse_csv_records(content)
    except (csv.Error, UnicodeError):
        return "failed", []
    if any(len(record) > len(header) for record in records):
        return "failed", []
    column_indexes = {
        name: [text.strip() for text in header].index(name) for name in SALES_COLUMNS
    }
    return "loaded", [
        tuple(
            _parse_sales_field(name, dict(enumerate(record)).get(index))
            for name, index in column_indexes.items()
        )
        for record in records
    ]


def sales_drop(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Process deliveries in arrival order and return the manifest and the raw sales rows."""
    manifest, raw_rows, seen_names = [], [], set()
    deliveries = read_rows(data_dir, "landing_files")
    for file in sorted(
        deliveries, key=lambda file: (file["arrived_at"], file["delivery_id"])
    ):
        name = file["file_name"]
        if not name.endswith(".csv") or "/" in name:
            status, loaded_rows = "ignored", []
        else:
            status, loaded_rows = (
                ("repeat", [])
                if name in seen_names
                else _load_sales_file(file["content"])
            )
        seen_names.add(name)
        manifest.append((file["delivery_id"], name, status, len(loaded_rows)))
        raw_rows += [(*row, name, file["arrived_at"]) for row in loaded_rows]
    return manifest, raw_rows


def read_valid_archives(data_dir: str) -> list[dict]:
    """Return valid ZIP downloads, oldest first, with each entity's CSV records in ``members``."""
    valid_downloads = []
    for download in read_rows(data_dir, "gtfs_archives"):
        if download["status"] == 200 and zipfile.is_zipfile(
            io.BytesIO(download["body"] or b"")
        ):
            archive = zipfile.ZipFile(io.BytesIO(download["body"]))
            present_entities = [
                entity for entity in ENTITIES if f"{entity}.txt" in archive.namelist()
            ]
            members = {
                name: list(parse_csv_records(archive.read(f"{name}.txt")))
                for name in present_entities
            }
            valid_downloads.append(download | {"members": members})
    return sorted(
        valid_downloads,
        key=lambda download: (download["run_at"], download["archive_id"]),
    )


def get_latest_feeds(
    data_dir: str, required_entity: str | None = None
) -> dict[str, dict[str, list[dict]]]:
    """Return the latest archive's records by feed and entity; missing fields are empty strings."""
    feeds = {}
    for download in read_valid_archives(data_dir):
        if required_entity is None or required_entity in download["members"]:
            feed = feeds[download["feed"]] = defaultdict(list)
            for entity, (header, *records) in download["members"].items():
                feed[entity] = [
                    defaultdict(str, zip(header, row, strict=False)) for row in records
                ]
    return feeds


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def read_typed_timetable(
    data_dir: str, schemas: dict[str, dict[str, str]]
) -> list[dict]:
    """Return the records of the latest file per feed, day and entity, cast using ``schemas``."""

    def cast_field(name: str, dtype: str, text: str) -> object:
        if name.endswith("_time"):
            return text if re.fullmatch(r"\d\d?:[0-5]\d:[0-5]\d", text) else None
        sales_column_by_type = {"int": "quantity", "double": "unit_price"}
        return (
            _parse_sales_field(sales_column_by_type[dtype], text)
            if dtype in sales_column_by_type
            else text
        )

    latest_tables = {
        (download["feed"], download["run_at"].date(), entity): (
            download["run_at"],
            records,
        )
        for download in read_valid_archives(data_dir)
        for entity, records in download["members"].items()
        if entity in schemas
    }
    rows = []
    for (feed, _, entity), (run_at, (header, *records)) in latest_tables.items():
        for record in records:
            raw_values = dict(reversed(list(zip(header, record, strict=False))))
            columns = schemas[entity].items()
            non_empty_columns = [
                (name, dtype) for name, dtype in columns if raw_values.get(name)
            ]
            row = {
                name: cast_field(name, dtype, raw_values[name])
                for name, dtype in non_empty_columns
            }
            bad_columns = ",".join(name for name, value in row.items() if value is None)
            rows.append(
                dict(
                    row,
                    feed=feed,
                    entity=entity,
                    _ingested_at=run_at,
                    bad_columns=bad_columns,
                )
            )
    return rows
