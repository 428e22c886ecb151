"""Extract zipped GTFS feeds on the executors.

The first pass reads only each archive's directory and extracts its members, still compressed. Spark
then selects the required members and distributes them across tasks. Each is decompressed once, as a
stream of chunks, and verified as it is read. If a member is corrupt, the selection is repeated
without its archive.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    nullif,
    when,
)

from tarnhouse.domain import GTFS_ENTITIES
from tarnhouse.operators.rows import greatest_per_key
from tarnhouse.operators.sizing import repartition_for_compute
from tarnhouse.schemas import to_ddl
from tarnhouse.sources.csv_records import CHUNK, read_chunks
from tarnhouse.sources.runs import HTTP_OK, log_problems, status_problem
from tarnhouse.sources.tasks import map_rows
from tarnhouse.storage.scratch import materialize, materialized

# Order downloads by run time, breaking ties in favour of the higher archive ID.
RECENCY_COLUMNS = ("run_at", "archive_id")
UNREADABLE_ZIP_MESSAGE = "the body is not a readable ZIP"

_DOWNLOAD_SCHEMA = {"archive_id": "bigint", "run_at": "timestamp_ntz", "feed": "string"}
_MEMBER_SCHEMA = {
    "entity": "string",
    "method": "int",
    "crc": "bigint",
    "size": "bigint",
    "packed": "binary",
}
_MEMBER_KEYS = ["archive_id", "entity"]

# A ZIP local header ends with the lengths of the file name and extra field that precede the data.
_LOCAL_HEADER = "<26xHH"

# Exceptions raised for corrupt, truncated or encrypted input, or unsupported compression methods.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnpackResult(NamedTuple):
    """CSV chunks of the selected members, and each download's ``entities`` or ``problem``."""

    chunks: DataFrame
    downloads: DataFrame


def unpack(
    archives: DataFrame, selector: Callable[[DataFrame], DataFrame]
) -> UnpackResult:
    """Decompress the members that ``selector`` identifies by ``archive_id`` and ``entity``.

    ``selector`` receives the valid downloads with their ``entities``. The chunks are materialized
    so that downstream work is distributed evenly across tasks, regardless of member size.
    """
    with materialized(_open_archives(archives)) as opened:
        members = opened.select(*_DOWNLOAD_SCHEMA, inline("members"))
        downloads = opened.select(
            *_DOWNLOAD_SCHEMA, col("members.entity").alias("entities"), "problem"
        )
        chunks = None
        while True:
            downloads = materialize(downloads)
            selected_keys = materialize(
                selector(downloads.filter(col("problem").isNull())).select(
                    *_MEMBER_KEYS
                )
            )
            pending_keys = (
                selected_keys
                if chunks is None
                else selected_keys.join(chunks, _MEMBER_KEYS, "anti")
            )
            pending_members = repartition_for_compute(
                members.join(pending_keys, _MEMBER_KEYS, "semi"), *_MEMBER_KEYS
            )
            new_chunks = materialize(
                map_rows(
                    pending_members,
                    _unpack_members,
                    _DOWNLOAD_SCHEMA | {"entity": "string"} | CHUNK,
                )
            )
            chunks = (
                new_chunks
                if chunks is None
                else new_chunks.unionByName(
                    chunks.join(selected_keys, _MEMBER_KEYS, "semi")
                )
            )

            corrupt_archives = new_chunks.filter(
                col("damage") == UNREADABLE_ZIP_MESSAGE
            ).select("archive_id", "damage")
            if corrupt_archives.isEmpty():
                chunks_with_header = chunks.withColumn(
                    "header", coalesce("header", array())
                )
                return UnpackResult(chunks_with_header, downloads)
            downloads = downloads.join(
                corrupt_archives.distinct(), "archive_id", "left"
            ).select(
                *_DOWNLOAD_SCHEMA,
                when(col("damage").isNull(), col("entities")).alias("entities"),
                coalesce("problem", "damage").alias("problem"),
            )


def unpack_latest(archives: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Return chunks of ``entities`` from each feed's latest valid archive, logging parse errors."""

    def select_latest_members(valid_downloads: DataFrame) -> DataFrame:
        entity_col = explode(array_intersect("entities", lit(list(entities))))
        return greatest_per_key(valid_downloads, ["feed"], RECENCY_COLUMNS).withColumn(
            "entity", entity_col
        )

    chunks = unpack(archives, select_latest_members).chunks
    log_problems(chunks, "damage", "transit members damaged")
    return chunks


def verify(archives: DataFrame) -> DataFrame:
    """Check the integrity of all entity files and return each ``archive_id`` and ``problem``."""

    def check_integrity(downloads: Iterator[dict]) -> Iterator[dict]:
        for download in downloads:
            try:
                for member in download["members"] or ():
                    with _open_member(member) as stream:
                        while stream.read(2**20):
                            pass
            except _ZIP_ERRORS:
                download["problem"] = UNREADABLE_ZIP_MESSAGE
            yield download

    return map_rows(
        _open_archives(archives),
        check_integrity,
        {"archive_id": "bigint", "problem": "string"},
        1,
    )


def read_entity_records(
    chunks: DataFrame, entity: str, columns: Sequence[str]
) -> DataFrame:
    """Return an entity's records with ``feed`` and ``run_at``. Empty or missing fields are null."""
    column_indices = array(
        *[(array_position("header", name) - 1).cast("int") for name in columns]
    )
    fields = [
        nullif(get("record", col("places")[index]), lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        chunks.filter(col("entity") == entity)
        .withColumn("places", column_indices)
        .withColumn("record", explode("records"))
        .select("feed", "run_at", *fields)
    )


def _open_archives(archives: DataFrame) -> DataFrame:
    """Return each download with its GTFS entity ``members``, or a ``problem`` if it is invalid."""
    body = when(col("status") == HTTP_OK, col("body")).alias("body")
    schema = _DOWNLOAD_SCHEMA | {
        "status": "int",
        "members": f"array<struct<{to_ddl(_MEMBER_SCHEMA)}>>",
    }
    opened = map_rows(
        archives.select(*_DOWNLOAD_SCHEMA, "status", body), _list_members, schema, 4
    )
    zip_error = when(col("members").isNull(), UNREADABLE_ZIP_MESSAGE)
    return opened.withColumn("problem", coalesce(status_problem(), zip_error)).drop(
        "status"
    )


def _list_members(downloads: Iterator[dict]) -> Iterator[dict]:
    for download in downloads:
        try:
            members = list(_extract_members(download.pop("body") or b""))
        except _ZIP_ERRORS:
            members = None
        yield download | {"members": members}


def _extract_members(body: bytes) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        info_by_name = {info.filename: info for info in archive.infolist()}
        for entity in GTFS_ENTITIES:
            if info := info_by_name.get(f"{entity}.txt"):
                # Opening validates the local header and compression method, and rejects encryption.
                archive.open(info).close()
                start = info.header_offset + struct.calcsize(_LOCAL_HEADER)
                start += sum(
                    struct.unpack_from(_LOCAL_HEADER, body, info.header_offset)
                )
                compressed = body[start : start + info.compress_size]
                values = (
                    entity,
                    info.compress_type,
                    info.CRC,
                    info.file_size,
                    compressed,
                )
                yield dict(zip(_MEMBER_SCHEMA, values, strict=True))


def _open_member(member: dict) -> zipfile.ZipExtFile:
    info = zipfile.ZipInfo(member["entity"])
    info.compress_type, info.CRC, info.file_size = (
        member["method"],
        member["crc"],
        member["size"],
    )
    info.compress_size = len(member["packed"])
    return zipfile.ZipExtFile(io.BytesIO(member["packed"]), "r", info)


def _unpack_members(members: Iterator[dict]) -> Iterator[dict]:
    for member in members:
        try:
            with _open_member(member) as stream:
                del member["packed"]
                yield from (
                    member | chunk for chunk in read_chunks(stream, strict=False)
                )
        except _ZIP_ERRORS:
            yield member | {"damage": UNREADABLE_ZIP_MESSAGE}
