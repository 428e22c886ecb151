"""Store delimited text as Parquet files, each with a schema derived from its own header.

Data is read and written in *chunks*: rows with a ``header`` array, consecutive ``records`` (arrays
of fields) and the ``first_line`` number. All values are stored as strings, and empty strings as
null. Spark's writer uses one schema for all files in a job, so tasks read and write through Arrow
instead, which keeps each file's schema independent.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, get, inline, posexplode

from tarnhouse.schemas import Schema
from tarnhouse.sources.tasks import map_arrow_rows, map_rows
from tarnhouse.storage import files
from tarnhouse.storage.scratch import materialize

# Columns added to every file: the line number and any extra fields beyond the header.
LINE, SURPLUS = "_line", "_surplus"

WRITE_RESULT_SCHEMA: Schema = {
    "path": "string",
    "header": "array<string>",
    "row_count": "bigint",
    "filled_cells": "bigint",
}

_CHUNK_COLUMNS = ("path", "header", "first_line", "records")
_ROW_GROUP_BYTES = 64 * 2**20
_CELLS_PER_CHUNK = 2**16


def write_wide(
    chunks: DataFrame, root: str, before_commit: Callable[[], None] = lambda: None
) -> DataFrame:
    """Write chunks to their ``path`` under ``root``; return a ``WRITE_RESULT_SCHEMA`` row per file.

    A file's chunks must be contiguous within one partition and share a header. Any additional
    columns are copied to every record. The original header is also saved in the file's metadata.
    Only after all files are staged is ``before_commit`` called and the files moved into place.
    """
    spark = chunks.sparkSession
    labels = [column for column in chunks.columns if column not in _CHUNK_COLUMNS]
    with files.working_folder(spark, f"{root}/_staging") as staging:
        write = partial(_write_staged_files, staging, labels)
        written = materialize(
            map_arrow_rows(chunks, write, WRITE_RESULT_SCHEMA | {"staged": "string"})
        )
        before_commit()
        commit = partial(_commit_staged_files, files.qualify_path(spark, root))
        map_rows(written.select("staged", "path"), commit, {"path": "string"}).count()
    return written.drop("staged")


def read_wide(
    listing: DataFrame,
    labels: Schema | None = None,
    verify: Callable[[dict, pq.ParquetFile], None] = lambda entry, file: None,
) -> DataFrame:
    """Read the file at each ``path`` (a full URI) as chunks, keeping the listing's other columns.

    Stored columns named in ``labels`` are returned as arrays with one value per record. Before a
    file is read, ``verify`` is called with its listing row and the open file, and may raise.
    """
    label_schema = {name: f"array<{dtype}>" for name, dtype in (labels or {}).items()}
    content_schema = {"header": "array<string>", "records": "array<array<string>>"}
    schema = dict(listing.dtypes) | content_schema | label_schema
    return map_rows(
        listing, partial(_read_files, list(label_schema), verify), schema, batch_rows=16
    )


def read_wide_as_cells(listing: DataFrame, labels: Schema) -> DataFrame:
    """Unpivot the files to one row per line and header column, with a 1-based ``column_no``."""
    chunks = read_wide(listing.select("path"), labels | {LINE: "bigint"})
    return (
        chunks.select("header", inline(arrays_zip("records", LINE, *labels)))
        .select("*", posexplode("header").alias("index", "column_name"))
        .select(
            *labels,
            F.col(LINE).cast("int").alias("line_no"),
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            get("records", "index").alias("cell"),
        )
    )


def _disambiguate_column_names(
    header: Sequence[str], labels: Sequence[str]
) -> list[str]:
    """Append ``#<position>`` to names that could collide in Spark, which is case-insensitive."""
    names = []
    used_names = {"", LINE, SURPLUS, *labels}
    for position, name in enumerate(header, 1):
        names.append(
            f"{name}#{position}" if name.lower() in used_names or "#" in name else name
        )
        used_names.add(name.lower())
    return names


def _chunk_to_arrow_table(
    chunk: pa.StructScalar, names: Sequence[str], labels: Sequence[str]
) -> pa.Table:
    records = chunk["records"].values
    fields = records.flatten()
    field_counts = records.value_lengths().to_numpy()
    offsets = np.cumsum(field_counts) - field_counts
    # Index -1 is a sentinel for a field that is missing from a short record.
    is_empty = np.append(pc.binary_length(fields).to_numpy() == 0, True)
    columns = {}
    for index, name in enumerate(names):
        field_indices = np.where(index < field_counts, offsets + index, -1)
        columns[name] = fields.take(
            pa.array(field_indices, mask=is_empty[field_indices])
        )
    surplus_row_indices = pa.array(
        np.arange(len(records)), mask=field_counts <= len(names)
    )
    columns[SURPLUS] = pc.list_slice(records.take(surplus_row_indices), len(names))
    columns[LINE] = chunk["first_line"].as_py() + np.arange(len(records))
    return pa.table(
        columns | {label: pa.repeat(chunk[label], len(records)) for label in labels}
    )


def _write_staged_files(
    staging: str, labels: Sequence[str], chunks: Iterator[pa.StructScalar]
) -> Iterator[dict]:
    filesystem, staging_dir = files.resolve_arrow_path(staging)
    chunks_by_file = groupby(
        chunks, lambda chunk: (chunk["path"].as_py(), chunk["header"].as_py())
    )
    for (path, header), file_chunks in chunks_by_file:
        result = {"path": path, "header": header, "row_count": 0, "filled_cells": 0}
        result["staged"] = f"{staging_dir}/{uuid.uuid4().hex}"
        row_groups = _iter_row_groups(
            file_chunks, _disambiguate_column_names(header, labels), labels, result
        )
        first_row_group = next(row_groups)
        schema = first_row_group.schema.with_metadata({"header": json.dumps(header)})
        with pq.ParquetWriter(
            result["staged"], schema, filesystem, compression="snappy"
        ) as writer:
            writer.write_table(first_row_group)
            for row_group in row_groups:
                writer.write_table(row_group)
        yield result


def _iter_row_groups(
    chunks: Iterable[pa.StructScalar],
    names: Sequence[str],
    labels: Sequence[str],
    stats: dict,
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
        records = chunk["records"].values
        stats["row_count"] += len(records)
        stats["filled_cells"] += pc.not_equal(records.flatten(), "").true_count
        buffer.append(_chunk_to_arrow_table(chunk, names, labels))
        buffered_bytes += buffer[-1].nbytes
    yield pa.concat_tables(buffer)


def _commit_staged_files(root: str, written: Iterator[dict]) -> Iterator[dict]:
    filesystem, root_dir = files.resolve_arrow_path(root)
    for file in written:
        # An earlier attempt of this task may have already moved the file.
        if filesystem.get_file_info(file["staged"]).type != fs.FileType.NotFound:
            path = f"{root_dir}/{file['path']}"
            filesystem.create_dir(path.rpartition("/")[0])
            filesystem.move(file["staged"], path)
        yield file


def _read_files(
    labels: Sequence[str], verify: Callable, listing: Iterator[dict]
) -> Iterator[dict]:
    for entry in listing:
        filesystem, path = files.resolve_arrow_path(entry["path"])
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            verify(entry, file)
            header = json.loads(file.metadata.metadata[b"header"])
            batch_size = _CELLS_PER_CHUNK // (len(header) + 1) + 1
            for batch in file.iter_batches(batch_size, use_threads=False):
                arrays = [
                    col.to_numpy(zero_copy_only=False)
                    for col in batch.columns[: len(header)]
                ]
                chunk = {"header": header, "records": np.column_stack(arrays).tolist()}
                yield entry | chunk | {
                    label: batch[label].to_pylist() for label in labels
                }
