"""List web archives with Spark and stream them inside tasks."""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.storage.files import list_files, resolve_arrow_path

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3


def list_archives(spark: SparkSession, directory: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of each plain or gzipped archive, partitioned by file size."""
    return list_files(spark, [directory], f"*.{{{extension},{extension}.gz}}").select(
        "path"
    )


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing it if it is gzipped."""
    fs, path = resolve_arrow_path(location)
    with fs.open_input_stream(path, compression=None) as file:
        stream = io.BufferedReader(file, 2**16)
        yield gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream


def write_archive(location: str, records: Iterable[bytes]) -> None:
    """Write each record as a separate gzip member, so that readers can seek to any record.

    Data is written to a temporary file and renamed on completion, so a failed task leaves no
    partial archive and a retried task leaves no duplicate.
    """
    fs, path = resolve_arrow_path(location)
    directory, _, file_name = path.rpartition("/")
    fs.create_dir(directory)
    temp_path = f"{directory}/.{file_name}.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        for record in records:
            file.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
    fs.move(temp_path, path)
