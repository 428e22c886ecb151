"""File system utilities that use the session's Hadoop configuration and cluster credentials."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from os.path import abspath

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_entries(spark: SparkSession, directory: str, pattern: str):
    filesystem, hadoop_path = _resolve_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return filesystem.listStatus(
        hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern)
    )


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop URI to an Arrow file system and path, for use in tasks."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), abspath(
            location.removeprefix("file://").removeprefix("file:")
        )
    filesystem, path = fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return filesystem, path.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def count_names(spark: SparkSession, directory: str, pattern: str = "*") -> int:
    """Count the matching entries directly under ``directory``; return 0 if it doesn't exist."""
    return len(_list_entries(spark, directory, pattern))


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted matching names directly under ``directory``, or [] if it doesn't exist."""
    return sorted(
        entry.getPath().getName() for entry in _list_entries(spark, directory, pattern)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI of ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, directory: str) -> str:
    """Create the directory if it doesn't exist and return its fully qualified URI."""
    filesystem, hadoop_path = _resolve_path(spark, directory)
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, directory)


def list_files(
    spark: SparkSession, directories: Sequence[str], pattern: str
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files, excluding hidden files."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return (
        reader.option("pathGlobFilter", pattern)
        .load(list(directories))
        .select("path", "length")
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the full contents of a small text file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    write_text(spark, path, "")


class ManagedFolder:
    """A uniquely named directory under ``parent``. This library only deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.uri = make_folder(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self._system, self._location = _resolve_path(spark, self.uri)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it if the block succeeds.

    On failure the directory is kept so that the next run can recover its contents.
    """
    work_dir = ManagedFolder(spark, parent)
    yield work_dir.uri
    work_dir.remove()
