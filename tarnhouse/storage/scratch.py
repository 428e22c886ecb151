"""Intermediate results, materialized in the cluster's shared directory to survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.session import preferring, shared_folder
from tarnhouse.storage import files

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return _create_temp_dir(spark, label).uri


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, truncating their lineage.

    Parquet is preferred to a checkpoint because downstream steps benefit from column pruning, and
    Spark has an accurate size when deciding whether to broadcast a join side. The table is kept
    until the application exits; use ``IntermediateTables`` to release it sooner.
    """
    return _stored(rows, create_scratch_dir(rows.sparkSession, "step"))


class IntermediateTables:
    """Context manager for a job's intermediate tables, which are deleted on release or on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, files.ManagedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and track the table for cleanup. See ``materialize``."""
        temp_dir = _create_temp_dir(rows.sparkSession, "step")
        materialized_df = _stored(rows, temp_dir.uri)
        self._folders[materialized_df] = temp_dir
        return materialized_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then release the previous one."""
        materialized_df = self.store(rows)
        self.release(previous_df)
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this context's cleanup so it can be returned as the job's result."""
        del self._folders[table]
        return table


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for one block only, so long-running jobs don't accumulate files."""
    with IntermediateTables() as intermediates:
        yield intermediates.store(rows)


def _create_temp_dir(spark: SparkSession, label: str) -> files.ManagedFolder:
    temp_dir = files.ManagedFolder(spark, shared_folder(spark), f"tarnhouse-{label}-")
    temp_dir.remove_at_exit()
    return temp_dir


def _stored(rows: DataFrame, directory: str) -> DataFrame:
    # Upstream shuffle files are no longer needed once the rows are written.
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")
