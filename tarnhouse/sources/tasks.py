"""Run Python on executors for work with no Spark built-in: HTTP, ZIP and strict CSV parsing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tarnhouse
from tarnhouse.schemas import Schema, to_ddl

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tarnhouse)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: Schema,
    batch_rows: int = 64,
) -> DataFrame:
    """Stream each partition's rows through a Python generator, using Arrow for data transfer.

    Keys not in ``schema`` are dropped and missing keys become null. A row can hold a whole download
    or thousands of records, so rows are converted to Python one at a time and batches are small.
    """
    return map_arrow_rows(
        df, lambda scalars: func(row.as_py() for row in scalars), schema, batch_rows
    )


def map_arrow_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.StructScalar]], Iterable[dict]],
    schema: Schema,
    batch_rows: int = 64,
) -> DataFrame:
    """Like ``map_rows``, but ``func`` receives Arrow scalars instead of Python dicts."""
    return map_to_batches(
        df, lambda scalars: batched(func(scalars), batch_rows), schema
    )


def map_to_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.StructScalar]], Iterable[Sequence[dict]]],
    schema: Schema,
) -> DataFrame:
    """Like ``map_arrow_rows``, but ``func`` batches its own output."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in func(
            row for batch in batches for row in batch.to_struct_array()
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)
