"""Working through Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Array operations take a multiple of their input as working memory, so they get this much at once.
CHUNK_BYTES = 2**18
_GROUPED_CHUNK_BYTES = 2**21

BatchTransform = Callable[[pa.RecordBatch], dict]


def byte_sizes(values: pa.Array) -> np.ndarray:
    """The number of bytes in each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets that bound each value in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_by_budget(sizes: Sequence[int], budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a sequence into runs that each fill the budget; a larger item is a run of its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            np.searchsorted(ends, ends[start] - sizes[start] + budget, "right"),
        )
        yield slice(start, int(stop))
        start = int(stop)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, followed by the number of rows."""
    edges = np.ones(len(keys[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edges)


def duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """For each key, whether another one equals it."""
    order = np.argsort(keys)
    sizes = np.diff(run_bounds(keys[order]))
    repeated = np.empty(len(keys), bool)
    repeated[order] = np.repeat(sizes > 1, sizes)
    return repeated


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """The column that ``compute`` makes from chunks of whole texts, in which null is empty."""

    def run(texts: pa.Array) -> pa.Array:
        parts = slice_by_budget(byte_sizes(texts), chunk_bytes)
        return pa.concat_arrays([compute(texts[part]) for part in parts])

    run.__name__ = compute.__name__
    return arrow_udf(run, result_type)(coalesce(text.cast("string"), lit("")))


def map_chunks(
    rows: DataFrame, payload: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Turn chunks of rows, measured by their ``payload`` column, into the columns of ``schema``."""

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[part] for part in slice_by_budget(byte_sizes(batch[payload]))
            )

    return _map_in_arrow(rows, chunks, transform, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    payload: str,
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    """Like ``map_chunks``, but every chunk holds whole groups, sorted by their integer ``keys``.

    It serves where groups are tiny and many, so that a call for each would cost more than its work.
    The caller sees to it that no group is too large for a task.
    """

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            for part in slice_by_budget(
                byte_sizes(batch[payload]), _GROUPED_CHUNK_BYTES
            ):
                chunk = pa.concat_batches([*unfinished, batch[part]])
                last_group = run_bounds(*(chunk[key].to_numpy() for key in keys))[-2]
                unfinished = [chunk[last_group:]]
                if last_group:
                    yield chunk[:last_group]
        yield from unfinished

    return _map_in_arrow(
        rows.repartition(*keys).sortWithinPartitions(*keys), chunks, transform, schema
    )


def _map_in_arrow(
    rows: DataFrame, chunks: Callable, transform: BatchTransform, schema: str
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_pydict(transform(chunk), arrow_schema)

    run.__name__ = transform.__name__
    return rows.mapInArrow(run, struct)
