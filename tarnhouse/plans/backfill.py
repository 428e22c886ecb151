"""Resumable batch backfill of a bronze table, with progress tracked in a ledger."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, floor

from tarnhouse.functions.times import literal
from tarnhouse.models.bronze import BronzeModel, Period
from tarnhouse.operators.rows import create_local_df
from tarnhouse.quality.checks import OnFailure, audit_groups
from tarnhouse.storage.ledger import Ledger


class _Batches:
    """Consecutive batches of ``model.batch_size``, numbered from 0. The last may be shorter."""

    def __init__(self, model: BronzeModel, periods: Mapping[Period, int]):
        self.model, self.periods = model, periods
        self.first, self.last = min(periods), max(periods)
        self.unit = 1 if model.yearly else timedelta(days=1)
        self.length = self.unit * model.batch_size

    def numbers(self) -> range:
        """Return all batch ids."""
        return range((self.last - self.first) // self.length + 1)

    def number_column(self) -> Column:
        """Return an expression that maps a row's ``period`` to its batch id."""
        period = col("period")
        first_period = literal(self.first)
        offset = (
            period - first_period
            if self.model.yearly
            else datediff(period, first_period)
        )
        return floor(offset / self.model.batch_size)

    def bounds(self, batch_id: int) -> tuple[Period, Period]:
        """Return the first and last period of a batch."""
        start = self.first + self.length * batch_id
        return start, start + min(self.length - self.unit, self.last - start)


def backfill(
    model: BronzeModel,
    source: DataFrame,
    target_path: str,
    state_path: str,
    on_failure: OnFailure = "report",
    max_batches: int | None = None,
    batches_per_commit: int = 1,
) -> DataFrame:
    """Write the batches of ``source`` missing from the ledger at ``state_path``; return the ledger.

    The ledger has one row per completed batch, with its bounds, row count and violations per check.
    A batch is recorded only after it is written, and writes are idempotent, so an interruption
    loses at most one commit. A higher ``batches_per_commit`` means fewer source scans, and
    ``max_batches`` limits how many batches this call processes.
    """
    spark = source.sparkSession
    bounds_schema = dict.fromkeys(["batch_start", "batch_end"], model.period_type)
    counts_schema = dict.fromkeys(["row_count", *model.audits.names], "bigint")
    ledger = Ledger(spark, state_path, bounds_schema | counts_schema)

    periods = model.period_sizes(source)
    if not periods:
        return ledger.read()
    batches = _Batches(model, periods)
    batch_ids = batches.numbers()

    completed = {tuple(row) for row in ledger.read().select(*bounds_schema).collect()}
    pending = [
        batch_id for batch_id in batch_ids if batches.bounds(batch_id) not in completed
    ]
    for commit_batch_ids in _group_consecutive_batches(
        pending[:max_batches], batches_per_commit
    ):
        entries = _write_batches(
            batches, commit_batch_ids, source, target_path, on_failure
        )
        ledger.append(create_local_df(spark, entries, ledger.schema))

    # Batch bounds can change if the source grows between calls, so return only the current batches.
    current_bounds = create_local_df(
        spark, map(batches.bounds, batch_ids), bounds_schema
    )
    return ledger.read().join(current_bounds, list(bounds_schema), "semi")


def _group_consecutive_batches(
    batch_ids: Sequence[int], max_size: int
) -> Iterator[tuple[int, ...]]:
    """Group batch ids into consecutive runs of at most ``max_size``."""
    for _, run in groupby(enumerate(batch_ids), lambda pair: pair[1] - pair[0]):
        yield from batched((batch_id for _, batch_id in run), max_size)


def _write_batches(
    batches: _Batches,
    batch_ids: Sequence[int],
    source: DataFrame,
    target_path: str,
    on_failure: OnFailure,
) -> list[tuple]:
    """Audit and write consecutive batches, and return their ledger entries."""
    model = batches.model
    start = batches.bounds(batch_ids[0])[0]
    end = batches.bounds(batch_ids[-1])[1]
    df = model.rows_between(source, start, end).withColumn(
        "batch", batches.number_column()
    )
    counts = audit_groups(df, model.audits, "batch", on_failure).groups
    model.replace_between(df, target_path, start, end, batches.periods)

    zero_counts = dict.fromkeys(["row_count", *model.audits.names], 0)
    return [
        (*batches.bounds(batch_id), *counts.get(batch_id, zero_counts).values())
        for batch_id in batch_ids
    ]
