"""Bronze tables: raw rows, audited and partitioned by time period.

Each day (each year for indicators) is a separate partition. A refresh overwrites only the periods
it covers and never reads the target, so it is safe to rerun after an interruption.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tarnhouse import schemas
from tarnhouse.functions.times import literal, wall_clock
from tarnhouse.quality import rules
from tarnhouse.quality.checks import OnFailure, Suite, audit_groups
from tarnhouse.storage.table import MIN_ROWS_PER_FILE, Table

# A partition value: either a date or a year.
Period = date | int


@dataclass(frozen=True)
class BronzeModel:
    """A raw-to-bronze table definition. Backfills load ``batch_size`` periods per batch."""

    name: str
    source: str
    schema: schemas.Schema
    time_column: str
    audits: Suite
    batch_size: int
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def yearly(self) -> bool:
        """Whether the model is partitioned by year rather than by day."""
        return self.schema[self.time_column] == "int"

    @property
    def period_type(self) -> str:
        """The Spark type of the ``period`` partition column."""
        return "int" if self.yearly else "date"

    def period_of(self, day: date) -> Period:
        """Return the period containing ``day``."""
        return day.year if self.yearly else day

    def table(self, spark: SparkSession, path: str) -> Table:
        """Return the table at ``path``, partitioned by ``period``."""
        return Table(
            spark, path, self.schema | {"period": self.period_type}, ("period",)
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the full table without the ``period`` partition column."""
        return self.table(spark, path).read().drop("period")

    def live(self, spark: SparkSession, path: str) -> DataFrame:
        """Like ``read``, but the result and views built on it see later loads in this session."""
        return self.table(spark, path).live()

    def rows(self, raw_df: DataFrame) -> DataFrame:
        """Project raw rows onto the model's schema, dropping those with a null time column."""
        renamed_df = raw_df.withColumnsRenamed(dict(self.renames))
        return renamed_df.select(*self.schema).filter(col(self.time_column).isNotNull())

    def with_period(self, df: DataFrame) -> DataFrame:
        """Add the ``period`` partition column, derived from the time column."""
        return df.withColumn("period", col(self.time_column).cast(self.period_type))

    def period_sizes(self, raw_df: DataFrame) -> dict[Period, int]:
        """Collect row counts by period. The result is small: one entry per day or year."""
        return dict(
            self.with_period(self.rows(raw_df)).groupBy("period").count().collect()
        )

    def rows_between(self, raw_df: DataFrame, start: Period, end: Period) -> DataFrame:
        """Return the rows from ``start`` to ``end`` inclusive, with a ``period`` column."""
        return self.with_period(self.rows(raw_df).filter(self._between(start, end)))

    def replace_between(
        self,
        df: DataFrame,
        path: str,
        start: Period,
        end: Period,
        source_periods: Collection[Period],
        has_large_partitions: bool = False,
    ) -> None:
        """Overwrite the partitions from ``start`` to ``end`` inclusive with ``df``.

        ``source_periods`` lists the periods in ``df``; other partitions in the range are cleared.
        ``has_large_partitions`` enables detecting rows that can be written without a shuffle,
        which is only worth the cost for large partitions.
        """
        table = self.table(df.sparkSession, path)
        table.finish_interrupted_rewrite()
        stored_periods = map(
            int if self.yearly else date.fromisoformat, table.stored_partitions()
        )
        periods_in_range = {
            period for period in stored_periods if start <= period <= end
        }
        stale_periods = periods_in_range.difference(source_periods)
        if has_large_partitions:
            table.replace_from_loads(df, to_date("_ingested_at"), also=stale_periods)
        else:
            table.replace_partitions(df, also=stale_periods)

    def rebuild(
        self, raw_df: DataFrame, path: str, periods: Collection[Period]
    ) -> None:
        """Overwrite the given periods, which need not be contiguous, with rows from ``raw_df``."""
        if periods:
            table = self.table(raw_df.sparkSession, path)
            df = self.rows_between(raw_df, min(periods), max(periods))
            table.replace_partitions(df.filter(table.in_partitions(periods)))

    def _between(self, start: Period, end: Period) -> Column:
        # Compare the uncast column with bounds of the same type to allow predicate pushdown.
        if self.schema[self.time_column] == "timestamp_ntz":
            end_of_day = datetime.combine(end, time.max)
            return col(self.time_column).between(
                wall_clock(start), wall_clock(end_of_day)
            )
        return col(self.time_column).between(literal(start), literal(end))


SALES = BronzeModel(
    name="bronze_sales",
    source="csv_sales",
    schema=schemas.CSV_SALES,
    time_column="sale_date",
    audits=rules.SALES_AUDITS,
    batch_size=7,
)
WEATHER = BronzeModel(
    name="bronze_weather",
    source="weather_readings",
    schema=schemas.BRONZE_WEATHER,
    time_column="timestamp",
    audits=rules.WEATHER_AUDITS,
    batch_size=1,
)
INDICATORS = BronzeModel(
    name="bronze_indicators",
    source="indicator_values",
    schema=schemas.BRONZE_INDICATORS,
    time_column="year",
    audits=rules.INDICATOR_AUDITS,
    batch_size=10,
    renames={"ingestion_dt": "_ingested_at"},
)
STOPS = BronzeModel(
    name="bronze_stops",
    source="gtfs_stops",
    schema=schemas.GTFS_STOPS,
    time_column="_ingested_at",
    audits=rules.STOP_AUDITS,
    batch_size=7,
)
MODELS = {model.name: model for model in (SALES, WEATHER, INDICATORS, STOPS)}


def refresh_range(
    model: BronzeModel,
    source_df: DataFrame,
    target_path: str,
    start: date = date.min,
    end: date = date.max,
    on_failure: OnFailure = "report",
) -> dict[str, int]:
    """Overwrite whole periods from ``start`` to ``end`` inclusive with rows from ``source_df``.

    Audit the new rows before writing and return violation counts by check name. With
    ``on_failure="block"``, any violation raises ``AuditFailed`` and leaves the target unchanged.
    """
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    start_period = model.period_of(start)
    end_period = model.period_of(end)
    df = model.rows_between(source_df, start_period, end_period)
    violations, period_stats = audit_groups(df, model.audits, "period", on_failure)
    has_large_partitions = any(
        s["row_count"] >= MIN_ROWS_PER_FILE for s in period_stats.values()
    )
    model.replace_between(
        df, target_path, start_period, end_period, period_stats, has_large_partitions
    )
    return violations
