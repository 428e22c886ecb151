"""Land TSV statistics datasets in their original wide format and as one long table.

The first column holds comma-separated dimensions, ending with the location. Every other column is
a period, and each cell is a number with optional flags (``1.5 p``) or ``:`` for a missing value.

One response body can hold an entire dataset. The task that reads it only splits it into lines,
which are repartitioned by block before being split into cells.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    get,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    replace,
    sha1,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring_index,
    to_date,
    transform,
    trim,
    when,
)

from tarnhouse.domain import STATISTICS_DATASETS
from tarnhouse.functions.text import lookup, parse_number
from tarnhouse.functions.times import format_folder_timestamp
from tarnhouse.operators.rows import create_local_df
from tarnhouse.operators.sizing import repartition_for_compute
from tarnhouse.schemas import STATISTICS_VALUES
from tarnhouse.session import run_concurrently
from tarnhouse.sources.runs import LandingResult, log_problems, status_problem
from tarnhouse.storage import files, wide
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.table import Table, overwrite_partition_dir

_SNAPSHOT_KEY_SCHEMA = {
    "dataset": "string",
    "ingest_date": "date",
    "run_at": "timestamp_ntz",
}
_METADATA_SCHEMA = {
    "_dataset": "string",
    "_ingested_at": "timestamp_ntz",
    "_reply_id": "bigint",
}
_BLOCK_CELLS = 2**15


def judge_replies(replies: DataFrame) -> DataFrame:
    """Validate responses for known datasets, returning either ``lines`` or a ``problem`` for each."""
    line_count = coalesce(array_size("lines"), lit(0))
    has_extra_cells = array_max(transform("lines", _count_cells)) > _count_cells(
        get("lines", 0)
    )
    problem = coalesce(
        status_problem(),
        when(line_count < 2, "no data line").when(
            has_extra_cells, "a line with more cells than the header"
        ),
    )
    return (
        replies.filter(col("dataset_code").isin(*STATISTICS_DATASETS))
        .withColumn("lines", array_remove(split("body", r"\r?\n"), ""))
        .withColumn("problem", problem)
        .select(
            "reply_id",
            "run_at",
            lookup(col("dataset_code"), STATISTICS_DATASETS).alias("dataset"),
            when(col("problem").isNull(), col("lines")).alias("lines"),
            "problem",
        )
    )


def data_lines(validated: DataFrame) -> DataFrame:
    """Return each data ``line`` with its ``line_no`` and ``header``, repartitioned by ``block``."""
    with_header = validated.drop("problem").withColumn("header", get("lines", 0))
    with_width = with_header.withColumn(
        "width", _count_cells(col("header")).cast("bigint")
    )
    # Use an outer explode: otherwise Spark infers a filter that splits every body a second time.
    lines = with_width.select("*", posexplode_outer("lines").alias("line_no", "line"))
    block = floor(col("line_no") * col("width") / _BLOCK_CELLS)
    lines = lines.filter(col("line_no") > 0).withColumn("block", block)
    return repartition_for_compute(lines.drop("lines", "width"), "reply_id", "block")


def land_statistics(replies: DataFrame, target: str) -> LandingResult:
    """Write one wide snapshot per dataset and UTC day, returning their ``data_lines`` as ``rows``.

    A snapshot comes from the day's latest run with valid responses for that dataset. A rerun
    therefore replaces only the datasets it has rows for, and an older run replaces nothing.
    """
    spark = replies.sparkSession
    ledger = Ledger(spark, f"{target}/_runs", _SNAPSHOT_KEY_SCHEMA)
    validated = materialize(judge_replies(replies))
    log_problems(validated, "problem", "statistics replies skipped")
    valid = validated.filter(col("problem").isNull()).withColumn(
        "ingest_date", to_date("run_at")
    )

    # Safe to collect: there is only one snapshot per known dataset and calendar day.
    incoming = valid.select(*_SNAPSHOT_KEY_SCHEMA)
    latest = (
        incoming.union(ledger.read())
        .groupBy("dataset", "ingest_date")
        .agg(F.max("run_at"))
    )
    snapshots = latest.intersect(incoming).collect()
    snapshot_keys = create_local_df(spark, snapshots, _SNAPSHOT_KEY_SCHEMA)
    lines = data_lines(valid.join(broadcast(snapshot_keys), list(_SNAPSHOT_KEY_SCHEMA)))

    def clear_partition(snapshot: Row) -> None:
        partition_dir = (
            f"{target}/{snapshot.dataset}/ingest_date={snapshot.ingest_date}"
        )
        if files.exists(spark, partition_dir):
            overwrite_partition_dir(
                snapshot_keys.limit(0), partition_dir, ["ingest_date"]
            )

    wide.write_wide(
        _build_chunks(lines),
        target,
        lambda: run_concurrently(spark, clear_partition, snapshots),
    )
    ledger.append(snapshot_keys)
    skipped = validated.filter(col("problem").isNotNull())
    return LandingResult(
        lines, skipped.select("reply_id", "run_at", "dataset", "problem")
    )


def read_stored_cells(spark: SparkSession, target: str) -> DataFrame:
    """Read the wide snapshots in ``target`` as one row per cell."""
    cells = wide.read_wide_as_cells(
        files.list_files(spark, [target], "*.parquet"), _METADATA_SCHEMA
    )
    return cells.select(
        col("_dataset").alias("dataset"),
        to_date("_ingested_at").alias("ingest_date"),
        col("_reply_id").alias("reply_id"),
        *cells.columns[len(_METADATA_SCHEMA) :],
    )


def unpivot(lines: DataFrame) -> DataFrame:
    """Unpivot ``data_lines`` output to one row per line and period; missing values become null."""
    periods = F.slice("header", 2, size("header"))
    cell = trim(get("record", col("index") + 1))
    return (
        lines.withColumns(
            {"header": split("header", "\t"), "record": split("line", "\t")}
        )
        .withColumn("geo", trim(substring_index(get("record", 0), ",", -1)))
        .select("*", posexplode(periods).alias("index", "period"))
        .withColumn("time", trim("period"))
        .withColumn("value", parse_number(substring_index(cell, " ", 1)))
        .select(*STATISTICS_VALUES, "run_at")
    )


def unpivot_replies(replies: DataFrame) -> DataFrame:
    """Unpivot all valid responses to one row per value."""
    return unpivot(data_lines(judge_replies(replies)))


def long_table(spark: SparkSession, target: str) -> Table:
    """Return the long-format table, which keeps every run, partitioned by UTC day and run."""
    schema = STATISTICS_VALUES | {
        "run_at": "timestamp_ntz",
        "ingest_date": "date",
        "run": "string",
    }
    return Table(spark, target, schema, ("ingest_date", "run"), gather=False)


def land_long_values(replies: DataFrame, target: str) -> None:
    """Write responses to the long-format table; reloading a run overwrites its partition."""
    partition_columns = {
        "ingest_date": to_date("run_at"),
        "run": format_folder_timestamp("run_at"),
    }
    table = long_table(replies.sparkSession, target)
    table.replace_partitions(unpivot_replies(replies).withColumns(partition_columns))


def _build_chunks(lines: DataFrame) -> DataFrame:
    """Build one chunk per block. Each task writes one file per snapshot and header it holds."""
    sorted_lines = sort_array(collect_list(struct("line_no", "line"))).alias("lines")
    blocks = lines.groupBy("reply_id", "block", *_SNAPSHOT_KEY_SCHEMA, "header").agg(
        sorted_lines
    )
    path = format_string(
        "%s/ingest_date=%s/part-%05d-%s.parquet",
        "dataset",
        col("ingest_date").cast("string"),
        spark_partition_id(),
        sha1("header"),
    )
    return blocks.select(
        path.alias("path"),
        _split_cells(col("header")).alias("header"),
        col("lines")[0]["line_no"].alias("first_line"),
        transform("lines.line", _split_cells).alias("records"),
        col("dataset").alias("_dataset"),
        col("run_at").alias("_ingested_at"),
        col("reply_id").alias("_reply_id"),
    ).sortWithinPartitions("path", "_reply_id", "first_line")


def _count_cells(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit("\t"))) + 1


def _split_cells(line: Column) -> Column:
    return transform(split(line, "\t"), lambda cell: trim(cell))
