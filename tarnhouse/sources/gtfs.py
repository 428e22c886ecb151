"""Land zipped GTFS feeds as up to seven raw tables per feed and day.

Each table is a directory of Parquet part files with the columns of its archive member, so large
tables can be written and read in parallel. A ledger records each table's lineage, contents and
part files. Parts are replaced one at a time, so reads verify each against the ledger.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from tarnhouse.domain import GTFS_ENTITIES
from tarnhouse.functions.text import to_folder_name
from tarnhouse.operators.rows import greatest_per_key
from tarnhouse.operators.sizing import repartition_for_compute
from tarnhouse.sources.archives import RECENCY_COLUMNS, UnpackResult, unpack
from tarnhouse.sources.runs import LandingResult, log_problems
from tarnhouse.sources.tasks import map_rows
from tarnhouse.storage import files, wide
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.scratch import materialize

# Chunks that start within the same block of this many lines go into one part file.
PART_LINES = 100_000

_TABLE_KEY_SCHEMA = {"feed": "string", "ingest_date": "date", "entity": "string"}
_LINEAGE_SCHEMA = {
    "run_at": "timestamp_ntz",
    "archive_id": "bigint",
    "landing": "int",
    "damage": "string",
}
_PARTS = {"parts": "array<struct<path: string, row_count: bigint>>"}


def land_feeds(
    archives: DataFrame, target: str, entities: Sequence[str] = GTFS_ENTITIES
) -> LandingResult:
    """Write each entity to ``<target>/<entity>``, partitioned by feed and UTC day.

    Each day's table comes from the latest valid archive containing the member, regardless of load
    order, so a rerun replaces only the entities it contains. All columns are kept as strings.
    Members with invalid bytes or an unclosed quote are stored as parsed and reported in
    ``problems``. The result's ``rows`` list the newly written tables.
    """
    spark = archives.sparkSession
    ledger = _ledger(spark, target)

    def select_latest_members(valid_downloads: DataFrame) -> DataFrame:
        incoming = _explode_members(valid_downloads).filter(
            col("entity").isin(*entities)
        )
        candidates = [
            df.select(*_TABLE_KEY_SCHEMA, *RECENCY_COLUMNS, lit(is_new).alias("is_new"))
            for df, is_new in ((incoming, True), (ledger.read(), False))
        ]
        latest = greatest_per_key(
            candidates[0].union(candidates[1]),
            list(_TABLE_KEY_SCHEMA),
            [*RECENCY_COLUMNS, "is_new"],
        )
        return latest.filter("is_new")

    unpacked = unpack(archives, select_latest_members)
    problems = _list_problems(unpacked)
    log_problems(problems, "problem", "transit downloads")

    chunks = unpacked.chunks.withColumn("ingest_date", to_date("run_at"))
    chunks = chunks.withColumn("path", _part_path())
    output_chunks = chunks.select(
        "path",
        "header",
        "first_line",
        "records",
        col("feed").alias("_feed"),
        col("archive_id").alias("_archive_id"),
        col("run_at").alias("_ingested_at"),
    )
    if files.count_names(spark, target):
        first_chunks = output_chunks.filter(col("first_line") == 1).drop("records")
        emit_overwrites = partial(
            _emit_overwrite_chunks, files.qualify_path(spark, target)
        )
        output_chunks = output_chunks.unionByName(
            map_rows(first_chunks, emit_overwrites, dict(output_chunks.dtypes))
        )
    sorted_chunks = repartition_for_compute(output_chunks, "path").sortWithinPartitions(
        "path", "first_line"
    )
    tables = _aggregate_table_metadata(chunks, wide.write_wide(sorted_chunks, target))
    tables = materialize(tables.withColumn("landing", lit(ledger.entry_count())))
    ledger.append(tables)
    return LandingResult(tables, problems)


def list_landed_tables(spark: SparkSession, target: str) -> DataFrame:
    """List the tables in ``target`` with their lineage, header, counts and any ``damage``."""
    return greatest_per_key(
        _ledger(spark, target).read(), list(_TABLE_KEY_SCHEMA), ["landing"]
    )


def read_landed(tables: DataFrame, target: str) -> DataFrame:
    """Read the chunks for a subset of ``list_landed_tables`` without listing or opening other files.

    Reading fails if a part file was replaced by another load, even an interrupted one.
    """
    # A ledger entry without a parts list refers to a single file.
    part_list = coalesce("parts", array(struct("path", "row_count")))
    parts = tables.select(*_TABLE_KEY_SCHEMA, *RECENCY_COLUMNS, inline(part_list))
    path = concat(lit(f"{files.qualify_path(tables.sparkSession, target)}/"), "path")
    chunks = wide.read_wide(
        repartition_for_compute(parts.withColumn("path", path), "path"),
        verify=_verify_part,
    )
    return chunks.drop("archive_id", "row_count")


def describe_stored_tables(spark: SparkSession, target: str) -> DataFrame:
    """Return the column names, row count and populated cell count of each table in ``target``."""
    column_names = array_join(sort_array("header"), ",").alias("column_names")
    tables = list_landed_tables(spark, target)
    return tables.select(
        *_TABLE_KEY_SCHEMA, "archive_id", column_names, "row_count", "filled_cells"
    )


def find_download_problems(archives: DataFrame) -> DataFrame:
    """Return one row per invalid download and per missing or malformed archive member."""
    return _list_problems(unpack(archives, _explode_members))


def _ledger(spark: SparkSession, target: str) -> Ledger:
    return Ledger(
        spark,
        f"{target}/_tables",
        _TABLE_KEY_SCHEMA | _LINEAGE_SCHEMA | wide.WRITE_RESULT_SCHEMA | _PARTS,
    )


def _explode_members(downloads: DataFrame) -> DataFrame:
    with_date = downloads.withColumn("ingest_date", to_date("run_at"))
    return with_date.withColumn("entity", explode("entities"))


def _part_path() -> Column:
    feed = to_folder_name(col("feed"))
    ingest_date = col("ingest_date").cast("string")
    part_index = floor((col("first_line") - 1) / PART_LINES)
    file_stem = when(part_index == 0, "data").otherwise(
        format_string("data-%05d", part_index)
    )
    return format_string(
        "%s/feed=%s/ingest_date=%s/%s.parquet", "entity", feed, ingest_date, file_stem
    )


def _emit_overwrite_chunks(target: str, openings: Iterator[dict]) -> Iterator[dict]:
    """Given each table's first chunk, yield an empty chunk for every existing part after the first.

    This forces those parts to be rewritten, so none retains stale rows if the table has shrunk.
    """
    filesystem, root = files.resolve_arrow_path(target)
    for chunk in openings:
        table_dir = chunk["path"].rpartition("/")[0]
        for file in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{table_dir}", allow_not_found=True)
        ):
            if re.fullmatch(r"data-\d{5,}\.parquet", file.base_name):
                yield chunk | {"path": f"{table_dir}/{file.base_name}", "records": []}


def _aggregate_table_metadata(chunks: DataFrame, write_results: DataFrame) -> DataFrame:
    damage = F.max("damage").alias("damage")
    first_line = F.min("first_line").alias("first_line")
    lineage = chunks.groupBy("path", *_TABLE_KEY_SCHEMA, *RECENCY_COLUMNS).agg(
        damage, first_line
    )
    parts = lineage.join(write_results, "path")
    return parts.groupBy(*_TABLE_KEY_SCHEMA, *RECENCY_COLUMNS).agg(
        damage,
        *[min_by(name, "first_line").alias(name) for name in ("path", "header")],
        *[F.sum(name).alias(name) for name in ("row_count", "filled_cells")],
        sort_array(collect_list(struct("path", "row_count"))).alias("parts"),
    )


def _verify_part(part: dict, file: pq.ParquetFile) -> None:
    matches_ledger = file.metadata.num_rows == part["row_count"]
    if matches_ledger and part["row_count"]:
        expected_lineage = {
            "_archive_id": part["archive_id"],
            "_ingested_at": part["run_at"],
        }
        batches = file.iter_batches(
            1, columns=list(expected_lineage), use_threads=False
        )
        matches_ledger = next(batches).to_pylist() == [expected_lineage]
    if not matches_ledger:
        raise OSError(
            f"{part['path']} differs from the ledger; land its newest archive again"
        )


def _list_problems(unpacked: UnpackResult) -> DataFrame:
    download_columns = ["archive_id", "run_at", "feed"]
    missing_entities = array_except(lit(list(GTFS_ENTITIES)), "entities")
    messages = transform(
        missing_entities, lambda entity: format_string("no member %s.txt", entity)
    )
    problem = explode(coalesce(messages, array("problem"))).alias("problem")
    malformed = unpacked.chunks.filter(col("damage").isNotNull())
    return unpacked.downloads.select(*download_columns, problem).union(
        malformed.select(
            *download_columns, format_string("%s.txt has %s", "entity", "damage")
        )
    )
