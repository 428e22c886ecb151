"""Tests for registering raw directories as external tables in a catalog database."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarnhouse import schemas
from tarnhouse.sources import catalog, queries
from tests.compare import assert_rows_equal
from tests.samples import make_april_datetime, make_sale


def test_reregistering_discovers_new_partitions_without_changing_files(
    spark, table, tmp_path
):
    location = str(tmp_path / "it's raw")
    database = f"raw_{uuid.uuid4().hex}"
    for day in (1, 2):
        sales = table(
            schemas.CSV_SALES, make_sale(_ingested_at=make_april_datetime(day))
        )
        catalog.land_by_day(spark, location, {"csv_sales": sales})
        files_before = set(Path(location).rglob("*.parquet"))
        catalog.register_tables(spark, location, database)
        assert spark.table(f"{database}.csv_sales").count() == day
        assert set(Path(location).rglob("*.parquet")) == files_before
    assert [entry.tableType for entry in spark.catalog.listTables(database)].count(
        "EXTERNAL"
    ) == 6
    with pytest.raises(ValueError, match="already stands for"):
        catalog.register_tables(spark, str(tmp_path / "elsewhere"), database)


def test_registered_tables_contain_all_input_rows(spark, small_dir):
    empty_table_columns = enumerate(schemas.STATISTICS_VALUES, 1)
    expected = [
        ("statistics_values", column, position, 0, 0)
        for position, column in empty_table_columns
    ]
    for name in catalog.RAW_SCHEMAS.keys() & schemas.INPUT_TABLES.keys():
        source = pq.read_table(f"{small_dir}/{name}.parquet")
        for position, column in enumerate(source.column_names, 1):
            expected.append(
                (name, column, position, len(source), source[column].null_count)
            )
    assert_rows_equal(queries.register_raw_tables(spark, small_dir), expected)
