"""Edge-case copies of the input tables, with injected nulls, duplicate rows and skewed keys."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tarnhouse.schemas import INPUT_TABLES

# For each raw table: the columns that ingestion always populates, and the columns to skew.
NON_NULL_COLUMNS = {
    "csv_sales": {"_filename", "_ingested_at"},
    "indicator_values": {"country_code", "indicator", "ingestion_dt"},
    "weather_readings": {"city", "country", "_ingested_at"},
    "gtfs_stops": {"_ingested_at"},
    "gtfs_routes": {"_ingested_at"},
    "gtfs_trips": {"_ingested_at"},
    "gtfs_stop_times": {"_ingested_at"},
}
SKEWED_COLUMNS = {
    "csv_sales": {"city", "product_name"},
    "weather_readings": {"city"},
    "gtfs_stop_times": {"trip_id", "stop_id"},
}


def write_edge_case_copy(source: str, target: Path) -> None:
    rng = np.random.default_rng(7)
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        if name in NON_NULL_COLUMNS:
            table = _inject_edge_cases(table, name, rng)
        pq.write_table(table, target / f"{name}.parquet")


def write_empty_copy(source: str, target: Path) -> None:
    for name in INPUT_TABLES:
        empty_table = pq.read_schema(f"{source}/{name}.parquet").empty_table()
        pq.write_table(empty_table, target / f"{name}.parquet")


def _inject_edge_cases(
    table: pa.Table, name: str, rng: np.random.Generator
) -> pa.Table:
    columns = {}
    for column, values in zip(table.column_names, table.columns, strict=True):
        if column in SKEWED_COLUMNS.get(name, ()):
            values = pc.if_else(
                rng.random(len(table)) < 1 / 3, values.drop_null()[0], values
            )
        if column not in NON_NULL_COLUMNS[name]:
            values = pc.if_else(rng.random(len(table)) < 0.04, None, values)
        columns[column] = values
    duplicate_indices = rng.integers(len(table), size=len(table) // 8)
    return pa.table(columns).take(
        rng.permutation([*range(len(table)), *duplicate_indices])
    )
