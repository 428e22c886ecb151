"""Query lakehouse tables by name from any session, given the lakehouse location.

Without a metastore, Spark's catalog does not outlive the process. Raw table registrations are
therefore persisted in the lakehouse itself and restored whenever it is opened.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tarnhouse.operators.rows import create_local_df
from tarnhouse.plans.build import MODEL_NAMES, open_views
from tarnhouse.plans.lakehouse import Lakehouse
from tarnhouse.plans.raw_layer import raw_tables
from tarnhouse.sources.catalog import register_tables
from tarnhouse.storage.ledger import Ledger

DEFAULT_DATABASE = "raw"


def register(lake: Lakehouse, database: str = DEFAULT_DATABASE) -> None:
    """Register the raw tables in ``database``, for this session and any that opens the lake."""
    _create_temp_views(lake, database, raw_tables(lake))
    if database not in _list_databases(lake):
        ledger = _registration_ledger(lake)
        ledger.append(create_local_df(lake.spark, [(database,)], ledger.schema))


def open_lakehouse(lake: Lakehouse, names: Collection[str]) -> None:
    """Register the named raw tables and models in the session, with all current partitions.

    A raw table is available by its unqualified name and in each database it was registered in
    (``raw`` if there are none). No rows are read, copied or built.
    """
    if raw_names := [name for name in raw_tables(lake) if name in names]:
        for database in _list_databases(lake) or [DEFAULT_DATABASE]:
            _create_temp_views(lake, database, raw_names)
    open_views(lake, [name for name in MODEL_NAMES if name in names])


def run_sql(lake: Lakehouse, statement: str) -> DataFrame:
    """Run SQL against the raw tables, bronze tables and views, opening only those it mentions."""
    table_names = [*raw_tables(lake), *MODEL_NAMES]
    open_lakehouse(lake, [name for name in table_names if name in statement.lower()])
    return lake.spark.sql(statement)


def _registration_ledger(lake: Lakehouse) -> Ledger:
    return Ledger(lake.spark, lake.state("registrations"), {"database": "string"})


def _list_databases(lake: Lakehouse) -> list[str]:
    return sorted(
        database for (database,) in _registration_ledger(lake).read().collect()
    )


def _create_temp_views(lake: Lakehouse, database: str, names: Collection[str]) -> None:
    tables = raw_tables(lake)
    register_tables(
        lake.spark, lake.root, database, {name: tables[name] for name in names}
    )
    for name in names:
        lake.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM `{database}`.{name}"
        )
