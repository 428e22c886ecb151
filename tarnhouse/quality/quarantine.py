"""Quarantine sales rows that fail an audit so that the valid rows can be used downstream."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.quality.checks import offenders
from tarnhouse.quality.rules import SALES_NOT_NULL, SALES_UNIQUE
from tarnhouse.schemas import CSV_SALES
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.table import Table

AUDITED_SALES = CSV_SALES | {
    "null_columns": "string",
    "key_count": "bigint",
    "verdict": "string",
}
PASSED, QUARANTINED = "passed", "quarantined"


class AuditedSales(NamedTuple):
    """The stored passed and quarantined rows. Each input row is in exactly one of the two."""

    passed: DataFrame
    quarantined: DataFrame


def split_sales(sales_df: DataFrame, target_path: str) -> AuditedSales:
    """Write valid rows to ``<target_path>/verdict=passed`` and the rest to ``verdict=quarantined``.

    Each quarantined row records which required columns are null and how many rows share its key.
    All rows with a duplicate key fail. One write replaces both partitions, so reruns are idempotent.
    """
    duplicate_keys_df = materialize(offenders(sales_df, SALES_UNIQUE))
    joined_df = join_group_aggregates(
        sales_df, duplicate_keys_df, SALES_UNIQUE.columns, "row_count", "left"
    )
    is_invalid = SALES_NOT_NULL.broken() | col("row_count").isNotNull()
    audited_df = joined_df.withColumns(
        {
            "null_columns": SALES_NOT_NULL.null_columns(),
            "key_count": coalesce("row_count", lit(1)),
            "verdict": when(is_invalid, QUARANTINED).otherwise(PASSED),
        }
    )
    table = Table(
        sales_df.sparkSession, target_path, AUDITED_SALES, ("verdict",), gather=False
    )
    table.replace_partitions(audited_df, also=table.stored_partitions())
    return AuditedSales(
        passed=table.read([PASSED]).select(*CSV_SALES),
        quarantined=table.read([QUARANTINED]).drop("verdict"),
    )
