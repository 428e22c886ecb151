"""Ordered window functions for groups that are too large for a single task.

A plain window sends a whole group, or the whole table, to one task. Here the rows are
range-partitioned into consecutive slices and the window runs within each slice. Only groups that
span a slice boundary need values from other slices. A slice has at most two such groups, so the
carry-over state is bounded by the number of shuffle partitions and can be broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    lag,
    lit,
    map_from_entries,
    max_by,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tarnhouse.session import shuffle_partitions
from tarnhouse.storage.scratch import materialize

_GROUP, _SLICE = "_group", "_slice"
_SLICE_KEYS = [_GROUP, _SLICE]
_SLICES_PER_PARTITION = 4


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices before anything depends on them.
    partitioned = df.repartitionByRange(*group_by, *order_by)
    group_key = struct(*group_by) if group_by else lit(0)
    return materialize(
        partitioned.withColumns({_GROUP: group_key, _SLICE: spark_partition_id()})
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and the group total ``total_<name>``.

    ``order_by`` must be unique within each group, and the amounts must not be null.
    """
    sliced = _range_partition(df, group_by, order_by)
    group_window = Window.partitionBy(_GROUP)
    preceding_slices = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_window = Window.partitionBy(*_SLICE_KEYS)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    carry_columns, output_columns = {}, {}
    for name, amount in amounts.items():
        carry_columns[f"_before_{name}"] = F.sum(name).over(preceding_slices)
        carry_columns[f"_total_{name}"] = F.sum(name).over(group_window)
        offset = coalesce(col(f"_before_{name}"), lit(0))
        output_columns[f"running_{name}"] = offset + F.sum(amount).over(running_window)
        output_columns[f"total_{name}"] = coalesce(
            col(f"_total_{name}"), F.sum(amount).over(slice_window)
        )

    spanning_groups = (
        sliced.groupBy(*_SLICE_KEYS)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns({**carry_columns, "_slices": count("*").over(group_window)})
        .filter(col("_slices") > 1)
        .select(*_SLICE_KEYS, *carry_columns)
    )
    joined = sliced.join(broadcast(spanning_groups), _SLICE_KEYS, "left")
    return joined.withColumns(output_columns).select(*df.columns, *output_columns)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, globally or per group; ``order_by`` must have no ties."""
    numbered = with_running_totals(df, order_by, {"rows": lit(1)}, group_by)
    return numbered.select(*df.columns, col("running_rows").alias(name))


def with_preceding_weight(
    df: DataFrame, order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``ahead``, the total ``weight`` of rows with a lower ``order_by`` key (nulls first).

    Unlike the other functions here, this materializes nothing, so it can be used in a view. Slice
    boundaries are the keys with the lowest hashes, so they are deterministic across the plan. Tied
    rows are aggregated before sorting, so they cause no skew. The plan references ``df`` several
    times, so it should be the output of a shuffle, which Spark can reuse.
    """
    num_boundaries = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sort_key = struct(
        *[column.alias(f"by_{index}") for index, column in enumerate(order_by)]
    )
    keyed = df.withColumn("_key", sort_key)
    key_weights = keyed.groupBy("_key").agg(F.sum(weight).alias("weight"))
    boundaries = (
        key_weights.select("_key")
        .orderBy(xxhash64("_key"), "_key")
        .limit(num_boundaries)
    )
    key_weights = key_weights.withColumn(
        "cuts", boundaries.agg(sort_array(collect_list("_key"))).scalar()
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        reached_boundary = get("cuts", index + step - 1) <= col("_key")
        return when(reached_boundary, index + step).otherwise(index)

    step_sizes = lit([2**bit for bit in reversed(range(num_boundaries.bit_length()))])
    sliced = key_weights.select(
        "_key",
        "weight",
        aggregate(step_sizes, lit(0), binary_search_step).alias(_SLICE),
    )
    running_weight = F.sum("weight").over(Window.partitionBy(_SLICE).orderBy("_key"))
    local_offsets = sliced.withColumn("within", running_weight - col("weight"))
    preceding_weight = get(
        _compute_slice_offsets(sliced, num_boundaries).scalar(), _SLICE
    ) + col("within")
    return keyed.join(
        local_offsets.select("_key", preceding_weight.alias("ahead")), "_key", "left"
    ).drop("_key")


def _compute_slice_offsets(sliced: DataFrame, num_boundaries: int) -> DataFrame:
    """Return a single row with an array of the cumulative weight before each slice."""
    slice_weights = sliced.groupBy(_SLICE).agg(F.sum("weight").alias("weight"))
    entries = collect_list(struct(_SLICE, "weight"))
    weight_map = slice_weights.agg(map_from_entries(entries).alias("sizes"))

    def append_offset(offsets: Column, index: Column) -> Column:
        slice_weight = coalesce(try_element_at("sizes", index), lit(0))
        return array_append(offsets, element_at(offsets, -1) + slice_weight)

    initial = array(lit(0)).cast("array<bigint>")
    return weight_map.select(
        aggregate(sequence(lit(0), lit(num_boundaries - 1)), initial, append_offset)
    )


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    column: str,
    name: str,
) -> DataFrame:
    """Add the value of ``column`` from the previous row in the group, like ``lag``.

    ``column`` must not be null. The ``order_by`` columns are sorted in ascending order.
    """
    sliced = _range_partition(df, group_by, order_by)
    last_in_slice = max_by(column, struct(*order_by))
    previous_slice_values = (
        sliced.groupBy(*_SLICE_KEYS)
        .agg(
            lag(last_in_slice)
            .over(Window.partitionBy(_GROUP).orderBy(_SLICE))
            .alias(name)
        )
        .filter(col(name).isNotNull())
    )
    lag_in_slice = lag(column).over(Window.partitionBy(*_SLICE_KEYS).orderBy(*order_by))
    joined = sliced.join(broadcast(previous_slice_values), _SLICE_KEYS, "left")
    return joined.select(*df.columns, coalesce(lag_in_slice, col(name)).alias(name))
