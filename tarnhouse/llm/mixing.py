"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.3 times its size contributes two full copies of every document. The
remaining 0.3 is a fixed-size sample, measured in words. Each document has an inclusion probability
and is ranked by the odds of a uniform draw divided by the odds of that probability; the lowest
ranks fill the sample. Running totals are range-partitioned, so no source has to fit in one task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tarnhouse.llm.words import word_count
from tarnhouse.operators.joins import join_group_aggregates, null_safe_join
from tarnhouse.operators.ordering import with_row_number, with_running_totals
from tarnhouse.operators.rows import create_local_df
from tarnhouse.storage.scratch import IntermediateTables, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_ROW_KEY = ["doc_id", "source", "text_hash"]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        schema = {"source": "string", "weight": "double"}
        weights_df = create_local_df(sources.sparkSession, weights.items(), schema)
        return null_safe_join(sources, weights_df, ["source"], "left")

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [asc_nulls_last("source")], "place")
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[index]
        ).drop("place")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's number of ``copies`` in the mix and the words it contributes (``taken``).

    A row's ``size`` is its word count. A budget of ``total_share`` of all words is allocated to
    sources by weight. Each ``target`` is capped at ``max_copies`` times the ``source_size``, and
    the excess is redistributed to the other sources. Documents are never split, so a source can
    miss its target by up to half a document.

    Beyond the full copies, a row's ``inclusion`` probability is proportional to ``preference``
    (e.g. a quality score), capped at 1. The default preference is the square root of the size,
    which slightly favours longer texts. Nulls and values below 1e-9 are treated as 1e-9.

    Random draws depend only on the row and ``seed``, so reruns are deterministic. Duplicate rows
    get separate draws, null ids and sources are treated as regular values, and rows with no words
    get zero copies.
    """
    with IntermediateTables() as tables:
        rows = tables.store(_compute_row_sizes(documents, preference))
        source_sizes = rows.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("source_rows")
        )
        weighted = tables.store(weighting(tables.store(source_sizes)))
        sources = tables.store(_with_targets(weighted, total_share, max_copies))
        rows = tables.replace(
            rows, join_group_aggregates(rows, sources, ["source"], "source_rows")
        )

        # Scale each source's probabilities so the expected sample size equals its remainder.
        weight = F.sum(col("size") * col("preference")).alias("weight")
        grouped = rows.groupBy("source", "preference", col("remainder").alias("budget"))
        demands = grouped.agg(F.sum("size").alias("cap"), weight)
        levels = _compute_water_filling_levels(demands, "preference", ["source"])
        levels = null_safe_join(
            sources.select("source", "source_rows"), levels, ["source"], "left"
        )
        rows = rows.drop("source_rows")
        rows = join_group_aggregates(
            rows, tables.store(levels), ["source"], "source_rows"
        )
        return materialize(
            _sample_to_target(tables.store(_with_pareto_ranks(rows, seed)))
        )


def apply_mix(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate the rows of ``documents`` according to ``plan``, in a reproducible random order.

    Copies keep their ``doc_id``. Rows are deduplicated on id, source and text before replication.
    """
    copy_counts = plan.filter(col("copies") > 0)
    copy_counts = copy_counts.groupBy(*_ROW_KEY).agg(F.sum("copies").alias("copies"))
    rows = documents.select(*_row_key_columns(), struct("*").alias("row"))
    rows = rows.select(struct(*_ROW_KEY).alias("key"), "row").dropDuplicates(["key"])
    sampled = rows.join(
        copy_counts.select(struct(*_ROW_KEY).alias("key"), "copies"), "key"
    )
    copies = sampled.select(
        "key", "row", explode(sequence(lit(1), "copies")).alias("copy")
    )
    shuffle_key = xxhash64("key", "copy", lit(seed))
    return (
        copies.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select("row.*")
    )


def _row_key_columns() -> list[Column]:
    source = col("source").cast("string")
    return [col("doc_id"), source.alias("source"), xxhash64("text").alias("text_hash")]


def _compute_row_sizes(documents: DataFrame, preference: Column | None) -> DataFrame:
    """Return each row's key, word count and preference; ``twin`` numbers duplicate rows."""
    raw_preference = lit(None) if preference is None else preference
    rows = documents.select(
        *_row_key_columns(),
        word_count(col("text")).alias("size"),
        raw_preference.cast("double").alias("given")
    )
    effective_preference = (
        sqrt("size") if preference is None else nanvl("given", lit(0.0))
    )
    return (
        rows.groupBy(*_ROW_KEY, "size")
        .agg(
            count("*").alias("twins"),
            greatest(F.max(effective_preference), lit(1e-9)).alias("preference"),
        )
        .withColumn("twin", explode(sequence(lit(1), "twins")))
        .drop("twins")
    )


def _compute_water_filling_levels(
    demands: DataFrame, tiebreaker: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Find the ``level`` at which ``least(cap, level * weight)`` sums to each group's ``budget``.

    Rows reach their caps in order of ``cap / weight``. Each row gives a candidate level by assuming
    all preceding rows are capped. A wrong assumption underestimates the level, so take the maximum.
    """
    cap, weight = col("cap"), col("weight")
    ordered = with_running_totals(
        demands.filter(weight > 0),
        [cap / weight, tiebreaker],
        {"cap": cap, "weight": weight},
        group_by,
    )
    remaining_budget = col("budget") - (col("running_cap") - cap)
    uncapped_weight = (
        greatest(col("total_weight") - col("running_weight"), lit(0)) + weight
    )
    return ordered.groupBy(*group_by).agg(
        F.max(remaining_budget / uncapped_weight).alias("level")
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``, split into ``whole`` copies and a ``remainder`` in words."""
    size = col("source_size")
    target = col("target")
    demands = sources.withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "cap": max_copies * size,
            "budget": total_share * sources.agg(F.sum("source_size")).scalar(),
        }
    )
    level = _compute_water_filling_levels(demands, "source").first().level or 0.0
    return (
        demands.withColumn("target", least("cap", level * col("weight")))
        .withColumn("whole", floor(target / greatest(size, lit(1))))
        .withColumn("remainder", target - col("whole") * size)
        .drop("weight", "cap", "budget")
    )


def _with_pareto_ranks(rows: DataFrame, seed: int) -> DataFrame:
    hash_bits = shiftrightunsigned(xxhash64(*_ROW_KEY, "twin", lit(seed)), 12)
    uniform = (hash_bits + 0.5) / 2.0**52
    inclusion = col("inclusion")
    is_eligible = (col("size") > 0) & (col("level") > 0)
    probability = least(col("level") * col("preference"), lit(1.0))
    rank = try_divide(uniform / (1 - uniform) * (1 - inclusion), inclusion)
    with_inclusion = rows.withColumn(
        "inclusion", when(is_eligible, probability).otherwise(0.0)
    )
    return with_inclusion.withColumn("rank", rank)


def _sample_to_target(ranked: DataFrame) -> DataFrame:
    """Sample rows in rank order while each one brings its source closer to the target."""
    size = col("size")
    order_by = [asc_nulls_last("rank"), "doc_id", "text_hash", "twin"]
    cumulative = with_running_totals(ranked, order_by, {"words": size}, ["source"])
    is_sampled = (col("inclusion") > 0) & (
        col("running_words") - size / 2 < col("remainder")
    )
    copies = when(size > 0, col("whole") + is_sampled.cast("bigint")).otherwise(0)
    return cumulative.withColumns({"copies": copies, "taken": copies * size}).select(
        *_ROW_KEY, "size", "source_size", "target", "inclusion", "copies", "taken"
    )
