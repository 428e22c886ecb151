"""Define data quality checks for a table and evaluate them as a suite."""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tarnhouse.operators.sieve import BloomFilter, build_duplicate_bloom_filter
from tarnhouse.operators.sizing import repartition_for_grouping, get_shuffle_settings
from tarnhouse.session import SMALL_TASKS, preferring
from tarnhouse.storage.scratch import IntermediateTables

log = logging.getLogger(__name__)

# How to handle a failed audit: log a warning and continue, or raise before anything is written.
OnFailure = Literal["report", "block"]


class AuditFailed(Exception):
    """Raised when a blocking audit fails. ``violations`` maps check names to violation counts."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            ", ".join(f"{name}: {count}" for name, count in violations.items())
        )
        self.violations = dict(violations)


@dataclass(frozen=True)
class NotNull:
    """Check that none of ``columns`` is null."""

    name: str
    columns: tuple[str, ...]

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""
        return reduce(operator.or_, [col(column).isNull() for column in self.columns])

    def null_columns(self) -> Column:
        """Return the comma-separated names of the columns that are null."""
        return concat_ws(
            ",", *[when(col(name).isNull(), name) for name in self.columns]
        )


@dataclass(frozen=True)
class InRange:
    """Check that each column's values are within its inclusive ``bounds``. Nulls pass.

    ``only`` restricts the rule to rows that match the given column values.
    """

    name: str
    bounds: Mapping[str, tuple[float, float]]
    only: Mapping[str, str] = field(default_factory=dict)

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""
        out_of_range = [
            ~col(column).between(*bounds) for column, bounds in self.bounds.items()
        ]
        filters = [col(column) == value for column, value in self.only.items()]
        return reduce(operator.and_, filters, reduce(operator.or_, out_of_range))


@dataclass(frozen=True)
class Unique:
    """Check that ``columns`` form a unique key. Each duplicate key counts once; nulls are equal."""

    name: str
    columns: tuple[str, ...]


RowRule = NotNull | InRange


@dataclass(frozen=True)
class Suite:
    """The checks for one table: row-level rules and an optional unique key."""

    rules: tuple[RowRule, ...]
    key: Unique | None = None

    @property
    def checks(self) -> tuple[RowRule | Unique, ...]:
        """The row-level rules, followed by the uniqueness check if there is one."""
        return (*self.rules, self.key) if self.key else self.rules

    @property
    def names(self) -> list[str]:
        """The names of all checks."""
        return [check.name for check in self.checks]


class GroupAudit(NamedTuple):
    """Total violations by check, plus each group's ``row_count`` and violation counts."""

    violations: dict[str, int]
    groups: dict[object, dict[str, int]]


def offenders(df: DataFrame, check: RowRule | Unique) -> DataFrame:
    """Return the rows that violate a rule, or the duplicate keys with their ``row_count``."""
    if isinstance(check, Unique):
        key_counts_df = df.groupBy(*check.columns).agg(F.count("*").alias("row_count"))
        return key_counts_df.filter(col("row_count") > 1)
    return df.filter(check.broken())


def find_rule_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return each row once per rule it violates, with the rule's name in ``check_name``."""
    failed_checks = array_compact(
        array(*[when(rule.broken(), rule.name) for rule in rules])
    )
    invalid_df = df.filter(reduce(operator.or_, [rule.broken() for rule in rules]))
    return invalid_df.select(explode(failed_checks).alias("check_name"), *df.columns)


def count_violations(
    df: DataFrame,
    suite: Suite,
    group_cols: Sequence[str] = (),
    existing_df: DataFrame | None = None,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    """Return ``row_count`` and a violation count column per check, by ``group_cols`` or overall.

    If ``df`` will be appended to ``existing_df``, keys already there also count as duplicates.
    Given a ``bloom_filter`` of duplicate keys, only the rows that match it are grouped by key.
    """
    is_new = lit(True)
    if existing_df is not None:
        df = df.withColumn("_new", is_new).unionByName(
            existing_df.withColumn("_new", ~is_new)
        )
        is_new = col("_new")
    count_exprs = {"row_count": count_if(is_new)}
    count_exprs |= {rule.name: count_if(is_new & rule.broken()) for rule in suite.rules}
    if suite.key:
        per_key_aggs = [expr.alias(name) for name, expr in count_exprs.items()]
        if bloom_filter:
            key = when(col("_caught"), struct(*suite.key.columns)).alias("_key")
            grouped = bloom_filter.mark(df, "_caught").groupBy(*group_cols, key)
            df = grouped.agg(*per_key_aggs, count_if("_caught").alias("_all"))
        else:
            grouped = repartition_for_grouping(df, *suite.key.columns).groupBy(
                *group_cols, *suite.key.columns
            )
            df = grouped.agg(*per_key_aggs, F.count("*").alias("_all"))
        count_exprs = {name: coalesce(F.sum(name), lit(0)) for name in count_exprs}
        count_exprs[suite.key.name] = count_if(
            (col("row_count") > 0) & (col("_all") > 1)
        )
    return df.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )


def evaluate_checks(df: DataFrame, suite: Suite) -> DataFrame:
    """Return one row per check with ``check_name``, ``violations`` and ``passed``."""
    counts_df = count_violations(df, suite).unpivot(
        [], suite.names, "check_name", "violations"
    )
    return counts_df.withColumn("passed", col("violations") == 0)


def audit(
    df: DataFrame, suite: Suite, on_failure: OnFailure = "report"
) -> dict[str, int]:
    """Run the checks eagerly and return violation counts by check name."""
    (counts,) = _collect_violation_counts(df, suite)
    return _handle_violations({name: counts[name] for name in suite.names}, on_failure)


def audit_groups(
    df: DataFrame,
    suite: Suite,
    group_col: str,
    on_failure: OnFailure = "report",
    existing_df: DataFrame | None = None,
) -> GroupAudit:
    """Like ``audit``, but also count by a low-cardinality column, such as a date, in the same pass."""
    counts = _collect_violation_counts(df, suite, [group_col], existing_df)
    group_counts = {
        row[group_col]: {name: row[name] for name in ["row_count", *suite.names]}
        for row in counts
    }
    totals = {name: sum(row[name] for row in counts) for name in suite.names}
    return GroupAudit(_handle_violations(totals, on_failure), group_counts)


def _collect_violation_counts(
    df: DataFrame,
    suite: Suite,
    group_cols: Sequence[str] = (),
    existing_df: DataFrame | None = None,
) -> list[Row]:
    """Collect ``count_violations``, first building a Bloom filter of possible duplicate keys."""
    if not suite.key:
        return count_violations(df, suite, group_cols, existing_df).collect()
    combined_df = df if existing_df is None else df.unionByName(existing_df)
    settings = SMALL_TASKS | get_shuffle_settings(combined_df)
    with IntermediateTables() as intermediates, preferring(df.sparkSession, settings):
        bloom_filter = build_duplicate_bloom_filter(
            combined_df, suite.key.columns, intermediates
        )
        return count_violations(
            df, suite, group_cols, existing_df, bloom_filter
        ).collect()


def _handle_violations(
    violations: dict[str, int], on_failure: OnFailure
) -> dict[str, int]:
    """Log the failed checks, or raise ``AuditFailed`` if ``on_failure`` is ``"block"``."""
    if on_failure not in get_args(OnFailure):
        raise ValueError(
            f"on_failure must be one of {get_args(OnFailure)}, not {on_failure!r}"
        )
    failed_checks = {name: count for name, count in violations.items() if count}
    if failed_checks and on_failure == "block":
        raise AuditFailed(failed_checks)
    for name, count in failed_checks.items():
        log.warning("check %s failed with %d violations", name, count)
    return violations
