"""Tests that jobs on large sales inputs avoid unnecessary shuffles, sorts and aggregations."""

import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast

from tarnhouse.analytics.approximate import sample_by_city
from tarnhouse.functions.fingerprints import row_hash
from tarnhouse.models import bronze
from tarnhouse.operators import sieve
from tarnhouse.operators.joins import replace_by_key
from tarnhouse.plans import late_merge
from tarnhouse.quality.checks import audit, evaluate_checks
from tarnhouse.quality.duplicates import find_duplicate_sales_keys
from tarnhouse.schemas import CSV_SALES, GTFS_ARCHIVES, INPUT_TABLES
from tarnhouse.storage.scratch import IntermediateTables
from tarnhouse.storage.table import Table
from tarnhouse.streaming import sales as streamed_sales
from tarnhouse.streaming.jobs import start_job
from tarnhouse.streaming.runner import Sink, read_parquet_stream
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import make_march_date, make_sale


@pytest.fixture
def lines(table):
    """Return 200 sales lines with unique keys and two with a duplicate key."""
    unique_rows = [make_sale(product_name=f"Product {i}") for i in range(200)]
    return table(
        CSV_SALES, *unique_rows, make_sale(city=None), make_sale(city=None, quantity=2)
    )


@pytest.mark.parametrize(("words", "caught"), [(sieve.WORDS, 200), (1, 202)])
def test_bloom_filter_has_no_false_negatives(lines, monkeypatch, words, caught):
    monkeypatch.setattr(sieve, "WORDS", words)
    with IntermediateTables() as intermediates:
        bloom_filter = sieve.build_bloom_filter(
            lines.dropna(), ["city", "product_name"], intermediates
        )
        assert bloom_filter.caught(lines).count() == caught
        assert_rows_equal(
            bloom_filter.passed(lines).select("city"), [(None,)] * (202 - caught)
        )


def test_stream_deduplication_compares_only_candidate_duplicates(
    spark, lines, tmp_path, monkeypatch
):
    row_counts = []
    original_greatest_per_key = streamed_sales.greatest_per_key

    def spy_greatest_per_key(df, *columns):
        row_counts.append(df.count())
        return original_greatest_per_key(df, *columns)

    monkeypatch.setattr(streamed_sales, "greatest_per_key", spy_greatest_per_key)
    lines.write.parquet(f"{tmp_path}/input")
    stream = read_parquet_stream(spark, f"{tmp_path}/input", CSV_SALES)
    job = streamed_sales.unique_lines(
        stream, Sink(f"{tmp_path}/table", f"{tmp_path}/state")
    )
    assert_rows_equal(
        job.when_done(), collect_rows(lines.filter("city IS NOT NULL OR quantity = 2"))
    )
    assert row_counts == [2]


@pytest.fixture
def writes(monkeypatch):
    """Record the columns, physical plan and split size of each subsequent Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args):
        df = writer._df
        plan = df._jdf.queryExecution().executedPlan().toString()
        split_size = df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        recorded_writes.append((df.columns, plan, split_size))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return recorded_writes


@pytest.fixture
def shuffled(lines, monkeypatch):
    """Record the row count of each shuffle stage in subsequent collect() calls."""
    row_counts = []
    original_collect = type(lines).collect

    def spy_collect(df):
        result = original_collect(df)
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plan = explain(df._jdf.queryExecution(), "formatted")
        row_counts.extend(
            map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan))
        )
        return result

    monkeypatch.setattr(type(lines), "collect", spy_collect)
    return row_counts


def test_initial_load_shuffles_only_candidate_duplicate_keys(
    lines, target, state, shuffled
):
    violations = late_merge.merge_late_arrivals(
        bronze.SALES, lines, target, state, datetime.max
    )
    assert violations == {"sales_not_null": 2, "sales_unique": 1}
    assert max(shuffled) < 100


def test_hash_collisions_are_not_counted_as_duplicates(lines, monkeypatch):
    monkeypatch.setattr(sieve, "row_hash", lambda keys: row_hash([]))
    assert audit(lines, bronze.SALES.audits) == {"sales_not_null": 2, "sales_unique": 1}


def test_late_merge_shuffles_few_existing_rows(
    table, lines, tmp_path, shuffled, many_partitions
):
    merge_args = f"{tmp_path}/table", f"{tmp_path}/state", datetime.max
    late_merge.merge_late_arrivals(bronze.SALES, lines, *merge_args)
    late_df = table(
        CSV_SALES,
        make_sale(product_name="Product 7", _ingested_at=datetime(2030, 1, 1)),
    )
    violations = late_merge.merge_late_arrivals(
        bronze.SALES, lines.union(late_df), *merge_args
    )
    assert violations == {"sales_not_null": 0, "sales_unique": 1}
    assert max(shuffled) < 100


def test_checks_repartition_by_input_size_before_aggregating(
    spark, lines, target, monkeypatch
):
    monkeypatch.setattr("tarnhouse.operators.sizing._FILE_BYTES_PER_TASK", 200)
    lines.coalesce(1).write.parquet(target)
    results_df = evaluate_checks(spark.read.parquet(target), bronze.SALES.audits)
    first_shuffle = (
        results_df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    )
    assert "Aggregate" not in first_shuffle
    assert int(re.findall(r"(\d+)\), REPARTITION_BY_NUM", first_shuffle)[0]) > 8
    assert_rows_equal(
        results_df, [("sales_not_null", 2, False), ("sales_unique", 1, False)]
    )


def test_stream_aggregates_batches_with_small_splits(spark, lines, tmp_path, writes):
    lines.write.parquet(f"{tmp_path}/input")
    writes.clear()
    stream = read_parquet_stream(spark, f"{tmp_path}/input", CSV_SALES)
    sink = Sink(f"{tmp_path}/table", f"{tmp_path}/state")
    revenue_df = streamed_sales.city_daily_revenue(stream, sink).when_done()
    assert {split_size for *_, split_size in writes} == {"8m"}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    assert_rows_equal(revenue_df.select("city", "units"), [("Prague", 200), (None, 3)])


def test_upsert_reads_existing_rows_with_small_splits(
    spark, table, lines, target, writes
):
    target_table = Table(spark, target, CSV_SALES, ("sale_date",))
    target_table.append(lines)
    target_table.upsert(
        table(CSV_SALES, make_sale(city=None, quantity=9)), replace_by_key(["city"])
    )
    assert [split_size for *_, split_size in writes[-2:]] == ["8m", "8m"]
    assert_rows_equal(
        target_table.read().groupBy("quantity").count(), [(1, 200), (9, 1)]
    )


def test_refresh_shuffles_few_keys_and_uses_small_splits(
    lines, target, shuffled, writes
):
    assert bronze.refresh_range(bronze.SALES, lines, target)["sales_unique"] == 1
    assert max(shuffled) < 100 and {split_size for *_, split_size in writes} == {"8m"}


def test_sampling_applies_bucket_window_before_join(lines, writes):
    sample_df = sample_by_city(lines)
    (plan,) = [plan for columns, plan, _ in writes if "places" in columns]
    assert plan.index("Join") < plan.index("Window")
    assert_rows_equal(sample_df.groupBy("city").count(), [("Prague", 50), (None, 2)])


def test_finds_duplicate_sales_keys_without_shuffling_unique_keys(lines, shuffled):
    duplicates = find_duplicate_sales_keys(lines).collect()
    assert [(row.city, row.row_count, row.variants) for row in duplicates] == [
        (None, 2, 2)
    ]
    assert max(shuffled) <= 2


@pytest.mark.parametrize(
    ("own", "used"), [("134217728", "8m"), ("1g", "8m"), ("1m", "1m")]
)
def test_stream_caps_session_split_size(spark, lines, tmp_path, writes, own, used):
    lines.write.parquet(f"{tmp_path}/input")
    writes.clear()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", own)
    stream = read_parquet_stream(session, f"{tmp_path}/input", CSV_SALES)
    job = streamed_sales.audit_counts(
        stream, Sink(f"{tmp_path}/table", f"{tmp_path}/state")
    )
    assert_rows_equal(job.when_done().select("line_count", "null_lines"), [(202, 2)])
    assert {split_size for *_, split_size in writes} == {used}
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == own


def test_stream_state_partitions_scale_with_backlog_size(
    spark, lines, tmp_path, monkeypatch
):
    lines.write.parquet(f"{tmp_path}/input")
    input_bytes = sum(file.stat().st_size for file in tmp_path.glob("input/*.parquet"))
    monkeypatch.setattr(
        "tarnhouse.streaming.runner._FILE_BYTES_PER_STATE_TASK", input_bytes // 11
    )
    sink = Sink(f"{tmp_path}/table", f"{tmp_path}/progress")
    revenue_df = start_job(
        spark, "city_daily_revenue", [f"{tmp_path}/input"], sink
    ).when_done()
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 11
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_rows_equal(revenue_df.select("city", "units"), [("Prague", 200), (None, 3)])


def get_shuffle_partition_counts(plan: str) -> list[int]:
    return [int(count) for count in re.findall(r"(\d+)\), ENSURE_REQUIREMENTS", plan)]


def test_upsert_shuffle_partitions_scale_with_table_size(
    spark, lines, target, writes, monkeypatch
):
    monkeypatch.setattr("tarnhouse.operators.sizing._FILE_BYTES_PER_TASK", 200)
    target_table = Table(spark, target, CSV_SALES, ("sale_date",))
    target_table.append(lines)
    target_table.upsert(lines.filter("quantity = 2"), replace_by_key(["city"]))
    assert min(get_shuffle_partition_counts(writes[-2][1])) > 8
    assert_rows_equal(
        target_table.read().groupBy("quantity").count(), [(1, 200), (2, 1)]
    )


def test_refresh_audit_partitions_scale_with_source_size(
    spark, lines, tmp_path, writes, monkeypatch
):
    monkeypatch.setattr("tarnhouse.operators.sizing._FILE_BYTES_PER_TASK", 200)
    lines.coalesce(1).write.parquet(f"{tmp_path}/raw")
    raw_df = spark.read.parquet(f"{tmp_path}/raw")
    violations = bronze.refresh_range(bronze.SALES, raw_df, f"{tmp_path}/bronze")
    assert violations == {"sales_not_null": 2, "sales_unique": 1}
    (plan,) = [plan for columns, plan, _ in writes if "_bits" in columns]
    assert min(get_shuffle_partition_counts(plan)) > 8


@pytest.mark.parametrize(("tasks", "moved"), [(1, 2), (4, 6002)])
def test_bronze_shuffles_only_rows_in_fragmented_partitions(
    spark, table, tmp_path, monkeypatch, tasks, moved
):
    shuffled_counts = []
    original_arranged = Table._arranged

    def spy_arranged(target_table, df):
        if target_table.gather:
            shuffled_counts.append(df.count())
        return original_arranged(target_table, df)

    target = f"{tmp_path}/bronze"
    bronze.refresh_range(
        bronze.SALES,
        table(CSV_SALES, make_sale(), make_sale(sale_date=make_march_date(9))),
        target,
    )
    large_df = spark.range(0, 6000, 1, tasks).crossJoin(
        broadcast(table(CSV_SALES, make_sale()))
    )
    small_df = table(
        CSV_SALES,
        make_sale(sale_date=make_march_date(2)),
        make_sale(_ingested_at=datetime(2030, 1, 1)),
    )
    raw_df = large_df.drop("id").unionByName(small_df)
    monkeypatch.setattr(Table, "_arranged", spy_arranged)
    bronze.refresh_range(bronze.SALES, raw_df, target)
    assert shuffled_counts == [moved]
    assert_rows_equal(bronze.SALES.read(spark, target), collect_rows(raw_df))
