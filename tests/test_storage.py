import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tarnhouse.operators.joins import replace_by_key
from tarnhouse.session import shared_folder
from tarnhouse.storage import scratch, wide
from tarnhouse.storage.table import Table
from tests.compare import assert_rows_equal
from tests.samples import stop_at

SCHEMA = {"key": "string", "value": "int", "part": "int"}
CHUNK_SCHEMA = {
    "path": "string",
    "part": "string",
    "header": "array<string>",
    "first_line": "bigint",
    "records": "array<array<string>>",
}


@pytest.fixture
def stored(spark, table, target) -> Table:
    target_table = Table(spark, target, SCHEMA, ("part",))
    target_table.replace_partitions(
        table(SCHEMA, ("a", 1, 1), (None, 2, 1), ("c", 3, 2), ("d", 4, 3))
    )
    return target_table


@pytest.fixture
def own_scratch(spark, monkeypatch) -> str:
    """Return a scratch subdirectory isolated from other sessions on this machine."""
    scratch_dir = scratch.create_scratch_dir(spark, "test")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir)
    return scratch_dir


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_unwritten_table_reads_as_empty(spark, target):
    df = Table(spark, target, SCHEMA, ("part",)).read()
    assert dict(df.dtypes) == SCHEMA and df.isEmpty()


def test_replace_partitions_overwrites_only_specified_partitions(stored, table):
    stored.replace_partitions(table(SCHEMA, ("x", 9, 1)), also=[1, 2])
    assert_rows_equal(stored.read(), [("x", 9, 1), ("d", 4, 3)])
    nonempty_metadata = [
        metadata
        for metadata in map(pq.read_metadata, list_parquet_files(stored.path))
        if metadata.num_rows
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in nonempty_metadata
    } == {"SNAPPY"}


def test_cleared_partition_is_empty_for_spark_and_pyarrow(spark, stored, table):
    stored.replace_partitions(table(SCHEMA), also=[1, 2])
    assert_rows_equal(spark.read.parquet(stored.path), [("d", 4, 3)])
    assert pq.read_table(stored.path).num_rows == 1


def test_interrupted_rewrite_clears_partitions_on_recovery(stored):
    with stop_at(Table, "replace_partitions"):
        stored.rewrite(lambda: stored.read([1]).filter("value = 1"), also=[1, 2])
    stored.finish_interrupted_rewrite()
    assert_rows_equal(stored.read(), [("a", 1, 1), ("d", 4, 3)])


def test_live_view_of_unwritten_table_reflects_later_writes(spark, table, target):
    target_table = Table(spark, target, SCHEMA, ("part",))
    live_df = target_table.live().select("value")
    for i in (1, 2):
        target_table.append(table(SCHEMA, ("a", i, i)))
    target_table.replace_partitions(table(SCHEMA, ("a", 7, 1)))
    assert_rows_equal(live_df.alias("again"), [(7,), (2,)])


def test_intermediate_tables_keep_only_latest_iteration(spark, own_scratch):
    initial_count = scratch.files.count_names(spark, own_scratch)
    with scratch.IntermediateTables() as intermediates:
        df = intermediates.store(spark.range(1))
        for _ in range(3):
            df = intermediates.replace(df, df.selectExpr("id + 1 AS id"))
            assert scratch.files.count_names(spark, own_scratch) == initial_count + 1
        assert_rows_equal(df, [(3,)])
    assert scratch.files.count_names(spark, own_scratch) == initial_count


def test_upsert_matches_null_keys_and_preserves_unaffected_files(stored, table):
    unaffected_files = list_parquet_files(f"{stored.path}/part=2")
    for _ in range(2):
        stored.upsert(
            table(SCHEMA, (None, 20, 1), ("e", 5, 4)), replace_by_key(["key"])
        )
    assert_rows_equal(
        stored.read(),
        [("a", 1, 1), (None, 20, 1), ("c", 3, 2), ("d", 4, 3), ("e", 5, 4)],
    )
    assert list_parquet_files(f"{stored.path}/part=2") == unaffected_files
    assert not list_parquet_files(f"{stored.path}/_staging")


def test_interrupted_partition_swap_recovers_rows_exactly_once(stored, table):
    with stop_at(Table, "replace_partitions"):
        stored.upsert(table(SCHEMA, ("a", 10, 1)), replace_by_key(["key"]))
    # Simulate the worst case: a crash after deleting the old partition but before writing the new one.
    stored.replace_partitions(table(SCHEMA), also=[1])

    stored.upsert(table(SCHEMA, ("b", 7, 1)), replace_by_key(["key"]))
    stored.upsert(table(SCHEMA, ("c", 8, 2)), replace_by_key(["key"]))
    assert_rows_equal(
        stored.read([1, 2]), [("a", 10, 1), (None, 2, 1), ("b", 7, 1), ("c", 8, 2)]
    )


def test_append_does_not_commit_orphaned_task_output(stored, table):
    orphaned_task_dir = Path(
        stored.path, "_temporary/0/task_202401010000_0001_m_000000/part=9"
    )
    shutil.copytree(Path(stored.path, "part=3"), orphaned_task_dir)
    stored.append(table(SCHEMA, ("e", 5, 9)))
    assert_rows_equal(stored.read([9]), [("e", 5, 9)])


def test_materialize_writes_to_shared_folder(spark):
    df = scratch.materialize(spark.range(3))
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert df.inputFiles() and all(shared_dir in path for path in df.inputFiles())


def test_upsert_cleans_up_scratch_files(spark, stored, table, own_scratch):
    initial_entries = scratch.files.list_names(spark, own_scratch)
    stored.upsert(table(SCHEMA, ("a", 10, 1)), replace_by_key(["key"]))
    assert scratch.files.list_names(spark, own_scratch) == initial_entries


def test_shared_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_wide_table_round_trips_arbitrary_headers(spark, table, target):
    edge_case_header = ["Geo", "geo", "", "a.b `c`", "_line", "part", "x,y\\z"]
    chunks_df = table(
        CHUNK_SCHEMA,
        ("odd/x.parquet", "odd", edge_case_header, 1, [list("1234567"), ["8", ""]]),
        ("plain/x.parquet", "plain", ["geo", "2020"], 5, [["AT", "007", "surplus"]]),
        ("bare/x.parquet", "bare", ["unused"], 1, []),
    )
    write_stats_df = wide.write_wide(chunks_df, target)
    assert_rows_equal(
        write_stats_df.select("row_count", "filled_cells"), [(2, 8), (1, 3), (0, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{target}/plain"), [("AT", "007", ["surplus"], 5, "plain")]
    )
    assert spark.read.parquet(f"{target}/odd").columns[:3] == ["Geo", "geo#2", "#3"]

    expected = [
        ("odd", 1, n, name, str(n)) for n, name in enumerate(edge_case_header, 1)
    ]
    expected += [
        ("odd", 2, n, name, "8" if n == 1 else None)
        for n, name in enumerate(edge_case_header, 1)
    ]
    expected += [("plain", 5, 1, "geo", "AT"), ("plain", 5, 2, "2020", "007")]
    file_listing = scratch.files.list_files(spark, [target], "*.parquet")
    assert_rows_equal(
        wide.read_wide_as_cells(file_listing, {"part": "string"}), expected
    )
