"""Tests for atomic table writes and for sharing and cleaning up scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.operators.reshape import create_local_dataframe
from quotemill.parallel import run_in_parallel
from quotemill.storage import scratch
from quotemill.storage import table as tables
from quotemill.storage.files import plain_path
from quotemill.storage.table import MissingTableError, WriteStep
from quotemill.storage.warehouse import Warehouse
from tests.support import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(
        spark, rows, "key string, value int"
    ).coalesce(1)


@pytest.fixture
def table(warehouse):
    return warehouse.table("layer.pairs")


def get_input_paths(df) -> set[Path]:
    return {Path(plain_path(uri).removeprefix("file:")) for uri in df.inputFiles()}


def test_cleared_table_exists_and_unwritten_table_does_not(table, pairs):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()
    table.clear(pairs().schema)
    assert table.exists() and table.read().isEmpty()


def test_upsert_keeps_batch_duplicates_and_never_matches_null_keys(table, pairs):
    table.overwrite(pairs(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)))
    table.upsert(pairs(("a", 5), ("a", 5), (None, 6)), ["key"])
    expected = [("a", 5), ("a", 5), ("b", 3), ("b", 3), (None, 4), (None, 6)]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, tables.BROADCAST_KEY_BYTES])
def test_upsert_rewrites_only_affected_files(
    spark, table, pairs, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_KEY_BYTES", broadcast_bytes)
    file_count = 34
    ids_df = spark.range(0, 2 * file_count, 1, file_count)
    table.overwrite(ids_df.selectExpr("string(id) AS key", "0 AS value"))
    initial_version = table.version()
    initial_paths = get_input_paths(table.read())

    table.upsert(pairs(("0", 1)), ["key"], remove=pairs(("5", None)))
    table.upsert(pairs(("new", 1)), ["key"])

    replaced_paths = initial_paths - get_input_paths(table.read())
    unused_paths = {Path(path.removeprefix("file:")) for path in table.unused_paths()}
    assert len(replaced_paths) == 2
    assert {path for path in unused_paths if path.name != "_SUCCESS"} == replaced_paths
    upserted_rows = [("0", 1), ("new", 1)]
    unchanged_rows = [
        (str(key), 0) for key in range(2 * file_count) if key not in (0, 5)
    ]
    assert_same_rows(table.read(), upserted_rows + unchanged_rows)
    copied_rows = [("1", 0), ("4", 0)]
    assert_same_rows(
        table.read(table.version().written_since(initial_version)),
        upserted_rows + copied_rows,
    )


def test_version_defaults_to_latest(table, pairs):
    for version_number in range(1, 20):
        table.clear(pairs().schema)
        assert table.version().number == version_number


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(table, pairs):
    table.overwrite(pairs(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.col("value") + 1))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(), [("a", 2)])


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.overwrite(pairs(("a", 1), ("b", 2)))
    failing_df = table.read().where(
        F.assert_true(F.col("value") < 2, "broken row").isNull()
    )
    with pytest.raises(Exception, match="broken row"):
        table.upsert(failing_df, ["key"])
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_slower_concurrent_writer_fails_on_commit_conflict(
    spark, warehouse, table, pairs
):
    slow_warehouse = Warehouse(
        spark, warehouse.root, lambda _: table.append(pairs(("fast", 1)))
    )
    with pytest.raises(FileExistsError):
        slow_warehouse.table(table.name).append(pairs(("slow", 2)))
    assert_same_rows(table.read(), [("fast", 1)])


def test_append_is_idempotent_per_write_step(table, pairs):
    for step in (
        WriteStep("load", 0),
        WriteStep("load", 0),
        WriteStep("other", 0),
        WriteStep("load", 0),
    ):
        table.append(pairs((step.job, 1)), step)
    assert_same_rows(table.read(), [("load", 1), ("other", 1)])


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, table, pairs):
    table.append(pairs(("a", 1)))
    table.append(
        create_local_dataframe(spark, [(True, "b")], "flag boolean, key string")
    )
    assert_same_rows(table.read(), [("a", 1, None), ("b", None, True)])
    with pytest.raises(TypeError, match="value holds int"):
        table.append(create_local_dataframe(spark, [("1",)], "value string"))


def test_only_replaced_data_is_listed_as_unused(table, pairs):
    table.overwrite(pairs(("a", 1)))
    replaced_paths = table.version().paths
    table.overwrite(pairs(("b", 2)))
    table.append(pairs(("c", 3)))
    assert table.unused_paths() == replaced_paths


def test_copied_warehouse_reads_its_own_files(spark, warehouse, table, pairs, tmp_path):
    table.append(pairs(("a", 1)))
    copied_root = shutil.copytree(
        warehouse.root.removeprefix("file:"), tmp_path / "elsewhere"
    )
    copied_table = Warehouse(spark, str(copied_root)).table(table.name)
    assert all(
        file.is_relative_to(copied_root)
        for file in get_input_paths(copied_table.read())
    )
    assert copied_table.unused_paths() == []
    assert_same_rows(copied_table.read(), [("a", 1)])


def test_compaction_preserves_rows_write_steps_and_note(table, pairs):
    table.append(pairs(("a", 1)))
    table.append(pairs(("b", 2)), WriteStep("load", 3), {"clock": "noon"})
    table.repack()
    compacted_version = table.version()
    assert (len(compacted_version.paths), compacted_version.note) == (
        1,
        {"clock": "noon"},
    )
    assert compacted_version.includes(WriteStep("load", 3))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("name", ["plain", "raw.Quotes", "raw../up", "raw.a/b", ""])
def test_rejects_invalid_table_names_and_path_traversal(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_workspace_cleans_up_only_its_own_files(spark, pairs):
    outer_df = scratch.materialize(pairs(("a", 1)))
    with scratch.workspace(spark):
        [workspace_paths] = run_in_parallel(
            spark, [lambda: get_input_paths(scratch.materialize(outer_df))]
        )
        assert workspace_paths and all(file.exists() for file in workspace_paths)
    assert not any(file.exists() for file in workspace_paths)
    assert_same_rows(outer_df, [("a", 1)])


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///work"
