"""Test workspaces and versioned table storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from gaugeworks.sources import versioned
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.versioned import (
    RangePartitionedTable,
    VersionedTable,
    read_stored_table,
)
from gaugeworks.workspace import Workspace, materialize, short_lived_results
from tests.support import collect_sorted_tuples

SCHEMA = "key INT, day INT, value STRING"


@pytest.fixture
def table(spark, workspace):
    table = VersionedTable(workspace, "things", SCHEMA, partition_by="day")
    table.append(
        spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, None, "c")], SCHEMA),
        step=5,
    )
    return table


def test_upsert_replaces_by_key_with_snapshot_isolation(spark, workspace, table):
    snapshot_df = table.read()
    table.upsert(spark.createDataFrame([(2, 1, None), (4, 2, "d")], SCHEMA), ["key"])
    assert collect_sorted_tuples(read_stored_table(workspace, "things")) == [
        (1, 1, "a"),
        (2, 1, None),
        (3, None, "c"),
        (4, 2, "d"),
    ]
    assert collect_sorted_tuples(snapshot_df, "value") == [("a",), ("b",), ("c",)]


def test_append_is_idempotent_per_step(table):
    for step in (4, 5, 6, 6):
        table.append(table.read(), step)
    assert (table.step, table.read().count()) == (6, 6)


def test_failed_write_leaves_table_unchanged(table):
    original_rows = collect_sorted_tuples(table.read())
    failing_df = table.read().selectExpr(
        "key", "day", "string(raise_error('stopped for the test')) AS value"
    )
    with pytest.raises(PySparkException, match="stopped for the test"):
        table.replace_partitions(failing_df)
    assert collect_sorted_tuples(table.read()) == original_rows


def test_unused_folders_lists_only_unreferenced_folders(table):
    table.replace_partitions(table.read().filter("day = 1"))
    assert table.unused_folders() == []
    table.compact()
    assert len(table.unused_folders()) == 2
    assert not any(
        Path(folder).name in file
        for folder in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_reading_missing_table_raises(workspace):
    with pytest.raises(FileNotFoundError):
        read_stored_table(workspace, "absent")


def test_two_workspaces_cannot_share_a_database(spark, workspace, tmp_path):
    workspace.database("weather")
    with pytest.raises(ValueError, match="already lives in"):
        Workspace.at(spark, str(tmp_path), workspace.database_suffix).database(
            "weather"
        )


def test_scratch_workspace_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Workspace.scratch(mock_spark)


def test_repeated_small_upserts_are_compacted(spark, workspace, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 3)
    table = VersionedTable(workspace, "things", SCHEMA)
    table.upsert(
        spark.createDataFrame([(8, 1, "stays"), (9, 1, "goes")], SCHEMA), ["key"]
    )
    table.upsert(table.read().filter("key = 8"), ["key"], replacing=table.read())
    for i in range(8):
        table.upsert(
            spark.sql(f"SELECT {i % 2} AS key, 1 AS day, '{i}' AS value"), ["key"]
        )
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (0, "6"),
        (1, "7"),
        (8, "stays"),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_short_lived_results_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_results(keep_last=True):
        materialized_dfs = [
            outer_df,
            materialize(spark.range(2)),
            materialize(spark.range(3)),
        ]
        files = [Path(urlsplit(df.inputFiles()[0]).path) for df in materialized_dfs]
    assert [file.exists() for file in files] == [True, False, True]


def test_remove_temporary_rejects_non_temporary_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_temporary()


def test_range_partitioned_rows_overwrite_only_matching_partitions(spark, workspace):
    table = RangePartitionedTable(workspace, "things", SCHEMA, partition_by="day")
    table.append(
        spark.createDataFrame([(1, 1, "old"), (2, 2, "old"), (3, None, "old")], SCHEMA)
    )
    updates_df = spark.createDataFrame([(4, 1, "new"), (5, None, "new")], SCHEMA)
    table.replace_partitions(table.dealt_out(updates_df, ["day", "key"]))
    assert collect_sorted_tuples(table.read()) == [
        (2, 2, "old"),
        *collect_sorted_tuples(updates_df),
    ]
    assert collect_sorted_tuples(
        table.read_partitions_of(updates_df)
    ) == collect_sorted_tuples(updates_df)
