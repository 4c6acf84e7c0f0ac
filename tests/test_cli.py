"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from gaugeworks.cli import main
from gaugeworks.registry import get_all_jobs
from tests.support import at, collect_sorted_tuples


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_time_range_and_writes_result(spark, awkward, tmp_path):
    output = str(tmp_path / "result")
    range_args = ["--range", at(3100).isoformat(), at(3130).isoformat(), "--step", "15"]
    main(
        [
            "run",
            "memory_usage_range",
            "--data",
            awkward,
            "--output",
            output,
            *range_args,
        ]
    )
    assert set(collect_sorted_tuples(spark.read.parquet(output), "eval_ts")) == {
        (at(3100),),
        (at(3115),),
        (at(3130),),
    }


def test_run_rejects_flag_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "row_greatest", "--data", "unused", "--network"])
    assert "row_greatest takes no --network" in capsys.readouterr().err


def test_compact_and_show_stored_table(spark, awkward, tmp_path, capsys):
    workspace_args = ["--workspace", str(tmp_path / "work")]
    main(
        [
            "run",
            "topic_compact_latest",
            "--data",
            awkward,
            "--output",
            str(tmp_path / "before"),
            *workspace_args,
        ]
    )
    main(["compact", "compacted_topics", *workspace_args])
    assert len(capsys.readouterr().out.splitlines()) == 1
    main(
        [
            "show",
            "compacted_topics",
            "--output",
            str(tmp_path / "after"),
            *workspace_args,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "after"))
    ) == collect_sorted_tuples(spark.read.parquet(str(tmp_path / "before")))
