"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from gaugeworks.plans.sensors.exports import read_intake
from gaugeworks.registry import get_all_jobs
from gaugeworks.sources import inputs
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.topics import DeliveryLog
from gaugeworks.streaming import runner
from gaugeworks.streaming.sensor_topic import route_messages
from gaugeworks.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, at, collect_sorted_tuples

JOBS = get_all_jobs()


def with_logged_calls(data):
    data.add("api_responses", generate_edge_case_tables()["api_responses"])
    return data


@pytest.fixture(scope="module")
def unlucky_workspaces():
    """Yield a list of workspace roots for fault injection. Jobs under a listed root fail right after each commit."""
    roots, original_add_text = [], Folder.add_text

    def write_then_fail(folder, name, text):
        original_add_text(folder, name, text)
        if folder.uri.startswith(tuple(roots)):
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Folder, "add_text", write_then_fail)
        yield roots


@pytest.mark.parametrize("name", ["stream_daily_temperature", "stream_cpu_memory_join"])
def test_large_backlog_is_split_into_micro_batches(
    spark, awkward, workspace, monkeypatch, name
):
    monkeypatch.setattr(inputs, "MICRO_BATCH_BYTES", 1)
    assert_matches_sql(JOBS[name], JOBS[name](spark, awkward, workspace), awkward)
    (stream_name,) = Folder(spark, workspace.path("progress")).names()
    assert (
        len(Folder(spark, workspace.path("progress", stream_name, "commits")).names())
        >= 3
    )


def test_chunks_follow_arrival_order_and_split_on_hour_boundaries(spark, monkeypatch):
    monkeypatch.setattr(runner, "PORTION_ROWS", 2)
    arrival_times = [
        None,
        *(at(seconds) for seconds in (0, 1, 3599, 3600, 7200, 90_000)),
    ]
    batch_df = spark.createDataFrame(
        list(enumerate(arrival_times)), "id INT, landed_at TIMESTAMP_NTZ"
    )
    ids_by_step = {}
    handler = runner.make_chunked_handler(
        lambda df, step: ids_by_step.update(
            {step: sum(collect_sorted_tuples(df, "id"), ())}
        ),
        "landed_at",
    )
    handler(batch_df, 0)
    handler(batch_df.filter("id = 6"), 1)
    assert [ids for _, ids in sorted(ids_by_step.items())] == [
        (0, 1, 2, 3),
        (4, 5),
        (6,),
        (6,),
    ]


def test_redelivered_messages_are_deduplicated(spark, data):
    message = {
        "topic": "sensores",
        "partition_id": 0,
        "appended_at": at(0),
        "msg_value": "{}",
    }
    data.add(
        "topic_messages",
        [message | {"msg_offset": offset} for offset in [0] * 25_000 + [1, 0]],
    )
    assert JOBS["topic_land_files"](spark, data.path).count() == 2


def test_lateness_watermark_excludes_readings_with_same_arrival_time(
    spark, data, workspace
):
    for reading_id, (ts, landed_at) in enumerate(
        [(10_000, 0), (90_000, 60), (20_000, 60), (0, 60)]
    ):
        reading = {
            "reading_id": reading_id,
            "home_id": 1,
            "ts": at(ts),
            "landed_at": at(landed_at),
        }
        data.add("sensor_readings", [reading])
        late_df = JOBS["stream_late_readings"](spark, data.path, workspace)
    assert collect_sorted_tuples(late_df) == [(3, 1, at(0), at(10_000), 10_000)]


def test_topic_sink_writes_partition_directories_and_ignores_uncommitted_files(
    spark, data, tmp_path
):
    workspace = Workspace.at(spark, str(tmp_path / "work"))
    message = {
        "topic": "sensores",
        "partition_id": 3,
        "msg_offset": 0,
        "appended_at": at(0),
        "msg_value": "a\r\nb",
    }
    data.add("topic_messages", [message])
    JOBS["topic_land_files"](spark, data.path, workspace)
    partition_dir = Path(tmp_path, "work/topics/sensores/partition=3")
    assert [path.read_text() for path in partition_dir.glob("part-*")] == ["a  b\n"]
    (partition_dir / "part-left-by-a-lost-task.txt").write_text("half a li")
    assert collect_sorted_tuples(
        JOBS["topic_land_files"](spark, data.path, workspace)
    ) == [("sensores", 3, "a  b")]


def test_intake_skips_duplicate_files(spark, data, workspace):
    for file_id, text in enumerate(["a", "b", "a"]):
        data.add(
            "sensor_files",
            [
                {
                    "file_id": file_id,
                    "home_id": 7,
                    "received_at": at(file_id),
                    "csv_text": text,
                }
            ],
        )
        JOBS["stream_csv_arrivals"](spark, data.path, workspace)
    assert collect_sorted_tuples(
        read_intake(spark, workspace.path("intake")), "home_id", "csv_text"
    ) == [(7, "a"), (7, "b")]


def test_quarantine_keeps_raw_values_and_accepted_rows_are_typed(
    spark, awkward, workspace
):
    accepted_df, quarantined_df = route_messages(DeliveryLog(spark, awkward), workspace)
    assert (
        accepted_df.count()
        == accepted_df.filter("ts IS NOT NULL AND home_id IS NOT NULL").count()
        > 0
    )
    assert dict(accepted_df.dtypes)["air_salon"] == "float"
    assert ("plain text", "not_object") in collect_sorted_tuples(
        quarantined_df, "msg_value", "verdict"
    )


@pytest.fixture(scope="class")
def hourly_portions():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(runner, "PORTION_ROWS", 1)
        yield
