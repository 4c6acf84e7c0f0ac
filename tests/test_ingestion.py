"""Tests for ingesting CSV files and messages into tables. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date
from pathlib import Path

import pytest

from gaugeworks.cli import main
from gaugeworks.functions.csv_text import parse_csv_rows
from gaugeworks.plans.sensors import end_to_end
from gaugeworks.plans.sensors.end_to_end import (
    StepFailedError,
    run_sensor_job,
    sensor_csv_to_reports,
)
from gaugeworks.plans.sensors.exports import publish_intake
from gaugeworks.plans.sensors.history import (
    DailyTemperatureReport,
    readings_to_messages,
    sensor_readings_upsert,
)
from gaugeworks.plans.sensors.history_files import sensor_history_to_csv
from gaugeworks.plans.sensors.landing import (
    json_external_table,
    landed_json_compaction,
    register_sensor_table,
)
from gaugeworks.plans.sensors.messages import with_typed_fields
from gaugeworks.plans.sensors.readings import clean_readings, read_readings
from gaugeworks.plans.tables.customers import customer_table_paged
from gaugeworks.plans.tables.users import user_table_load, user_table_upsert
from gaugeworks.schemas import MEASURES, SENSOR_FIELDS
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.topics import from_kafka_records, open_topic, to_kafka_records
from gaugeworks.sources.versioned import read_stored_table
from gaugeworks.workspace import Workspace
from tests.awkward import TEXTS
from tests.support import (
    INF,
    NAN,
    DataFolder,
    assert_matches_sql,
    at,
    collect_sorted_tuples,
)


def make_message(offset, value, partition_id=0):
    metadata = {
        "topic": "sensores",
        "partition_id": partition_id,
        "msg_offset": offset,
        "appended_at": at(offset),
    }
    return metadata | {"home_id": 1, "msg_value": value}


def reading(reading_id, ts, landed_at, temperature):
    timestamps = {"ts": at(ts), "landed_at": at(landed_at)}
    return {
        "reading_id": reading_id,
        "home_id": 1,
        "temperature_salon": temperature,
        **timestamps,
    }


@pytest.fixture
def intake(tmp_path):
    intake_dir = tmp_path / "intake"
    (intake_dir / "_new").mkdir(parents=True)
    (intake_dir / "_new/7_[a].csv").write_text(
        ",".join(reversed(SENSOR_FIELDS)) + "\n" + "1," * 11 + f"20.5,{at(0)}\n"
    )
    (intake_dir / "7_empty.csv").write_text("")
    (intake_dir / "7_other.csv").write_text("a,b\n1,2\n")
    return str(intake_dir)


@pytest.fixture
def topic(workspace):
    return open_topic(workspace, "sensores")


def test_parse_csv_rows_matches_standard_library(spark):
    rng = random.Random(5)
    texts = [
        "h\n" + "".join(rng.choices(["a", " ", ",", ",", '"', '"', "\n", "\r\n"], k=12))
        for _ in range(2000)
    ]
    texts.append('h\n"' + 'long ""field"",\n' * 5000)
    for text, rows in (
        spark.createDataFrame(zip(texts), ["text"])
        .selectExpr("text", parse_csv_rows("text"))
        .collect()
    ):
        assert rows == [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def test_sensor_job_maps_columns_by_header_and_writes_rejects_and_reports(
    spark, intake, workspace, topic
):
    run_sensor_job(intake, workspace, topic)
    rejected = spark.read.parquet(workspace.path("rejected_files"))
    assert collect_sorted_tuples(rejected, "path", "verdict") == [
        ("7_empty.csv", "empty"),
        ("7_other.csv", "bad_header"),
    ]
    ((key, value),) = collect_sorted_tuples(topic.read(), "msg_key", "msg_value")
    assert key is None and tuple(json.loads(value)) == SENSOR_FIELDS
    assert collect_sorted_tuples(
        read_stored_table(workspace, "reports/daily_temperature")
    ) == [(7, date(2025, 3, 9), 1, 20.5, 1, 1, 1)]
    assert read_stored_table(workspace, "reports/worst_air").count() == 1
    assert read_stored_table(workspace, "reports/humidity_changes").isEmpty()


def test_sensor_job_reports_failed_step_and_resumes_on_rerun(
    intake, workspace, topic, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(
        StepFailedError, match="worst_air.*division by zero"
    ):
        patched.setattr(end_to_end, "ranked_by_air", lambda readings: 1 / 0)
        run_sensor_job(intake, workspace, topic)
    assert collect_sorted_tuples(
        run_sensor_job(intake, workspace, topic).by_day(), "readings"
    ) == [(1,)]


def test_sensor_job_interrupted_after_commits_matches_clean_run(
    spark, awkward, workspace, monkeypatch
):
    failed_uris = set()
    failed_steps = set()
    original_add_text = Folder.add_text

    def write_then_fail_once(folder, name, text):
        original_add_text(folder, name, text)
        if folder.uri not in failed_uris:
            failed_uris.add(folder.uri)
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Folder, "add_text", write_then_fail_once)
    result = None
    while result is None:
        try:
            result = sensor_csv_to_reports(spark, awkward, workspace)
        except StepFailedError as error:
            assert "stopped for the test" in str(error)
            failed_steps.add(error.step)
    assert failed_steps == {
        "publish",
        "land",
        "daily_temperature",
        "worst_air",
        "humidity_changes",
    }
    assert_matches_sql(sensor_csv_to_reports, result, awkward)


def test_rerun_scans_recursively_and_publishes_only_new_files(
    intake, workspace, topic, caplog
):
    assert publish_intake(intake, topic, workspace) == 1
    nested_dir = Path(intake, "a/b/c/d/e")
    nested_dir.mkdir(parents=True)
    (nested_dir / "unnamed.csv").write_text(",".join(SENSOR_FIELDS) + "\n1\n2\n")
    assert publish_intake(intake, topic, workspace) == 2
    assert "1 CSV files are not named" in caplog.text


def test_external_table_exposes_sensor_fields_and_preserves_extra_fields(
    spark, data, workspace
):
    standard_json, extended_json = (
        json.dumps(dict.fromkeys(SENSOR_FIELDS, "1") | extra)
        for extra in ({}, {"battery": 9})
    )
    data.add(
        "topic_messages",
        [make_message(0, standard_json), make_message(1, extended_json)],
    )
    json_external_table(spark, data.path, workspace)
    table = spark.sql(f"SELECT * FROM {workspace.database('weather')}.sensor_data")
    assert collect_sorted_tuples(table, *SENSOR_FIELDS, "msg_value") == [
        (*"1" * 13, extended_json),
        (*"1" * 13, None),
    ]


def test_plain_sql_reads_and_writes_the_user_table(spark, data, workspace):
    data.add(
        "shop_users",
        [
            {"user_id": user_id, "nombre": text, "batch_no": 1}
            for user_id, text in enumerate(TEXTS)
        ],
    )
    user_table_load(spark, data.path, workspace)
    table_name = f"{workspace.database('tienda')}.usuarios"
    spark.sql(f"INSERT INTO {table_name} VALUES ({len(TEXTS)}, 'x%0Ay', NULL)")
    assert collect_sorted_tuples(
        spark.sql(f"SELECT user_id, nombre FROM {table_name}")
    ) == list(enumerate([*TEXTS, "x%0Ay"]))


def test_history_export_is_overwritten_on_rerun_and_readable_by_sensor_job(
    spark, data, tmp_path
):
    csv_dir = str(tmp_path / "csv")
    output_dir = str(tmp_path / "days")
    for reading_id, temperature in enumerate([10, 2**-20]):
        data.add("sensor_readings", [reading(reading_id, 0, reading_id, temperature)])
        sensor_history_to_csv(spark, data.path, csv_folder=csv_dir)
    (file,) = Path(csv_dir).rglob("*.csv")
    assert file.read_text().splitlines() == [
        ",".join(SENSOR_FIELDS),
        f"{at(0)},0.00000095367431640625" + "," * 11,
    ]
    main(
        [
            "run",
            "sensor_csv_to_reports",
            "--csv-folder",
            csv_dir,
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir), "home_id", "readings", "avg_temp_salon"
    ) == [(1, 1, 2**-20)]


def test_history_export_resamples_irregular_readings_and_skips_empty_data(
    spark, data, tmp_path
):
    # Synthetic data: two measures with different gaps, non-finite values, duplicates and homes with no usable readings.
    values = [(1.1, 400), (None, 410), (NAN, None), (-0.0, INF), (7.3, 470), (2.9, 300)]
    irregular_readings = [
        reading(i, 1000 * i - 2000, 0, value) | {"air_salon": air}
        for i, (value, air) in enumerate(values)
    ]
    null_correction = reading(6, 3000, 1, None)
    reading_after_gap = reading(7, 90_000, 0, 5)
    empty_homes = [
        reading(8, 0, 0, None) | {"home_id": 2},
        reading(9, 0, 0, 20) | {"home_id": 3, "ts": None},
    ]
    data.add(
        "sensor_readings",
        [
            *irregular_readings,
            *irregular_readings,
            null_correction,
            reading_after_gap,
            *empty_homes,
        ],
    )
    records = sensor_history_to_csv(spark, data.path, csv_folder=str(tmp_path / "csv"))
    assert_matches_sql(sensor_history_to_csv, records, data.path)
    assert collect_sorted_tuples(records, "ts") == [
        (at(seconds),) for seconds in (-1800, -900, 0, 900, 1800, 90_000)
    ]
    assert [file.name for file in (tmp_path / "csv").rglob("*.csv")] == [
        "1_history.csv"
    ]


def test_offsets_are_unique_and_key_partitioning_is_stable_across_batches(spark, topic):
    messages = spark.range(30).selectExpr(
        "id AS home_id", "string(id % 5) AS msg_key", "'{}' AS msg_value"
    )
    assert [
        topic.publish(batch) for batch in (messages, messages.limit(0), messages)
    ] == [30, 0, 30]
    assert topic.read().select("msg_offset").distinct().count() == 60
    assert topic.read().select("msg_key", "partition_id").distinct().count() == 5


def test_readings_round_trip_through_messages(spark, awkward):
    readings = read_readings(spark, awkward)
    columns = ["home_id", "ts", *MEASURES]
    assert collect_sorted_tuples(
        with_typed_fields(readings_to_messages(readings)), *columns
    ) == collect_sorted_tuples(clean_readings(readings, MEASURES), *columns)


def test_messages_round_trip_through_kafka_records(spark):
    messages = spark.createDataFrame(
        [(7, "é", "¡hola!"), (None, None, None)], ["home_id", "msg_key", "msg_value"]
    )
    broker_metadata = (
        "'t' AS topic",
        "0 AS partition",
        "5L AS offset",
        "timestamp_seconds(1741485600) AS timestamp",
    )
    received = from_kafka_records(
        to_kafka_records(messages).selectExpr("*", *broker_metadata)
    )
    assert collect_sorted_tuples(received) == [
        ("t", 0, 5, at(0), *row) for row in collect_sorted_tuples(messages)
    ]


def test_external_table_discovers_new_partitions_and_keeps_files_on_drop(
    spark, data, workspace
):
    data.add("topic_messages", [make_message(0, '{"air_salon": "1.5"}')])
    json_external_table(spark, data.path, workspace).collect()
    data.add(
        "topic_messages",
        [
            make_message(0, '{"air_salon": 1.5}', partition_id=9),
            make_message(1, '{"air_salon": ""}'),
        ],
    )
    expected = [(1.5,), (1.5,), (None,)]
    assert (
        collect_sorted_tuples(
            json_external_table(spark, data.path, workspace), "air_salon"
        )
        == expected
    )
    spark.sql(f"DROP TABLE {workspace.database('weather')}.sensor_data")
    assert (
        collect_sorted_tuples(
            spark.table(register_sensor_table(workspace)), "air_salon"
        )
        == expected
    )


def test_compaction_writes_one_file_per_small_partition_and_quarantines_malformed_lines(
    spark, data, workspace
):
    valid_messages = [
        make_message(i, json.dumps({"timestamp": str(at(i * 3600))}), i % 4)
        for i in range(40)
    ]
    data.add(
        "topic_messages", [*valid_messages, make_message(99, '{"timestamp": "cut\noff')]
    )
    landed_json_compaction(spark, data.path, workspace)
    files = read_stored_table(workspace, "compacted_readings").inputFiles()
    assert len(files) == 2 and all(file.endswith(".snappy.parquet") for file in files)
    assert collect_sorted_tuples(
        read_stored_table(workspace, "unreadable_lines"), "msg_value"
    ) == [('{"timestamp": "cut\noff',)]


def test_upsert_is_idempotent_for_measures(spark, data, workspace):
    data.add("sensor_readings", [reading(1, 0, 0, 10), reading(2, 60, 0, 11)])
    data.add(
        "topic_messages",
        [
            make_message(i, json.dumps({"timestamp": str(at(i)), "air_salon": 5}))
            for i in (60, 120)
        ],
    )
    for _ in range(2):
        merged = sensor_readings_upsert(spark, data.path, workspace)
        assert collect_sorted_tuples(merged, "temperature_salon", "air_salon") == [
            (10, None),
            (None, 5),
            (None, 5),
        ]


def test_upsert_matches_on_home_and_timestamp_and_preserves_other_merge_actions(
    spark, data, workspace, tmp_path
):
    def make_temperature_message(offset, seconds, temperature):
        return make_message(
            offset,
            json.dumps(
                {"timestamp": str(at(seconds)), "temperature_salon": temperature}
            ),
        )

    def run_upsert(data_folder):
        merged = sensor_readings_upsert(spark, data_folder.path, workspace)
        return collect_sorted_tuples(
            merged, "home_id", "ts", "temperature_salon", "merge_action"
        )

    # Synthetic data: corrections, duplicates, a NaN, and rows with a null home ID, timestamp or message value.
    readings = [
        reading(2, 0, 0, 9),
        reading(1, 0, 1, 10),
        reading(3, 60, 0, 11),
        reading(4, 90_000, 0, NAN),
    ]
    null_key_readings = [
        reading(5, 60, 0, 12) | {"home_id": None},
        reading(6, 0, 0, 13) | {"ts": None},
    ]
    messages = [
        make_temperature_message(0, 60, 20),
        make_temperature_message(1, 60, None),
        make_temperature_message(2, 120, 21),
        make_temperature_message(3, -90_000, 22),
        make_message(4, None),
    ]
    data.add("sensor_readings", readings * 2 + null_key_readings)
    data.add(
        "topic_messages",
        [*messages, *messages, make_temperature_message(5, 60, 23) | {"home_id": None}],
    )
    expected = [
        (1, at(-90_000), 22, "inserted"),
        (1, at(0), 10, "kept"),
        (1, at(60), None, "updated"),
        (1, at(120), 21, "inserted"),
        (1, at(90_000), None, "kept"),
        (None, at(60), 12, "kept"),
    ]
    assert run_upsert(data) == expected
    next_batch = DataFolder(tmp_path / "later")
    next_batch.add("topic_messages", [make_temperature_message(6, 0, 24)])
    assert run_upsert(next_batch) == [
        expected[0],
        (1, at(0), 24, "updated"),
        *expected[2:],
    ]


def test_refresh_rewrites_only_affected_partitions_without_double_counting(
    spark, data, workspace
):
    data.add(
        "sensor_readings",
        [reading(1, 0, 0, 10), reading(2, 90_000, 5, 30), reading(3, 60, 10, 20)],
    )
    readings = read_readings(spark, data.path)
    report = DailyTemperatureReport(workspace)
    report.refresh(readings, at(10))
    files_before = set(report.read().inputFiles())
    for _ in range(2):
        report.refresh(readings, at(11))
    daily_rows = collect_sorted_tuples(
        report.read(), "readings", "avg_temp_salon", "refresh_action"
    )
    assert daily_rows == [(1, 30, "kept"), (2, 15, "revised")]
    (unchanged_file,) = files_before & set(report.read().inputFiles())
    assert "2025-03-10" in unchanged_file


def test_user_upsert_resumes_from_first_unprocessed_batch(spark, data, workspace):
    data.add(
        "shop_users", [{"user_id": 1, "nombre": "old", "email": "old", "batch_no": 1}]
    )
    user_table_upsert(spark, data.path, workspace)
    data.add(
        "shop_users", [{"user_id": 1, "nombre": None, "email": "new", "batch_no": 3}]
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            user_table_upsert(spark, data.path, workspace)
        ) == [(1, None, "new", 1, 3)]


def test_new_catalog_recovers_existing_table_data(spark, data, workspace):
    data.add("shop_users", [{"user_id": 1, "batch_no": 1}])
    user_table_load(spark, data.path, workspace)
    new_catalog_workspace = Workspace.at(
        spark, workspace.root, f"{workspace.database_suffix}_later"
    )
    assert collect_sorted_tuples(
        user_table_load(spark, data.path, new_catalog_workspace), "table_rows"
    ) == [(2,), (2,)]


def test_reloading_customers_appends_duplicates(spark, data, workspace):
    data.add("customer_addresses", [{"customer_name": name} for name in "abc"])
    customer_table_paged(spark, data.path, workspace)
    pages = collect_sorted_tuples(
        customer_table_paged(spark, data.path, workspace), "page_no", "customer_name"
    )
    assert pages == [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "c")]
