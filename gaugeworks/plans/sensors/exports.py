"""Validation and publishing of the sensor CSV files exported by homes."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from gaugeworks.functions import exprs, with_columns, with_column_evaluated_once
from gaugeworks.functions.csv_text import parse_csv_rows
from gaugeworks.functions.times import parse_timestamp
from gaugeworks.plans.sensors.messages import (
    records_to_messages,
    parse_readings,
    filter_sensor_messages,
)
from gaugeworks.registry import job
from gaugeworks.schemas import MEASURES, SENSOR_FIELDS, SENSOR_TOPIC
from gaugeworks.sources.files import list_files, read_files, subfolder_sql, write_files
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.inputs import read_for_parsing, read_table
from gaugeworks.sources.topics import Topic, deduplicate_messages, open_topic
from gaugeworks.sources.versioned import VersionedTable
from gaugeworks.workspace import Workspace, materialize, short_lived_results

log = logging.getLogger(__name__)

VALIDATION_COLUMNS = (
    "verdict",
    "missing_fields",
    "extra_fields",
    "records",
    "short_records",
)


def validate_files(files: DataFrame) -> DataFrame:
    """Parse each `csv_text` into `header` and `body` and add the `VALIDATION_COLUMNS`.

    `verdict` is the first match among 'empty', 'bad_header' (the header is not exactly the sensor fields,
    ignoring order), 'long_record' (a record has more fields than the header) and 'ok'.
    """
    expected_fields = f"array{SENSOR_FIELDS}"
    parsed_files = with_column_evaluated_once(
        files, "parsed", f"if(csv_text != '', {parse_csv_rows('csv_text')}, NULL)"
    )
    split_files = with_columns(
        parsed_files, header="parsed[0]", body="slice(parsed, 2, size(parsed))"
    ).drop("parsed", "csv_text")
    return with_columns(
        split_files,
        verdict=f"""CASE
            WHEN header IS NULL THEN 'empty'
            WHEN sort_array(header) != sort_array({expected_fields}) THEN 'bad_header'
            WHEN exists(body, record -> size(record) > size(header)) THEN 'long_record'
            ELSE 'ok'
        END""",
        missing_fields=f"array_size(array_except({expected_fields}, header))",
        extra_fields=f"array_size(array_except(header, {expected_fields}))",
        records="bigint(array_size(body))",
        short_records="bigint(array_size(filter(body, record -> size(record) < size(header))))",
    )


@job
def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sensor CSV file against the expected schema and report any rejection reason."""
    return validate_files(read_for_parsing(spark, data_dir, "sensor_files")).select(
        "file_id", *VALIDATION_COLUMNS
    )


def extract_valid_records(
    validated_files: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the records of files with an 'ok' verdict, mapping sensor fields by each file's own header.

    Values remain strings. Fields missing from a short record are null.
    """
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}'))" for name in SENSOR_FIELDS
    )
    valid_files = with_column_evaluated_once(
        validated_files.filter("verdict = 'ok'"), "places", f"array({positions_sql})"
    )
    field_exprs = (
        f"try_element_at(record, places[{i}]) AS `{name}`"
        for i, name in enumerate(SENSOR_FIELDS)
    )
    return valid_files.selectExpr(
        *passthrough_columns, "places", "explode(body) AS record"
    ).selectExpr(*passthrough_columns, *field_exprs)


@job
def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of valid sensor CSV files as strings, each tagged with its source file."""
    return extract_valid_records(
        validate_files(read_for_parsing(spark, data_dir, "sensor_files")),
        "file_id",
        "home_id",
    )


def write_intake(files: DataFrame, folder: str) -> int:
    """Write received files to intake subfolders as `<home_id>_<file_id>.csv`, skipping those that already exist."""
    path_sql = f"concat({subfolder_sql('file_id')}, '/', home_id, '_', file_id, '.csv') AS path"
    return write_files(
        files.selectExpr(path_sql, "binary(nvl(csv_text, '')) AS content"),
        folder,
        replace=False,
    )


def populate_intake(spark: SparkSession, data_dir: str, workspace: Workspace) -> str:
    """Populate the workspace's intake folder from the `sensor_files` table and return its path."""
    write_intake(read_table(spark, data_dir, "sensor_files"), workspace.path("intake"))
    return workspace.path("intake")


def read_intake(
    spark: SparkSession, folder: str, paths: DataFrame | None = None
) -> DataFrame:
    """Read `path`, `home_id` and `csv_text` for the given intake files (all by default), including empty files.

    `home_id` is the number before the first underscore in the file name, or null if absent. The subfolder is ignored.
    """
    home_id_sql = (
        "try_cast(split_part(split_part(path, '/', -1), '_', 1) AS BIGINT) AS home_id"
    )
    files = read_files(list_files(spark, folder) if paths is None else paths, folder)
    return files.selectExpr("path", home_id_sql, "string(content) AS csv_text")


def publish_intake(folder: str, topic: Topic, workspace: Workspace) -> int:
    """Publish each record of the new valid files as an unkeyed JSON message and return the message count.

    A file is new if `intake_ledger` has no entry with its path, size and modification time. New files are recorded
    there as one numbered delivery before publishing, so an interrupted delivery is resumed rather than duplicated.
    Invalid files are not published; their paths and validation results are appended to `rejected_files`.
    """
    spark = workspace.spark
    ledger = VersionedTable(
        workspace,
        "intake_ledger",
        "path STRING, size BIGINT, modified BIGINT, delivery INT",
    )
    commit_markers = Folder(spark, workspace.path("intake_ledger", "finished"))

    def publish_delivery(delivery_id: int) -> int:
        if not delivery_id or commit_markers.has(
            delivery_key := f"delivery-{delivery_id}"
        ):
            return 0
        paths = ledger.read().filter(f"delivery = {delivery_id}").select("path")
        published_count = _publish_files(
            read_intake(spark, folder, paths), delivery_key, topic, workspace
        )
        commit_markers.add_text(delivery_key, "")
        return published_count

    last_delivery_id = ledger.step or 0
    resumed_count = publish_delivery(last_delivery_id)
    file_listing = with_columns(
        list_files(spark, folder),
        modified="nvl(modified, 0)",
        delivery=str(last_delivery_id + 1),
    )
    ledger.append(
        file_listing.join(ledger.read(), ["path", "size", "modified"], "left_anti"),
        last_delivery_id + 1,
    )
    return resumed_count + publish_delivery(last_delivery_id + 1)


def _publish_files(
    files: DataFrame, delivery_key: str, topic: Topic, workspace: Workspace
) -> int:
    metrics = Observation()
    rejects_folder = Folder(workspace.spark, workspace.path("rejected_files"))
    counts = exprs(
        "count_if(verdict != 'ok') AS rejected",
        "count_if(verdict = 'ok' AND home_id IS NULL) AS homeless",
    )
    with short_lived_results():
        files = materialize(validate_files(files).observe(metrics, *counts))
        rejected_files = files.filter("verdict != 'ok'").select(
            "path", "home_id", *VALIDATION_COLUMNS
        )
        rejects_folder.add_files_once(delivery_key, rejected_files.write.parquet)
        if metrics.get["rejected"]:
            log.warning(
                "Rejected %d CSV files; they are listed in %s",
                metrics.get["rejected"],
                rejects_folder.uri,
            )
        if metrics.get["homeless"]:
            log.warning(
                "%d CSV files are not named <home>_...; their records have no home",
                metrics.get["homeless"],
            )
        return topic.publish(
            records_to_messages(extract_valid_records(files, "home_id")), delivery_key
        )


@job
def sensor_csv_publish(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Publish the sensor CSV records as JSON messages and return the topic's resulting contents."""
    workspace = workspace or Workspace.scratch(spark)
    topic = open_topic(workspace, SENSOR_TOPIC, kafka_servers)
    publish_intake(
        csv_folder or populate_intake(spark, data_dir, workspace), topic, workspace
    )

    payload_schema = ", ".join(f"`{name}` STRING" for name in SENSOR_FIELDS)
    measure_exprs = (f"sent.{measure} AS {measure}" for measure in MEASURES)
    messages = with_column_evaluated_once(
        topic.read(), "sent", f"from_json(msg_value, '{payload_schema}')"
    )
    return messages.selectExpr(
        "home_id", "msg_key", "sent.timestamp AS ts_text", *measure_exprs
    )


def reconcile_readings(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Count readings per home and day found in both the files and the topic, or in only one, matching on timestamp."""
    file_readings = extract_valid_records(validate_files(files), "home_id").selectExpr(
        "home_id", f"{parse_timestamp('timestamp')} AS ts", "true AS in_file"
    )
    topic_readings = parse_readings(
        deduplicate_messages(filter_sensor_messages(messages))
    ).selectExpr("home_id", "ts", "false")
    counts_by_timestamp = (
        file_readings.filter("ts IS NOT NULL")
        .union(topic_readings)
        .groupBy("home_id", "ts")
        .agg(*exprs("count_if(in_file) AS filed", "count_if(NOT in_file) AS sent"))
    )
    return counts_by_timestamp.groupBy(
        *exprs("home_id", "date(ts) AS record_date")
    ).agg(
        *exprs(
            "sum(least(filed, sent)) AS matched_readings",
            "sum(greatest(filed - sent, 0)) AS only_in_files",
            "sum(greatest(sent - filed, 0)) AS only_in_topic",
        )
    )


@job
def csv_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit delivery by reconciling the readings in the CSV files with those in the topic."""
    files = read_for_parsing(spark, data_dir, "sensor_files")
    return reconcile_readings(files, read_table(spark, data_dir, "topic_messages"))
