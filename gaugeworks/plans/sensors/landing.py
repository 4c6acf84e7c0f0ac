"""Landing the sensor topic as JSON Lines files and building tables over them.

Each line is a JSON object with the message's partition, offset and home ID, and its 13 sensor fields as strings.
If those fields do not reproduce the original payload, the raw `msg_value` is included too, so landing is lossless.
Types are applied on read.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, quoted
from gaugeworks.functions.text import json_object
from gaugeworks.plans.sensors.messages import typed_fields_sql, with_raw_fields
from gaugeworks.registry import job
from gaugeworks.schemas import MEASURE_SCHEMA, MEASURES, SENSOR_FIELDS, SENSOR_TOPIC
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.topics import (
    MessageSource,
    repartition_by_offset_range,
    open_source,
)
from gaugeworks.sources.versioned import VersionedTable, store_table
from gaugeworks.streaming.deliveries import consume_messages
from gaugeworks.workspace import Workspace, materialize

LANDED_SCHEMA = (
    f"home_id BIGINT, {', '.join(f'`{name}` STRING' for name in SENSOR_FIELDS)}, "
    "partition_id BIGINT, msg_offset BIGINT, is_object BOOLEAN, numbers ARRAY<STRING>, msg_value STRING"
)


def get_landing_folder(workspace: Workspace) -> Folder:
    """Return the sensor topic's landing folder, which has one subfolder per topic partition."""
    return Folder(workspace.spark, workspace.path("landed", SENSOR_TOPIC))


def land_sensor_messages(source: MessageSource, workspace: Workspace) -> None:
    """Write all new sensor messages to the landing folder, blocking until done."""
    field_exprs = [f"reading.{name} AS `{name}`" for name in SENSOR_FIELDS]
    is_lossless = f"""{json_object(field_exprs)} = replace(replace(msg_value, '": ', '":'), ', "', ',"')"""
    folder = get_landing_folder(workspace)
    folder.create()

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        lines = with_raw_fields(repartition_by_offset_range(messages)).selectExpr(
            *(
                "home_id",
                *field_exprs,
                "partition_id",
                "msg_offset",
                "reading IS NOT NULL AS is_object",
                "numbers",
            ),
            f"if({is_lossless}, NULL, msg_value) AS msg_value",
            "partition_id AS partition",
        )
        folder.add_files_once(str(batch_id), lines.write.partitionBy("partition").json)

    consume_messages(source, workspace, "sensor_landing", write_batch, SENSOR_TOPIC)


def register_sensor_table(workspace: Workspace) -> str:
    """Create a table and view over the landed files in database `weather`, if absent, and return the view name.

    `sensor_data` is an external table, so dropping it leaves the files. Producers write numbers as
    strings, which a FLOAT column would read as null, so the view `sensor_readings` applies the types.
    """
    spark = workspace.spark
    database = workspace.database("weather")
    table = f"{database}.sensor_data"
    view = f"{database}.sensor_readings"
    source_clause = f"USING json OPTIONS (recursiveFileLookup 'true') LOCATION {quoted(get_landing_folder(workspace).uri)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({LANDED_SCHEMA}) {source_clause}")
    view_query = (
        f"SELECT home_id, {', '.join(typed_fields_sql())} FROM {table} WHERE is_object"
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {view_query}")
    spark.catalog.refreshTable(table)
    return view


@job
def json_external_table(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Land the sensor topic as JSON Lines files, register a typed external table over them and read it."""
    workspace = workspace or Workspace.scratch(spark)
    land_sensor_messages(
        open_source(spark, data_dir, kafka_servers, SENSOR_TOPIC), workspace
    )
    return spark.table(register_sensor_table(workspace))


def compact_landed(workspace: Workspace) -> DataFrame:
    """Compact the landed files into the Parquet table `compacted_readings`, partitioned by day, and return it.

    Each day's partition is overwritten with as few files as its size allows.
    Lines whose payload is not a JSON object are quarantined in the table `unreadable_lines`.
    """
    landed = workspace.spark.read.json(
        get_landing_folder(workspace).uri, LANDED_SCHEMA, recursiveFileLookup=True
    )
    message_columns = ["partition_id", "msg_offset", "home_id", "msg_value"]
    parsed = materialize(
        landed.selectExpr(
            *message_columns, "is_object AS readable", *typed_fields_sql()
        )
    )
    store_table(
        parsed.filter("NOT readable").select(message_columns),
        workspace,
        "unreadable_lines",
    )
    schema = f"home_id BIGINT, ts TIMESTAMP_NTZ, {MEASURE_SCHEMA}"
    compacted = VersionedTable(
        workspace, "compacted_readings", schema, partition_by="date(ts)"
    )
    compacted.replace_partitions(parsed.filter("readable"))
    return compacted.read()


@job
def landed_json_compaction(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Compact the small landed JSON files into a typed columnar table and return a summary per day."""
    workspace = workspace or Workspace.scratch(spark)
    land_sensor_messages(
        open_source(spark, data_dir, kafka_servers, SENSOR_TOPIC), workspace
    )
    grouped_by_day = compact_landed(workspace).groupBy(
        *exprs("date(ts) AS record_date")
    )
    return grouped_by_day.agg(
        *exprs(
            "count(*) AS readings",
            "count(DISTINCT home_id) AS homes",
            " + ".join(f"count({measure})" for measure in MEASURES)
            + " AS measure_values",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
        )
    )
