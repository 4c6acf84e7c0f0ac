"""Archiving topics to files, either in full or compacted to the latest value per key."""

import re

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, quoted, with_columns
from gaugeworks.registry import job
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.topics import (
    MESSAGES_PER_FILE,
    MessageSource,
    repartition_by_offset_range,
    deduplicate_messages,
    open_source,
)
from gaugeworks.sources.versioned import store_table
from gaugeworks.streaming.deliveries import consume_messages
from gaugeworks.workspace import Workspace

# Folders are named after their topic, escaped with `~` where the name would be invalid or make the folder hidden.
_ENCODED_TOPIC_SQL = (
    "replace(replace(replace(url_encode(topic), '%', '~'), '+', '~20'), '*', '~2A')"
)
_TOPIC_FOLDER_SQL = (
    f"concat(if(topic RLIKE '^[0-9A-Za-z]', '', '~'), {_ENCODED_TOPIC_SQL})"
)
_BYTE_ORDER_MARK = quoted("\N{BYTE ORDER MARK}")


def land_topics(source: MessageSource, workspace: Workspace) -> None:
    """Write each new message as one line under `topics/<topic>/partition=<n>`, replacing line breaks with spaces.

    Null and empty values are skipped. One stream consumes all topics. Line readers strip a byte order mark at the
    start of a file, so the rare lines that begin with one go to `marked-` files, which are read with `wholetext`.
    """
    folder = Folder(workspace.spark, workspace.path("topics"))
    folder.create()

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        lines = repartition_by_offset_range(
            messages.filter("msg_value != ''")
        ).selectExpr(
            f"{_TOPIC_FOLDER_SQL} AS folder",
            "partition_id AS partition",
            f"if(startswith(msg_value, {_BYTE_ORDER_MARK}), 'marked', 'part') AS kind",
            r"replace(replace(msg_value, '\r', ' '), '\n', ' ') AS value",
        )
        writer = lines.write.partitionBy("folder", "partition", "kind").option(
            "maxRecordsPerFile", MESSAGES_PER_FILE
        )
        folder.add_files_once(str(batch_id), writer.text, _to_landed_path)

    consume_messages(source, workspace, "topics", write_batch)


def _to_landed_path(written_path: str) -> str:
    return re.sub(r"folder=(.*)/kind=(\w+)/part", r"\1/\2", written_path)


def read_landed_lines(workspace: Workspace) -> DataFrame:
    """Read the `topic`, `partition_id` and `line_text` of every landed line."""

    def read_files(file_prefix: str, whole_text: bool, line_expr: str) -> DataFrame:
        options = {
            "wholetext": whole_text,
            "pathGlobFilter": f"{file_prefix}-[0-9]*",
            "recursiveFileLookup": True,
        }
        files = workspace.spark.read.text(workspace.path("topics"), **options)
        return with_columns(files, path="split(_metadata.file_path, '/')").selectExpr(
            "url_decode(replace(regexp_replace(element_at(path, -3), '^~', ''), '~', '%')) AS topic",
            "bigint(substring_index(element_at(path, -2), '=', -1)) AS partition_id",
            f"{line_expr} AS line_text",
        )

    return read_files("part", False, "value").union(
        read_files("marked", True, r"explode(array_remove(split(value, '\n'), ''))")
    )


@job
def topic_land_files(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Land all topics as JSON Lines files, resuming where the last run stopped, and read the lines back."""
    workspace = workspace or Workspace.scratch(spark)
    land_topics(open_source(spark, data_dir, kafka_servers, None), workspace)
    return read_landed_lines(workspace)


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message and `versions` count per partition and key. A null (tombstone) deletes the key."""
    latest_exprs = (
        "max(msg_offset) AS msg_offset",
        "max_by(msg_value, msg_offset) AS msg_value",
    )
    return (
        deduplicate_messages(messages.filter("msg_key IS NOT NULL"))
        .groupBy("topic", "partition_id", "msg_key")
        .agg(*exprs(*latest_exprs, "count(*) AS versions"))
        .filter("msg_value IS NOT NULL")
    )


@job
def topic_compact_latest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store keyed topics compacted to the latest value per key, applying tombstones and preserving offsets."""
    compacted = compact_messages(read_table(spark, data_dir, "topic_messages"))
    return store_table(
        compacted, workspace or Workspace.scratch(spark), "compacted_topics"
    )
