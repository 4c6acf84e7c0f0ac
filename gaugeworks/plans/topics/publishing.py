"""Jobs that serialize table rows and publish them as messages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import quoted, with_column_evaluated_once
from gaugeworks.functions.text import json_object
from gaugeworks.registry import job
from gaugeworks.schemas import KEYED_TOPIC
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.topics import open_topic
from gaugeworks.workspace import Workspace

log = logging.getLogger(__name__)


def round_trip_json(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON and parse it back, returning the parsed columns followed by `json_text`."""
    encoded = df.selectExpr(
        f"{json_object(f'`{column}`' for column in df.columns)} AS json_text"
    )
    decoded = with_column_evaluated_once(
        encoded, "decoded", f"from_json(json_text, {quoted(df.schema.toDDL())})"
    )
    return decoded.select("decoded.*", "json_text")


@job
def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user row to a single-line JSON object that parses back to the same values."""
    return round_trip_json(read_table(spark, data_dir, "shop_users"))


def build_greeting_messages(users: DataFrame) -> DataFrame:
    """Build one greeting message per row, keyed by user ID. Rows with a null ID are skipped."""
    text_expr = (
        "concat('¡Mensaje ', user_id, ' desde ', nvl(nombre, ''), '!') AS mensaje"
    )
    return users.filter("user_id IS NOT NULL").selectExpr(
        "bigint(NULL) AS home_id",
        "concat('mensaje_', user_id) AS msg_key",
        f"{json_object([text_expr])} AS msg_value",
    )


@job
def topic_publish_keyed(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish one keyed JSON message per user row, and return the topic's messages with the sent count."""
    workspace = workspace or Workspace.scratch(spark)
    topic = open_topic(workspace, KEYED_TOPIC, kafka_servers)
    sent_count = topic.publish(
        build_greeting_messages(read_table(spark, data_dir, "shop_users"))
    )
    log.info("Sent %d messages to %s", sent_count, KEYED_TOPIC)
    text_expr = "from_json(msg_value, 'mensaje STRING').mensaje AS mensaje"
    return topic.read().selectExpr("msg_key", text_expr, f"{sent_count}L AS total_sent")
