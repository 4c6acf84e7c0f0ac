"""Message topics backed by a Kafka cluster or a shared directory.

Messages are published as rows of `home_id` (a header), `msg_key` and `msg_value`, and are read back
with the schema of the `topic_messages` table.
"""

import uuid
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from gaugeworks.functions import quoted
from gaugeworks.functions.times import from_micros
from gaugeworks.schemas import TABLE_SCHEMAS
from gaugeworks.session import get_parallelism
from gaugeworks.sources.folders import Folder
from gaugeworks.sources.inputs import MICRO_BATCH_BYTES, stream_table
from gaugeworks.workspace import Workspace

MESSAGE_ID = ("topic", "partition_id", "msg_offset")
MESSAGES_PER_FILE = 100_000


class MessageSource(Protocol):
    """A streaming source of messages. If `redelivers` is true, the stream may contain duplicates."""

    redelivers: ClassVar[bool]

    def stream(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""


class Topic(MessageSource, Protocol):
    """An append-only log of messages."""

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> int:
        """Append the messages, block until all are persisted and return the number sent.

        If the topic supports idempotent writes, retrying with the same `idempotency_key` sends no duplicates.
        """

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redeliveries, keeping one row per topic, partition and offset."""
    return messages.dropDuplicates(list(MESSAGE_ID))


def repartition_by_offset_range(messages: DataFrame) -> DataFrame:
    """Repartition messages for a partitioned sink, to avoid writing one file per task to each partition directory."""
    offset_range = expr(f"msg_offset div {MESSAGES_PER_FILE}")
    return messages.repartition(
        get_parallelism(messages.sparkSession), "topic", "partition_id", offset_range
    )


def open_source(
    spark: SparkSession, data_dir: str, kafka_servers: str | None, name: str | None
) -> MessageSource:
    """Open Kafka topic `name` (None for all topics), or the `topic_messages` table if `kafka_servers` is unset."""
    return (
        KafkaTopic(spark, name, kafka_servers)
        if kafka_servers
        else DeliveryLog(spark, data_dir)
    )


def open_topic(
    workspace: Workspace, name: str, kafka_servers: str | None = None
) -> Topic:
    """Open a Kafka topic, or a file-backed topic under `log/` in the workspace if `kafka_servers` is unset."""
    if kafka_servers:
        return KafkaTopic(workspace.spark, name, kafka_servers)
    return FolderTopic(workspace.spark, name, workspace.path("log", name))


@dataclass(frozen=True)
class DeliveryLog:
    """A source backed by `topic_messages`, which records messages consumed from all topics, including redeliveries."""

    spark: SparkSession
    data_dir: str

    redelivers: ClassVar[bool] = True

    def stream(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "topic_messages")


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for deployments without a broker. Supports only one publisher at a time.

    Messages with the same key go to the same partition. Offsets increase across publish calls but may have gaps.
    """

    spark: SparkSession
    name: str
    folder: str
    partitions: int = 3

    redelivers: ClassVar[bool] = False

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> int:
        next_offset = (
            self.read().selectExpr("coalesce(max(msg_offset) + 1, 0)").first()[0]
        )
        with_offsets = messages.withColumn(
            "msg_offset", monotonically_increasing_id() + next_offset
        )
        df, observation = _observe_message_count(
            with_offsets.selectExpr(
                f"{quoted(self.name)} AS topic",
                f"pmod(nvl2(msg_key, xxhash64(msg_key), msg_offset), {self.partitions}) AS partition_id",
                "msg_offset",
                "localtimestamp() AS appended_at",
                "bigint(home_id) AS home_id",
                "string(msg_key) AS msg_key",
                "msg_value",
            )
        )
        is_new = Folder(self.spark, self.folder).add_files_once(
            idempotency_key or uuid.uuid4().hex, df.write.parquet
        )
        return observation.get["messages"] if is_new else 0

    def read(self) -> DataFrame:
        Folder(self.spark, self.folder).create()
        return self.spark.read.schema(TABLE_SCHEMAS["topic_messages"]).parquet(
            self.folder
        )

    def stream(self) -> DataFrame:
        Folder(self.spark, self.folder).create()
        reader = self.spark.readStream.schema(TABLE_SCHEMAS["topic_messages"])
        return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(
            self.folder
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, or all topics (read-only) if `name` is None. Requires Spark's `spark-sql-kafka-0-10` package.

    Spark's Kafka sink is not transactional, so retrying a partially completed publish produces duplicates.
    """

    spark: SparkSession
    name: str | None
    bootstrap_servers: str

    redelivers: ClassVar[bool] = False

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> int:
        df, observation = _observe_message_count(to_kafka_records(messages))
        df.write.format("kafka").option(
            "kafka.bootstrap.servers", self.bootstrap_servers
        ).save(topic=self.name)
        return observation.get["messages"]

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").load(**self._subscription())
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").load(**self._subscription())
        )

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **(
                {"subscribe": self.name}
                if self.name
                else {"subscribePattern": "(?!__).*"}
            ),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.selectExpr(
        "encode(msg_key, 'UTF-8') AS key",
        "encode(msg_value, 'UTF-8') AS value",
        "nvl2(home_id, array(struct('home_id' AS key, binary(string(home_id)) AS value)), NULL) AS headers",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages, with the broker timestamp in UTC."""
    home_id_header = (
        "try_element_at(filter(headers, header -> header.key = 'home_id'), -1).value"
    )
    return records.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        f"{from_micros('unix_micros(`timestamp`)')} AS appended_at",
        f"try_cast(string({home_id_header}) AS BIGINT) AS home_id",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )


def _observe_message_count(messages: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return messages.observe(observation, count("*").alias("messages")), observation
