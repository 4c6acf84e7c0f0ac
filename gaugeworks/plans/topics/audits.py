"""Audits of topic contents and delivery completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import exprs, quoted, with_column_evaluated_once
from gaugeworks.functions.json_values import is_valid_json, typed_fields
from gaugeworks.operators.ordered import with_lag
from gaugeworks.operators.spans import consecutive_runs
from gaugeworks.registry import job
from gaugeworks.schemas import KEYED_TOPIC, SENSOR_TOPIC
from gaugeworks.sources.inputs import read_table
from gaugeworks.sources.topics import MESSAGE_ID, deduplicate_messages
from gaugeworks.workspace import materialize


def compute_topic_sizes(
    messages: DataFrame, expected_topics: Sequence[str] = (SENSOR_TOPIC, KEYED_TOPIC)
) -> DataFrame:
    """Count deliveries, distinct messages, keyed messages and value bytes per topic.

    Expected topics with no messages are reported with zero counts.
    """
    agg_exprs = {
        "deliveries": "count(*)",
        "messages": "1",
        "keyed_messages": "max(int(msg_key IS NOT NULL))",
        "value_bytes": "max(octet_length(msg_value))",
    }
    per_message = messages.groupBy(*MESSAGE_ID).agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in agg_exprs.items()))
    )
    expected_df = messages.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(quoted, expected_topics))})) AS topic"
    )
    by_topic = per_message.unionByName(expected_df, allowMissingColumns=True).groupBy(
        "topic"
    )
    return by_topic.agg(
        *exprs(*(f"nvl(sum({name}), 0) AS {name}" for name in agg_exprs))
    )


@job
def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and payload bytes per topic, reporting zero for empty topics."""
    return compute_topic_sizes(read_table(spark, data_dir, "topic_messages"))


def find_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the contiguous offset ranges per partition, each with its redelivery count and preceding gap size.

    `missing_before` is null for a partition's first range, because older messages may have expired.
    """
    partition_cols = ["topic", "partition_id"]
    offsets = messages.groupBy(*MESSAGE_ID).agg(*exprs("count(*) - 1 AS redeliveries"))
    offset_ranges = materialize(
        consecutive_runs(offsets, partition_cols, "msg_offset", {"redeliveries": "sum"})
    )
    return with_lag(
        offset_ranges, partition_cols, ["span_start"], ["span_end"]
    ).selectExpr(
        *partition_cols,
        "span_start AS first_offset",
        "span_end AS last_offset",
        "redeliveries",
        "span_start - previous_span_end - 1 AS missing_before",
    )


@job
def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost and redelivered messages by listing the contiguous offset ranges of each topic partition."""
    return find_offset_ranges(read_table(spark, data_dir, "topic_messages"))


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen timestamps per topic, top-level JSON field and type."""
    flagged = with_column_evaluated_once(
        deduplicate_messages(messages), "is_json", is_valid_json("msg_value")
    )
    parsed = with_column_evaluated_once(
        flagged.filter("is_json"), "fields", typed_fields("msg_value")
    )
    fields = parsed.selectExpr("topic", "appended_at", "inline(fields)")
    return fields.groupBy(
        *exprs("topic", "name AS field_name", "type AS json_type")
    ).agg(
        *exprs(
            "count(*) AS messages",
            "min(appended_at) AS first_seen",
            "max(appended_at) AS last_seen",
        )
    )


@job
def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in schemaless topics by profiling JSON fields, their types and when they appeared."""
    return profile_json_fields(read_table(spark, data_dir, "topic_messages"))


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all keys that account for at least `min_share` of their topic's keyed deliveries.

    The result is approximate: it may include less frequent keys, but none below half of `min_share`.

    Each task keeps a fixed-size frequent-items sketch, so sketches are shuffled instead of keys. The error
    of a sketch tracking M keys is below 3.5 / M of the row count, well within the margin used here.
    """
    top_k = int(2 / min_share)
    max_tracked = int(40 / min_share)
    topic_stats = (
        messages.filter("msg_key IS NOT NULL")
        .groupBy("topic")
        .agg(
            *exprs(
                "count(*) AS keyed_rows",
                f"approx_top_k(msg_key, {top_k}, {max_tracked}) AS top",
            )
        )
    )
    key_counts = topic_stats.selectExpr(
        "topic", "inline(top) AS (msg_key, rows_estimate)", "keyed_rows"
    )
    return key_counts.filter(f"rows_estimate >= {0.75 * min_share}D * keyed_rows")


@job
def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the message keys that dominate a topic and skew its partitions."""
    return find_hot_keys(read_table(spark, data_dir, "topic_messages"))
