"""Serialization and parsing of the sensor topic's JSON messages. All functions also support streaming DataFrames."""

from pyspark.sql import DataFrame

from gaugeworks.functions import quoted, with_column_evaluated_once
from gaugeworks.functions.json_values import fields_as_text, typed_fields
from gaugeworks.functions.text import json_object
from gaugeworks.functions.times import parse_timestamp
from gaugeworks.schemas import MEASURES, SENSOR_FIELDS, SENSOR_TOPIC

_DECIMAL_PATTERN = quoted(r"\A-?[0-9]++(?:\.[0-9]++)?\z")

# `reading` holds the sensor fields as strings and is null unless the payload is a JSON object. Exponents are valid
# in JSON numbers but not in strings, so when a message may contain one, `numbers` lists its JSON number fields.
_PARSING_STEPS = {
    "reading": fields_as_text("msg_value", SENSOR_FIELDS),
    "numbers": f"""if(
        contains(upper(concat_ws('', {", ".join(f"reading.{measure}" for measure in MEASURES)})), 'E'),
        filter({typed_fields("msg_value")}, field -> field.type = 'number').name,
        NULL)""",
}


def typed_fields_sql(prefix: str = "") -> list[str]:
    """Build SQL expressions that parse `ts` and the measures from the string fields under `prefix`, using `numbers`."""

    def cast_measure_sql(measure: str) -> str:
        is_number = f"{prefix}{measure} RLIKE {_DECIMAL_PATTERN} OR array_contains(numbers, '{measure}')"
        return (
            f"try_cast(if({is_number}, {prefix}{measure}, NULL) AS FLOAT) AS {measure}"
        )

    return [
        f"{parse_timestamp(prefix + '`timestamp`')} AS ts",
        *map(cast_measure_sql, MEASURES),
    ]


def records_to_messages(records: DataFrame) -> DataFrame:
    """Serialize rows of `home_id` and sensor fields as unkeyed JSON messages, with the fields in order as strings."""
    payload_expr = json_object(f"string({name}) AS {name}" for name in SENSOR_FIELDS)
    return records.selectExpr(
        "home_id", "string(NULL) AS msg_key", f"{payload_expr} AS msg_value"
    )


def filter_sensor_messages(messages: DataFrame) -> DataFrame:
    """Keep only messages from the sensor topic."""
    return messages.filter(messages["topic"] == SENSOR_TOPIC)


def with_raw_fields(messages: DataFrame) -> DataFrame:
    """Add `reading` (the sensor fields as strings) and `numbers` (the fields allowed to use exponent notation)."""
    for name, expression in _PARSING_STEPS.items():
        messages = with_column_evaluated_once(messages, name, expression)
    return messages


def with_typed_fields(messages: DataFrame) -> DataFrame:
    """Add `reading` (null unless `msg_value` is a JSON object) and parse `ts` and the twelve measures from it.

    A measure must be a JSON number or a string containing a plain decimal. Any other value becomes null
    without affecting the other fields.
    """
    return (
        with_raw_fields(messages)
        .selectExpr("*", *typed_fields_sql("reading."))
        .drop("numbers")
    )


def parse_readings(messages: DataFrame) -> DataFrame:
    """Parse messages using `with_typed_fields`, dropping those without a home ID or a valid timestamp."""
    return (
        with_typed_fields(messages.filter("home_id IS NOT NULL"))
        .filter("ts IS NOT NULL")
        .drop("reading")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages using `with_typed_fields` and add `verdict`: 'ok' or the first validation failure."""
    has_null_field = f"exists(array({', '.join(f'reading.{name}' for name in SENSOR_FIELDS)}), text -> text IS NULL)"
    has_invalid_measure = " OR ".join(
        f"({measure} IS NULL AND reading.{measure} != '')" for measure in MEASURES
    )
    verdict_expr = f"""CASE
        WHEN msg_value IS NULL OR msg_value = '' THEN 'empty'
        WHEN reading IS NULL THEN 'not_object'
        WHEN home_id IS NULL THEN 'no_home'
        WHEN {has_null_field} AND size(array_except(array{SENSOR_FIELDS}, json_object_keys(msg_value))) > 0
            THEN 'missing_field'
        WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN {has_invalid_measure} THEN 'bad_measure'
        ELSE 'ok'
    END AS verdict"""
    return with_typed_fields(messages).selectExpr("*", verdict_expr).drop("reading")
