"""Detect whether a downloaded file is tabular and locate its header and records."""

from pyspark.sql import DataFrame

from gaugeworks.functions import (
    bind_once,
    quoted,
    with_columns,
    with_column_evaluated_once,
)
from gaugeworks.functions.csv_text import parse_csv_rows
from gaugeworks.functions.json_values import is_valid_json
from gaugeworks.plans.files.downloads import SUCCEEDED

DELIMITERS = (",", ";", "\t", "|")
# Lowercase strings that represent a missing value.
NULL_MARKERS = ("", "n/a", "#n/a", "na", "nan", "null", "none", "-", "?")

_CONTROL_CHARACTER = quoted(r"[\x00-\x08\x0E-\x1F]")
# Matches data values (numbers, dates, times and booleans), which are rarely column names.
_VALUE_PATTERN = quoted(r"(?i)\A\s*+(?:[-+]?\.?[0-9][-+0-9.,:/ et]*+|true|false)\s*+\z")
_YEAR_PATTERN = quoted(r"\A(?:19|20)[0-9]{2} *\z")
_JSON_START_PATTERN = quoted(r"\A\s*+[\[{]")
_MARKUP_PATTERN = quoted(r"(?s)\A\s*+<(?:[!?]|(\w++)[^>]*+>.*</\1>)")


def sniff_downloads(downloads: DataFrame) -> DataFrame:
    """Add the detected `encoding`, `delimiter`, `header`, `body`, `set_aside` and `outcome` to each download.

    The outcome is 'table' or a rejection reason: 'failed', 'binary', 'empty', 'markup', 'single_column', 'ragged'
    or 'prose'. Each row of a table goes to `header`, `body`, or `set_aside` (as a 'comment' or a 'long_record').
    Headerless files get numbered columns. Files with the same header share a `table_name`, as do headerless files
    from the same URI.
    """
    decoded = "nvl(try_validate_utf8(string(payload)), decode(payload, 'ISO-8859-1'))"
    parse_cases = " ".join(
        f"WHEN {quoted(delimiter)} THEN {parse_csv_rows('text', delimiter, skip_spaces=True)}"
        for delimiter in DELIMITERS
    )
    column_exprs = {
        "text": f"if({SUCCEEDED}, regexp_replace({decoded}, '^\N{BYTE ORDER MARK}', ''), NULL)",
        "delimiter": _detect_delimiter(),
        "rows": rf"filter(CASE delimiter {parse_cases} END, row -> size(row) > 1 OR row[0] RLIKE '\\S')",
        "comments": _count_comment_rows(),
        "has_header": _is_header("get(rows, comments)", "get(rows, comments + 1)"),
        "header": "transform(get(rows, comments), (name, i) -> if(has_header, name, 'column_' || (i + 1)))",
        "body": "slice(rows, comments + if(has_header, 2, 1), size(rows))",
        "outcome": _classify_outcome(),
    }
    for name, expression in column_exprs.items():
        downloads = with_column_evaluated_once(downloads, name, expression)
    rejection_reason = "CASE WHEN i < comments THEN 'comment' WHEN size(row) > size(header) THEN 'long_record' END"
    classified_rows = f"transform(rows, (row, i) -> named_struct('row_no', i + 1, 'reason', {rejection_reason}, 'fields', row))"
    return with_columns(
        downloads,
        body="filter(body, record -> size(record) <= size(header))",
        set_aside=f"filter({classified_rows}, row -> row.reason IS NOT NULL)",
        encoding="if(is_valid_utf8(string(payload)), 'UTF-8', 'ISO-8859-1')",
        table_name="'csv_' || left(sha2(to_json(header) || if(has_header, '', uri), 256), 24)",
    ).drop("text", "rows", "comments", "has_header")


def _detect_delimiter() -> str:
    """Return SQL for the delimiter found in the most lines, breaking ties by the most consistent count per line.

    Commas rank last in any remaining tie because they also appear in numbers and free text.
    """
    lines = r"""filter(split(regexp_replace(text, '"[^"]*+"', ''), '\n'), line -> line RLIKE '[^ \r]')"""
    scores = []
    for delimiter in map(quoted, DELIMITERS):
        counts_per_line = f"array_remove(transform(lines, line -> length(line) - length(replace(line, {delimiter}))), 0)"
        consistency = "size(uses) - size(array_distinct(uses))"
        scores.append(
            bind_once(
                "uses",
                counts_per_line,
                f"struct(size(uses), {consistency}, {delimiter} != ',', {delimiter} AS mark)",
            )
        )
    non_comment_lines = "if(forall(lines, line -> line LIKE '#%'), lines, filter(lines, line -> line NOT LIKE '#%'))"
    return bind_once(
        "lines",
        bind_once("lines", lines, non_comment_lines),
        f"greatest({', '.join(scores)}).mark",
    )


def _count_comment_rows() -> str:
    """Return SQL that counts the leading `#` comment rows.

    A `#` row with the same field count as the table is treated as part of it, unless a header follows.
    """
    first_unprefixed_position = "int(nvl(nullif(array_position(transform(rows, row -> row[0] LIKE '#%'), false), 0), size(rows)))"
    mismatch_positions = "transform(slice(rows, 1, plain), (row, i) -> if(size(row) = size(rows[plain]), 0, i + 1))"
    count = f"if({_has_label_above_value('get(rows, plain)', 'get(rows, plain + 1)')}, plain, nvl(array_max({mismatch_positions}), 0))"
    return bind_once("plain", f"greatest({first_unprefixed_position} - 1, 0)", count)


def _has_label_above_value(row: str, next_row: str) -> str:
    """Return SQL that checks whether any column has a text label in `row` and a data value in `next_row`."""
    is_label = (
        f"cell NOT RLIKE {_VALUE_PATTERN} AND lower(trim(cell)) NOT IN {NULL_MARKERS}"
    )
    return f"array_contains(zip_with({row}, {next_row}, (cell, below) -> {is_label} AND below RLIKE {_VALUE_PATTERN}), true)"


def _is_header(row: str, next_row: str) -> str:
    """Return SQL that checks whether the first row is a header.

    It qualifies if it has no data values, its only data values are increasing years, or it has a label above a value.
    """
    is_year_sequence = f"size(found) > 1 AND found = sort_array(array_distinct(filter(found, cell -> cell RLIKE {_YEAR_PATTERN})))"
    has_only_labels = bind_once(
        "found",
        f"filter({row}, cell -> cell RLIKE {_VALUE_PATTERN})",
        f"size(found) = 0 OR {is_year_sequence}",
    )
    return f"({has_only_labels} OR {_has_label_above_value(row, next_row)}) IS TRUE"


def _classify_outcome() -> str:
    is_json = " OR ".join(
        map(is_valid_json, ("text", r"substring_index(text, '\n', 1)"))
    )
    has_values = (
        f"exists(body, record -> exists(record, cell -> cell RLIKE {_VALUE_PATTERN}))"
    )
    return f"""CASE
        WHEN text IS NULL THEN 'failed'
        WHEN text RLIKE {_CONTROL_CHARACTER} THEN 'binary'
        WHEN size(rows) = 0 OR text NOT RLIKE '\\\\S' THEN 'empty'
        WHEN text RLIKE {_MARKUP_PATTERN} OR text RLIKE {_JSON_START_PATTERN} AND ({is_json}) THEN 'markup'
        WHEN size(header) < 2 THEN 'single_column'
        WHEN size(filter(body, record -> size(record) != size(header))) > size(body) / 2 THEN 'ragged'
        WHEN delimiter = ',' AND text NOT RLIKE ',[^ ]|"' AND NOT {has_values}
            AND (size(body) = 0 OR exists(header, name -> name RLIKE ' .+ |[.!?]$')) THEN 'prose'
        ELSE 'table'
    END"""
