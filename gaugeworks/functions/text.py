"""SQL expressions for raw text and binary data."""

from collections.abc import Iterable

from gaugeworks.functions import quoted

_ASCII_WHITE_SPACE = "\t\n\v\f\r "


def line_count(content: str) -> str:
    """Count the lines in binary content after trimming surrounding whitespace. Blank content counts as one line."""
    # Latin-1 maps every byte to one character, so the count holds for any encoding.
    stripped = f"btrim(decode({content}, 'ISO-8859-1'), {quoted(_ASCII_WHITE_SPACE)})"
    return f"(1L + regexp_count({stripped}, '\\n'))"


def json_object(columns: Iterable[str]) -> str:
    """Serialize the columns as a single-line JSON object, preserving their order and including null fields."""
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"


def url_host(url: str) -> str:
    """Extract the text between the first `://` and the next `/` or `?`. Null if there is no `://`."""
    return f"if(contains({url}, '://'), regexp_extract({url}, '://([^/?]*)'), NULL)"
