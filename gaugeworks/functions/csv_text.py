"""SQL expressions that parse the full text of a CSV file into rows of fields.

Spark's CSV source applies one header to every file and cannot distinguish empty fields from missing
ones, so it can neither map columns by each file's own header nor validate a record's field count.
"""

from gaugeworks.functions import quoted

# An opening quote is only recognized at the start of a field. An unterminated quote extends to the end
# of the input, and any text after a closing quote belongs to the same field.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'


def parse_csv_rows(text: str, delimiter: str = ",", skip_spaces: bool = False) -> str:
    """Parse CSV text into an array of rows, each an array of fields.

    Lines end in LF or CRLF. The first line always produces a row; later empty lines are skipped. Fields
    are unquoted and otherwise unchanged, except that `skip_spaces` strips leading spaces.
    """
    delimiter_pattern = rf"\x{{{ord(delimiter):x}}}"
    padding = " *+" if skip_spaces else ""
    cell_pattern = (
        rf"{padding}{_QUOTED_PART}(?:[^{delimiter_pattern}\r\n]++|\r(?!\n))*+"
    )
    line_pattern = (
        rf"\G({cell_pattern}(?:{delimiter_pattern}{cell_pattern})*+)(?:\r?\n|\z)"
    )
    field_pattern = (
        rf"\G{delimiter_pattern}{padding}({_QUOTED_PART}[^{delimiter_pattern}]*+)"
    )
    split_pattern = delimiter if delimiter == "," else delimiter_pattern

    lines_expr = f"""if(
        contains({text}, '"'),
        regexp_extract_all({text}, {quoted(line_pattern)}),
        split(replace({text}, '\\r\\n', '\\n'), '\\n'))"""
    fields_expr = f"""if(
        contains(line, '"'),
        transform(regexp_extract_all({quoted(delimiter)} || line, {quoted(field_pattern)}), cell -> {_unquote("cell")}),
        split({"ltrim(line)" if skip_spaces else "line"}, {quoted(split_pattern + padding)}))"""
    return f"transform(filter({lines_expr}, (line, line_no) -> line_no = 0 OR line != ''), line -> {fields_expr})"


def _unquote(cell: str) -> str:
    content, suffix = (
        f"regexp_extract({cell}, {quoted(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    return f"""if(startswith({cell}, '"'), replace({content}, '""', '"') || {suffix}, {cell})"""
