"""Row-level expression builders.

They take and return Spark SQL strings, so the same definition works in `selectExpr`, `where` and
catalog view definitions. All expressions are evaluated in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in `agg` and `groupBy`."""
    return [expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def bind_once(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`, so it is evaluated once no matter how often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: str
) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which
    repeats expensive work such as parsing. Generator output is not inlined.
    """
    return rows.withColumn(name, expr(f"explode(array({expression}))"))


def unpivot_expr(label: str, names: Sequence[str], **templates: str) -> str:
    """Build a `stack` expression with one row per name, the name in column `label` and one column per template.

    `unpivot_expr("room", ROOMS, air="air_{}")` unpivots the four air columns into rows of `room` and `air`.
    """
    stack_args = [
        arg
        for name in names
        for arg in (quoted(name), *(t.replace("{}", name) for t in templates.values()))
    ]
    return f"stack({len(names)}, {', '.join(stack_args)}) AS ({', '.join((label, *templates))})"
