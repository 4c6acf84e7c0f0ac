"""Corpus table schemas and helpers for preserving input columns through an operator's joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.session import default_settings
from gaugeworks.sources.inputs import read_for_parsing, read_table
from gaugeworks.workspace import materialize

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Composite key that distinguishes rows with null or duplicate ids. Only rows with the same id and text share a key.
ROW_KEY = "named_struct('doc_id', bigint(doc_id), 'digest', xxhash64(string(text)))"

_INPUT_COLUMN_PREFIX = "_own_"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    reader = read_for_parsing if table_name in ("documents", "pages") else read_table
    return reader(spark, data_dir, table_name, TABLES[table_name])


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds` deterministic folds. Null ids belong to no fold."""
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold}")


def stash_input_columns(docs: DataFrame, **expressions: str) -> DataFrame:
    """Prefix the input columns to avoid collisions with intermediate columns, and add the given SQL expressions."""
    prefixed_columns = (
        f"{_quote_identifier(name)} AS {own(name)}" for name in docs.columns
    )
    return docs.selectExpr(
        *prefixed_columns, *(f"{expr} AS {name}" for name, expr in expressions.items())
    )


def own(name: str) -> str:
    """Return the quoted, prefixed name that `stash_input_columns` gives an input column."""
    return _quote_identifier(_INPUT_COLUMN_PREFIX + name)


def restore_input_columns(stashed_df: DataFrame, **expressions: str) -> DataFrame:
    """Undo `stash_input_columns`, adding the given SQL expressions as columns or replacing those of the same name."""
    restored = {
        name.removeprefix(_INPUT_COLUMN_PREFIX): _quote_identifier(name)
        for name in stashed_df.columns
        if name.startswith(_INPUT_COLUMN_PREFIX)
    }
    columns = {
        name.lower() if name.lower() in expressions else name: expr
        for name, expr in restored.items()
    } | expressions
    return stashed_df.selectExpr(
        *(f"{expr} AS {_quote_identifier(name)}" for name, expr in columns.items())
    )


def stage_to_storage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files, which are no longer needed."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
