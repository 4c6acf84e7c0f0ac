"""Test helpers for building input tables and comparing results."""

import math
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gaugeworks.registry import load_reference_sql
from gaugeworks.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
START = datetime(2025, 3, 9, 2)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(seconds):
    """Return the timestamp the given number of seconds after `START`."""
    return START + timedelta(seconds=seconds)


class DataFolder:
    """Input tables stored as Parquet directories that tests can append batches to."""

    def __init__(self, path):
        self.path = str(path)
        for table in TABLE_SCHEMAS:
            self.add(table, [])

    def add(self, table, rows):
        """Append rows as a new Parquet file. Accepts an Arrow table or dicts (missing columns become null)."""
        columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns}
        )
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(list(rows), schema)
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def connect_duckdb(data_dir, **extra_tables):
    """Open a DuckDB connection with the input tables and any extra Arrow tables registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    for name, table in extra_tables.items():
        connection.register(name, table)
    return connection


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(
        [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    )


def assert_matches_sql(job, result, data_dir):
    """Assert that the result has the same columns, types and rows as the job's reference SQL."""
    expected = connect_duckdb(data_dir).sql(load_reference_sql(job)).to_arrow_table()
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(list(zip(*table.to_pydict().values())) for table in (actual, expected))
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples are equal within floating-point tolerance, ignoring row order."""
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows):
    """Sort by non-float columns first so that rounding errors cannot change the order."""
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )
