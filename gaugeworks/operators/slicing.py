"""Deterministic range partitioning into slices of roughly equal size, even for skewed data.

`repartitionByRange` does the same, but does not expose its boundaries and resamples them on every run.
With fixed boundaries, a row's slice is a pure function of the row, so multiple query plans can share
the same partitioning and a retried task gets the same rows.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import BinaryType, DataType, StringType

from gaugeworks.session import get_parallelism

MIN_SLICE_ROWS = 8
MAX_SLICE_ROWS = 4_000_000
MAX_SLICES = 20_000
SAMPLED_ROWS_PER_SLICE = 100
MAX_SAMPLED_ROWS = 1_000_000
MAX_SAMPLED_BYTES = 64 * 2**20

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Cuts:
    """Range partition boundaries for a sort order.

    `places` holds the sorted boundaries as JSON values of `array_type`. `place` is the SQL expression
    for a row's sort key.
    """

    place: str
    places: list[dict]
    array_type: DataType

    @classmethod
    def sample(cls, rows: DataFrame, order: Sequence[str], overlap: int = 0) -> "Cuts":
        """Choose evenly spaced boundaries from a bounded sample.

        If `overlap` is set, an extra boundary is added that many sampled rows before each one.
        `order` is a list of SQL expressions, each ascending with nulls first. The larger their string and
        binary values are, the fewer rows are sampled.
        """
        sort_key = (
            "struct("
            + ", ".join(f"{expr} AS part_{i}" for i, expr in enumerate(order))
            + ")"
        )
        row_count, key_bytes = _measure_rows_and_key_bytes(rows, order)
        max_sample_size = min(
            MAX_SAMPLED_ROWS,
            row_count,
            MAX_SAMPLED_BYTES * row_count // max(key_bytes, 1),
        )
        target_slices = max(
            get_parallelism(rows.sparkSession), math.ceil(row_count / MAX_SLICE_ROWS)
        )
        num_slices = max(1, min(target_slices, MAX_SLICES, row_count // MIN_SLICE_ROWS))
        sample_size = min(num_slices * SAMPLED_ROWS_PER_SLICE, max_sample_size)

        is_boundary = f"i % stride = 0 OR (i + {overlap}) % stride = 0 AND i + {overlap} < size(sampled)"
        boundaries = (
            rows.sample(sample_size / max(row_count, 1), seed=0)
            .selectExpr(f"sort_array(collect_set({sort_key})) AS sampled")
            .selectExpr(
                "sampled",
                f"greatest(size(sampled) div {num_slices} + 1, {2 * overlap}) AS stride",
            )
            .selectExpr(
                f"filter(sampled, (place, i) -> i > 0 AND ({is_boundary})) AS places"
            )
        )
        ((boundaries_json,),) = boundaries.select(
            to_json("places", _JSON_OPTIONS)
        ).collect()
        return cls(
            sort_key, json.loads(boundaries_json), boundaries.schema["places"].dataType
        )

    @property
    def count(self) -> int:
        """The number of boundaries."""
        return len(self.places)

    def count_passed(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the number of boundaries at or before each row, using a binary search with one projection per bit."""
        sort_key, index = F.expr(self.place), col(name)
        rows = rows.withColumn(name, lit(0))
        for step in (1 << bit for bit in reversed(range(self.count.bit_length()))):
            midpoints = self._literal(self.places[step - 1 :: 2 * step])
            rows = rows.withColumn(
                name,
                index * 2 + when(sort_key >= get(midpoints, index), 1).otherwise(0),
            )
        return rows

    def rows_of_cut_keys(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Filter to rows whose key appears in a boundary. `keys` must be a prefix of the sort order."""
        if not keys:
            return rows
        boundaries = rows.sparkSession.range(1, numPartitions=1).select(
            explode(self._literal(self.places)).alias("_cut")
        )
        join_condition = " AND ".join(
            f"{key} <=> _cut.part_{i}" for i, key in enumerate(keys)
        )
        return rows.join(broadcast(boundaries), F.expr(join_condition), "left_semi")

    def _literal(self, boundaries: list[dict]) -> Column:
        return from_json(lit(json.dumps(boundaries)), self.array_type, _JSON_OPTIONS)


def _measure_rows_and_key_bytes(
    rows: DataFrame, order: Sequence[str]
) -> tuple[int, int]:
    """Return the row count and the total size in bytes of the string and binary sort keys in `order`."""
    sort_fields = zip(order, rows.selectExpr(*order).schema)
    varlen_exprs = [
        expr
        for expr, field in sort_fields
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    ((row_count, *sizes),) = rows.selectExpr(
        "count(*)", *(f"sum(octet_length({expr}))" for expr in varlen_exprs)
    ).collect()
    return row_count, sum(filter(None, sizes))
