"""Count the members that are unique to each set, shuffling about eight bytes per member."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Node ids are split for the shuffle: the low bits go in a 16-bit `slot`, the high bits (`shelf`) once per list.
_SLOTS = 2**15
_SHARED = -1


def count_unique_members(
    sets: DataFrame, members_col: str, num_partitions: int
) -> DataFrame:
    """Return each `node` with `lone`, a lower bound on the number of its members that appear in no other row.

    Nodes with a zero count are omitted. Members are identified by a bucket and 32 more hash bits, so a collision can
    make a unique member look shared. Each batch is deduplicated so that frequent members do not skew their buckets.
    """
    num_buckets = 4 * num_partitions

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first_indices, counts = np.unique(
                batch["hashes"].flatten(), return_index=True, return_counts=True
            )
            high_bits, slot = np.divmod(
                np.repeat(batch["node"], batch["hashes"].value_lengths())[
                    first_indices
                ],
                _SLOTS,
            )
            slot = np.where(counts == 1, slot, _SHARED).astype(np.int16)
            columns = {
                "bucket": (hashes >> 32) % num_buckets,
                "shelf": high_bits,
                "key": hashes.astype(np.int32),
                "slot": slot,
            }
            yield from _collect_lists(pa.table(columns), "bucket", "shelf").to_batches()

    hashed = sets.filter(f"size({members_col}) > 0").selectExpr(
        "node", f"transform({members_col}, m -> xxhash64(m)) AS hashes"
    )
    bucketed = hashed.mapInArrow(
        assign_buckets,
        "bucket BIGINT, shelf BIGINT, key_list ARRAY<INT>, slot_list ARRAY<SMALLINT>",
    )
    grouped = bucketed.repartition(num_partitions, "bucket").groupBy("bucket")
    unique_slots = grouped.applyInArrow(
        _find_unique_slots, "shelf BIGINT, slot_list ARRAY<SMALLINT>"
    ).repartition(num_partitions, "shelf")
    slot_counts = (
        unique_slots.selectExpr("shelf", "explode(slot_list) AS slot")
        .groupBy("shelf", "slot")
        .count()
    )
    return slot_counts.selectExpr(f"shelf * {_SLOTS} + slot AS node", "count AS lone")


def _find_unique_slots(bucket: pa.Table) -> pa.Table:
    keys, slots = (bucket[name].combine_chunks() for name in ("key_list", "slot_list"))
    _, first_indices, counts = np.unique(
        keys.flatten(), return_index=True, return_counts=True
    )
    high_bits = np.repeat(bucket["shelf"].to_numpy(), keys.value_lengths())
    slot = slots.flatten().to_numpy()
    unique_indices = first_indices[(counts == 1) & (slot[first_indices] != _SHARED)]
    return _collect_lists(
        pa.table({"shelf": high_bits[unique_indices], "slot": slot[unique_indices]}),
        "shelf",
    )


def _collect_lists(table: pa.Table, *keys: str) -> pa.Table:
    """Group by `keys` and collect each remaining column `x` into `x_list`."""
    aggregations = [(name, "list") for name in table.column_names if name not in keys]
    return table.group_by(list(keys), use_threads=False).aggregate(aggregations)
