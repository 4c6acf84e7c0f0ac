"""Delta-encode duplicate and near-duplicate sets into one row, so shared members are stored and shuffled once."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce

from gaugeworks.functions import exprs, with_columns
from gaugeworks.llm.corpus import stage_to_storage
from gaugeworks.llm.tasks import list_array, sizes_to_offsets
from gaugeworks.session import get_parallelism

# Maximum number of distinct sets per bundle, which bounds the cost of comparing two bundles.
MAX_SETS_PER_BUNDLE = 64
# Fraction of rows sampled to size the partitions. Sampling affects how sets are bundled, never which are output.
SAMPLE_FRACTION = 0.01

# Number of recent bundles with the same minimum member that a set is compared against before starting a new one.
_MAX_OPEN_BUNDLES = 8


@dataclass
class _Bundle:
    core: frozenset
    rows: list[int] = field(default_factory=list)
    lengths: dict[frozenset, int] = field(default_factory=dict)

    def admits(self, members: frozenset, threshold: float) -> bool:
        if len(self.lengths) >= MAX_SETS_PER_BUNDLE or not members:
            return members ^ self.core in self.lengths
        intersection_size = len(members & self.core)
        return (
            intersection_size / (len(members) + len(self.core) - intersection_size)
            >= threshold
        )


def bundle_sets(
    docs: DataFrame, members: Column, threshold: float, members_per_task: int
) -> DataFrame:
    """Group each row's `members` set into bundles with Jaccard similarity of at least `threshold` to a `core` set.

    A bundle holds the `doc_ids` of its rows and one `variants` entry per distinct set, including the core: the set's
    `length` and its `changes`, the symmetric difference from the core. A null set is treated as empty.
    Sets are partitioned by their minimum member, with about `members_per_task` members per partition, so similar sets
    may end up in different bundles. Hot keys that would fill over half a partition are salted across several.
    """

    def add_partition_key(df: DataFrame) -> DataFrame:
        sets_df = df.select("doc_id", coalesce(members, array()).alias("members"))
        return with_columns(sets_df, key="xxhash64(array_min(members))")

    weight_expr = f"sum(size(members) + 1) / {SAMPLE_FRACTION}D AS weight"
    key_stats_df = stage_to_storage(
        add_partition_key(docs.sample(SAMPLE_FRACTION, seed=0))
        .groupBy("key")
        .agg(*exprs(weight_expr, "count(*) AS count"))
    )
    total_weight = key_stats_df.agg(F.sum("weight")).first()[0] or 1
    num_partitions = max(
        get_parallelism(docs.sparkSession), math.ceil(total_weight / members_per_task)
    )
    salt_counts_df = key_stats_df.filter("count > 1").selectExpr(
        "key", f"ceil(2 * weight / {total_weight / num_partitions}D) AS salts"
    )

    sets_df = add_partition_key(docs).join(
        broadcast(salt_counts_df.filter("salts > 1")), "key", "left"
    )
    sets_df = with_columns(
        sets_df, salt="pmod(xxhash64(doc_id, spark_partition_id()), nvl(salts, 1))"
    ).drop("salts")
    partitioned_df = sets_df.repartition(
        num_partitions, "key", "salt"
    ).sortWithinPartitions("key", "members")
    schema = "doc_ids ARRAY<{doc_id}>, core {members}, length ARRAY<INT>, changes ARRAY<{members}>"

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_bundle_batch(batch, threshold)

    bundles_df = partitioned_df.mapInArrow(
        bundle_partition, schema.format_map(dict(partitioned_df.dtypes))
    )
    return bundles_df.selectExpr(
        "doc_ids", "core", "arrays_zip(length, changes) AS variants"
    )


def symmetric_difference_expr(left: str, right: str) -> str:
    """Build SQL for the symmetric difference of two sets. Given a core and its `changes`, this yields the variant."""
    return f"concat(array_except({left}, {right}), array_except({right}, {left}))"


def _build_bundles(batch: pa.RecordBatch, threshold: float) -> Iterator[_Bundle]:
    keys = batch["key"].to_pylist()
    sets = batch["members"].to_numpy(zero_copy_only=False)
    for _, row_indices in groupby(range(len(batch)), keys.__getitem__):
        open_bundles = []
        for row_index in row_indices:
            members = frozenset(sets[row_index].tolist())
            bundle = next(
                (
                    bundle
                    for bundle in open_bundles
                    if bundle.admits(members, threshold)
                ),
                None,
            )
            if bundle is None:
                open_bundles.append(bundle := _Bundle(members))
            bundle.rows.append(row_index)
            bundle.lengths[members ^ bundle.core] = len(members)
            if len(open_bundles) > _MAX_OPEN_BUNDLES:
                yield open_bundles.pop(0)
        yield from open_bundles


def _build_bundle_batch(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    row_indices, lengths, changes = [], [], []
    for bundle in _build_bundles(batch, threshold):
        row_indices.append(bundle.rows)
        lengths.append(list(bundle.lengths.values()))
        changes.append(list(map(list, bundle.lengths)))
    flat_indices = pa.array(chain.from_iterable(row_indices), pa.int64())
    offsets = sizes_to_offsets(map(len, row_indices))
    return pa.record_batch(
        {
            "doc_ids": list_array(batch["doc_id"].take(flat_indices), offsets),
            "core": batch["members"].take(flat_indices.take(offsets[:-1])),
            "length": pa.array(lengths, pa.list_(pa.int32())),
            "changes": pa.array(changes, pa.list_(batch["members"].type)),
        }
    )
