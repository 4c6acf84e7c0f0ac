"""SimHash near-duplicate detection (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007)."""

from collections.abc import Iterator
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least
from xxhash import xxh64_intdigest

from gaugeworks.functions import exprs, with_columns
from gaugeworks.llm.corpus import (
    ROW_KEY,
    stash_input_columns,
    stage_to_storage,
    restore_input_columns,
)
from gaugeworks.llm.tasks import map_texts
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import broadcast_if_small, lookup_join

# Blocks with more fingerprints than this are split into chunks of about this size, which are compared pairwise.
CHUNK_FINGERPRINTS = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
# Blocking keys are sized so that at most this many fingerprints are expected to collide by chance.
_MAX_EXPECTED_BLOCK_SIZE = 128


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the minimum id in its group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. Texts are lowercased
    (ASCII only) and split on ASCII whitespace. A text with fewer than `shingle_words` words is a single shingle; a null
    or blank text has fingerprint 0 and is matched like any other. Null ids are grouped but sort last, so
    `component_id` is null only if every id in the group is null. Duplicate rows are preserved, other columns are
    dropped, and empty input returns no rows.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "doc.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per `near_duplicate_groups` group, choosing the minimum id (nulls last)."""
    duplicates = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "size > 1"
    )
    duplicate_keys = duplicates.groupBy("doc").agg(
        *exprs("any(doc = first) AS is_first", "count(*) AS copies")
    )
    duplicate_keys = stage_to_storage(
        duplicate_keys.filter("NOT is_first OR copies > 1").drop("copies")
    )
    rows = stash_input_columns(docs, doc=ROW_KEY)
    deduped = rows.join(
        broadcast_if_small(duplicate_keys.select("doc")), "doc", "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("is_first").select("doc")
    if not repeated_canonical_keys.isEmpty():
        deduped = deduped.unionByName(
            rows.join(
                broadcast_if_small(repeated_canonical_keys), "doc"
            ).dropDuplicates(["doc"])
        )
    return restore_input_columns(deduped)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed fingerprint by setting each bit that is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def block_masks(count: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one.

    At most `max_distance` bit blocks can differ, so each mask is a combination of all but that many blocks. More blocks
    mean more masks but longer keys; this uses the fewest that limit chance collisions among `count` fingerprints.
    """
    for num_blocks in range(max_distance + 1, max_distance + 5):
        if count <= _MAX_EXPECTED_BLOCK_SIZE * 2 ** (
            64 * (num_blocks - max_distance) // num_blocks
        ):
            break
    masks = [
        2 ** (64 * (block + 1) // num_blocks) - 2 ** (64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(masks, num_blocks - max_distance)
    ]


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`one`, `other`) giving the distinct fingerprints the same components as all near-duplicate pairs.

    Skewed blocks are first compared within each chunk. This merges most of a large near-duplicate cluster into one
    component, so only fingerprints outside the block's largest component need to be compared across chunks.
    """
    masks = ", ".join(
        f"{mask}L" for mask in block_masks(fingerprints.count(), max_distance)
    )
    members = fingerprints.selectExpr("fingerprint", f"explode(array({masks})) AS mask")
    members = members.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS block"
    )
    skewed_blocks = stage_to_storage(
        members.groupBy("block")
        .agg(*exprs(f"{_chunk_count('count(*)')} AS chunks"))
        .filter("chunks > 1")
    )
    members = lookup_join(members, skewed_blocks, ["block"], "fingerprint", "left")
    chunk_expr = "pmod(hash(block, fingerprint), nvl(chunks, 1))"
    edges = _verify_candidates(
        with_columns(members, chunk=chunk_expr, partner=chunk_expr), max_distance
    )
    if skewed_blocks.isEmpty():
        return edges
    roots = connected_components(edges).toDF("fingerprint", "root")
    grouped = members.filter("chunks > 1").join(roots, "fingerprint", "left")
    grouped = stage_to_storage(
        grouped.selectExpr("block", "fingerprint", "nvl(root, fingerprint) AS root")
    )
    return _verify_candidates(
        _plan_cross_group_chunk_pairs(grouped), max_distance
    ).union(roots)


def _chunk_count(count: str) -> str:
    return f"int(ceil(({count}) / {CHUNK_FINGERPRINTS}))"


def _plan_cross_group_chunk_pairs(members: DataFrame) -> DataFrame:
    """Split blocks into `inner` (largest group) and `outer` (other) chunks and pair them, except inner with inner."""
    group_sizes = members.groupBy("block", "root").count()
    chunk_counts = group_sizes.groupBy("block").agg(
        *exprs("max(struct(count, root)).root AS largest"),
        *exprs(
            f"{_chunk_count('max(count)')} AS inner",
            f"{_chunk_count('sum(count) - max(count)')} AS outer",
        ),
    )
    members = lookup_join(
        members,
        stage_to_storage(chunk_counts.filter("outer > 0")),
        ["block"],
        "fingerprint",
    )
    chunk_expr = "if(root = largest, outer + pmod(hash(fingerprint), inner), pmod(hash(fingerprint), outer))"
    return with_columns(
        members,
        chunk=chunk_expr,
        partner="explode(sequence(0, outer + if(root = largest, 0, inner) - 1))",
    )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Compare each `chunk` with its `partner` in the same block and return edges connecting the near-duplicates."""
    tiles = candidates.groupBy(
        "block", least("chunk", "partner"), greatest("chunk", "partner")
    ).agg(
        *exprs(
            "collect_list(if(chunk <= partner, fingerprint, NULL)) AS ones",
            "collect_list(if(chunk >= partner, fingerprint, NULL)) AS others",
            "count(*) AS size",
        )
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_chunks, right_chunks = (
                (chunk.values.to_numpy() for chunk in column)
                for column in batch.columns
            )
            edges = list(
                map(_find_tile_edges, left_chunks, right_chunks, repeat(max_distance))
            )
            yield pa.record_batch(list(np.hstack(edges)), names=["one", "other"])

    return (
        tiles.filter("size > 1")
        .select("ones", "others")
        .mapInArrow(verify, "one BIGINT, other BIGINT")
    )


def _find_tile_edges(
    ones: np.ndarray, others: np.ndarray, max_distance: int
) -> np.ndarray:
    """Reduce a tile's near-duplicate pairs to at most one edge per fingerprint, pointing to its component root."""
    # View as unsigned, because NumPy counts the bits of a signed integer's absolute value.
    distances = np.bitwise_count((ones[:, None] ^ others).view(np.uint64))
    left, right = np.nonzero((distances <= max_distance) & (distances > 0))
    if not len(left):
        return np.empty((2, 0), np.int64)
    nodes, node_indices = np.unique(np.concatenate((ones, others)), return_inverse=True)
    left = node_indices[left]
    right = node_indices[len(ones) + right]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return np.stack((nodes, nodes[roots]))[:, nodes != nodes[roots]]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key `doc` and `fingerprint`, with its group's canonical key (`first`) and `size`."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 15"
        )
    fingerprint = map_texts(
        lambda texts: pa.array([simhash(t, shingle_words) for t in texts], pa.int64()),
        "BIGINT",
    )
    rows = stage_to_storage(
        docs.select(expr(ROW_KEY).alias("doc"), fingerprint.alias("fingerprint"))
    )

    # Deduplicate identical fingerprints before the pairwise comparison.
    min_doc_expr = "min(struct(doc.doc_id IS NULL AS no_id, doc)) AS least"
    distinct = stage_to_storage(
        rows.groupBy("fingerprint").agg(*exprs(min_doc_expr, "count(*) AS size"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    roots = roots.union(roots.select("root", "root").distinct())
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR size > 1"
    )
    duplicates = stage_to_storage(
        with_columns(duplicates, root="nvl(root, fingerprint)")
    )
    groups = duplicates.groupBy("root").agg(
        *exprs("min(least).doc AS first", "sum(size) AS size")
    )
    members = stage_to_storage(
        lookup_join(
            duplicates.select("fingerprint", "root"), groups, ["root"], "fingerprint"
        ).drop("root")
    )
    joined = lookup_join(rows, members, ["fingerprint"], "doc", "left")
    return with_columns(joined, first="nvl(first, doc)", size="nvl(size, 1)")
