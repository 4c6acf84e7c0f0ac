"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from gaugeworks.llm import simhash
from gaugeworks.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    to_multiset,
    brute_force_components,
    make_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
    words,
)


def compute_reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def is_close(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 4


def test_groups_match_brute_force_components(spark):
    rows = make_edge_case_rows()
    for seed in range(4):
        tokens = words(500, seed)
        for step in range(15):
            tokens[step * 30] = "changed"
            rows.append((1000 - 100 * seed - step, " ".join(tokens)))
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    component_ids = brute_force_components(
        [doc_id for doc_id, _ in rows], fingerprints, is_close
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    result = near_duplicate_groups(make_df(spark, rows)).collect()
    expected = Counter(
        (doc_id, fingerprint, component_id)
        for (doc_id, _), fingerprint, component_id in zip(
            rows, fingerprints, component_ids
        )
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
        )
        == expected
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**9, 10**12])
def test_close_fingerprints_share_a_block_at_every_corpus_size(count):
    rng = random.Random(count)
    masks = block_masks(count, 4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_skewed_block_is_tiled_without_losing_connectivity_or_emitting_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "CHUNK_FINGERPRINTS", 150)
    rng = random.Random(0)
    values = sorted(
        {rng.getrandbits(9) for _ in range(900)}
        | {-rng.getrandbits(22) << 20 for _ in range(300)}
    )
    edges = find_near_duplicate_edges(
        spark.createDataFrame([(value,) for value in values], "fingerprint BIGINT"), 4
    ).collect()
    assert (
        len(edges)
        < sum(is_close(left, right) for left in values for right in values) / 10
    )
    edge_set = {frozenset(edge) for edge in edges}
    assert brute_force_components(
        values, values, lambda *pair: frozenset(pair) in edge_set
    ) == brute_force_components(values, values, is_close)


def test_hamming_distance_includes_sign_bit(spark):
    values = [0, -1, 2**63 - 8, 15 - 2**63]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(values), "fingerprint BIGINT"), 4
    ).collect()
    assert {frozenset(edge) for edge in edges} == {frozenset((-1, 2**63 - 8))}


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (20, prose(9, 20)),
        (20, prose(9, 20)),
        (None, "no id"),
        (None, "NO  ID"),
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 4, 5, 6, 8, 8, None, -9, 2**62, 20, None)
    )
    assert preserves_conflicting_columns(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
