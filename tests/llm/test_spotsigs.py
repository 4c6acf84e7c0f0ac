"""Tests for SpotSigs signatures and similarity classes against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeworks.llm import spotsigs
from gaugeworks.llm.spotsigs import (
    as_fingerprint,
    pruned_jaccard,
    signature_classes,
    spot_signatures,
)
from gaugeworks.llm.tasks import hash_strings
from gaugeworks.operators import joins
from gaugeworks.workspace import short_lived_results
from tests.llm.support import (
    to_multiset,
    brute_force_components,
    make_df,
    make_edge_case_rows,
    words,
)


def signatures(spark, texts, **options):
    rows = (
        make_df(spark, list(enumerate(texts)))
        .select("doc_id", spot_signatures(**options))
        .collect()
    )
    return [set(hashes) for _, hashes in sorted(rows)]


def hash_chains(*chains):
    return set(hash_strings(chain.encode() for chain in chains).tolist())


def make_perturbed_sets(count):
    """Generate sets that each replace 2 to 7 of the same 40 members, so only some pairs are similar."""
    rng = random.Random(count)
    retained_members = [
        rng.sample(range(40), 40 - rng.randint(2, 7)) for _ in range(count)
    ]
    return [
        {*members, *rng.sample(range(40, 20 * count), 40 - len(members))}
        for members in retained_members
    ]


def make_shared_vocabulary_sets(count):
    """Sample sets from one vocabulary, so many overlap by chance. Only every tenth is similar to its predecessor."""
    rng, sets = random.Random(count), []
    for index in range(count):
        sets.append(sets[-1][3:] if index % 10 == 9 else rng.sample(range(20_000), 100))
    return sets


def assert_classes_match_all_pairs(spark, sets):
    df = make_df(
        spark,
        list(enumerate(map(sorted, sets))),
        "doc_id BIGINT, members ARRAY<BIGINT>",
    )
    component_ids = brute_force_components(
        range(len(sets)),
        sets,
        lambda left, right: len(left & right) / len(left | right) >= 0.8,
    )
    assert to_multiset(
        signature_classes(df, signatures=col("members")), "*"
    ) == Counter(enumerate(component_ids))


def test_signatures_are_chains_of_content_words_after_anchors(spark):
    text = "Home | The cat is on the red mat, sleeping."
    assert signatures(spark, [text, "home login help", "?!", "", None]) == [
        hash_chains("the cat on", "is on red", "the red mat"),
        hash_chains("home login help", "login help", "help "),
        hash_chains("?!"),
        set(),
        set(),
    ]
    assert signatures(spark, [text], distance=2) == [
        hash_chains("the on mat", "is red sleeping", "the mat")
    ]


@pytest.mark.parametrize(
    "length, framing", [(10, 1), (40, 20)], ids=["most of the page", "long"]
)
def test_span_without_anchors_distinguishes_pages_with_shared_boilerplate(
    spark, length, framing
):
    boilerplate = "This is the footer of a site. " * framing
    bodies = [
        " ".join(f"{stem}{n}" for n in range(length)) for stem in ("bolt", "seed")
    ]
    for layout in ("{0}\n{1}", "{1}\n{0}", "{0}\n{1}\n{0}"):
        bolt_sigs, seed_sigs, *page_sigs = signatures(
            spark, [*bodies, *(layout.format(boilerplate, body) for body in bodies)]
        )
        assert (
            len(page_sigs[0] & bolt_sigs) >= length - 2 and not page_sigs[0] & seed_sigs
        )
        assert (
            len(page_sigs[1] & seed_sigs) >= length - 2 and not page_sigs[1] & bolt_sigs
        )


def test_jaccard_is_exact_unless_pruned_by_length_filter(spark):
    sets = [([1, 2, 3], [2, 3, 4]), ([-1], [-1, 2, 3, 4]), ([], [])]
    pairs = spark.createDataFrame(sets, "a ARRAY<LONG>, b ARRAY<LONG>")
    assert set(
        to_multiset(pairs, pruned_jaccard("a", "b"), pruned_jaccard("a", "b", 0.5))
    ) == {(0.5, 0.5), (0.25, 0), (1, 1)}
    assert {("f" * 16,), ("",)} < set(to_multiset(pairs, as_fingerprint("a")))


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_classes_match_brute_force_components(spark, threshold):
    rng = random.Random(1)
    rows = make_edge_case_rows()
    for index in range(150):
        start = rng.randrange(400)
        length = rng.randrange(40, 200)
        rows.append(
            (100 + index, " ".join(words(600, index % 3)[start : start + length]))
        )
    sets = signatures(spark, [text for _, text in rows])
    doc_ids = [doc_id for doc_id, _ in rows]
    component_ids = brute_force_components(
        doc_ids,
        sets,
        lambda left, right: left == right
        or len(left & right) / len(left | right) >= threshold,
    )
    assert to_multiset(
        signature_classes(make_df(spark, rows), threshold), "*"
    ) == Counter(zip(doc_ids, component_ids))


def test_intermediate_rows_scale_with_cluster_size_not_pair_count(spark):
    def count_intermediate_rows(num_sets):
        with short_lived_results() as results:
            assert_classes_match_all_pairs(spark, make_perturbed_sets(num_sets))
            return sum(
                spark.read.parquet(f"{result_dir.uri}/rows").count()
                for result_dir in results
            )

    assert count_intermediate_rows(1200) < 5 * count_intermediate_rows(300)


def test_intermediate_rows_scale_with_set_count_not_random_overlaps(spark):
    def count_intermediate_rows(num_sets):
        df = make_df(
            spark,
            list(enumerate(map(sorted, make_shared_vocabulary_sets(num_sets)))),
            "doc_id BIGINT, members ARRAY<BIGINT>",
        )
        with short_lived_results() as results:
            classes = to_multiset(signature_classes(df, signatures=col("members")), "*")
            assert classes == Counter(
                (doc_id, doc_id - (doc_id % 10 == 9)) for doc_id in range(num_sets)
            )
            return sum(
                spark.read.parquet(f"{result_dir.uri}/rows").count()
                for result_dir in results
            )

    assert count_intermediate_rows(12_000) < 3.2 * count_intermediate_rows(4000)


def test_intermediate_storage_for_near_duplicates_is_smaller_than_raw_signatures(spark):
    # Synthetic data: 100 clusters of 20 sets, each with 4 of its 400 members replaced by unique values.
    member_expr = (
        "if(pmod(n + id div 100, 100) = 0, xxhash64(id, n, 0), xxhash64(id % 100, n))"
    )
    df = spark.range(2000, numPartitions=20).selectExpr(
        "id AS doc_id",
        f"sort_array(transform(sequence(1, 400), n -> {member_expr})) AS members",
    )
    with short_lived_results() as results:
        classes = to_multiset(signature_classes(df, signatures=col("members")), "*")
        files = spark.read.format("binaryFile").load(
            [f"{result_dir.uri}/rows" for result_dir in results]
        )
        stored_bytes = files.agg(F.sum("length")).first()[0]
    assert classes == Counter((doc_id, doc_id % 100) for doc_id in range(2000))
    assert stored_bytes < 2000 * 400 * 8 / 3


@pytest.mark.parametrize("hub_signatures", [2, 0], ids=["with hubs", "without hubs"])
def test_bundles_match_on_any_member_set_not_on_their_union(
    spark, monkeypatch, hub_signatures
):
    monkeypatch.setattr(spotsigs, "_HUB_SIGNATURES", hub_signatures)
    rng, sets = random.Random(2), []
    for origin in range(0, 40_000, 1000):
        for start in (origin, origin + rng.randint(10, 30)):
            sets += [
                set(range(start, start + length))
                for length in (80, rng.randint(81, 100), rng.randint(81, 125))
            ]
    sets += [set(range(-200, -120)), set(range(-200, -100)), set(range(-180, -100))]
    core = set(range(-500, -420))
    sets += [
        core,
        core | set(range(-420, -400)),
        core | set(range(-400, -380)),
        set(range(-490, -380)),
    ]
    assert_classes_match_all_pairs(spark, sets)


@pytest.mark.parametrize("chunk_sets", [256, 1], ids=["small blocks", "large blocks"])
def test_finds_edges_at_exact_threshold_without_hubs(spark, monkeypatch, chunk_sets):
    monkeypatch.setattr(spotsigs, "_HUB_SIGNATURES", 0)
    monkeypatch.setattr(spotsigs, "CHUNK_SETS", chunk_sets)
    sets = make_perturbed_sets(60)
    for scale in (1, 7, 30, 400):
        starts = [
            10_000 * scale + shift for shift in (0, scale, 2 * scale + 1, 3 * scale + 1)
        ]
        sets += [set(range(start, start + 9 * scale)) for start in starts]
        sets += [
            set(range(-10_000 * scale, (length - 10_000) * scale))
            for length in (16, 20, 25)
        ]
    assert_classes_match_all_pairs(spark, sets)


def test_classes_are_independent_of_chunking_sampling_and_broadcasting(
    spark, monkeypatch
):
    monkeypatch.setattr(spotsigs, "CHUNK_SETS", 4)
    monkeypatch.setattr(spotsigs, "SAMPLED_SIGNATURES", 450)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    sets = make_perturbed_sets(200)
    assert_classes_match_all_pairs(spark, sets + sets[:20])


def test_handles_empty_input(spark):
    assert signature_classes(make_df(spark, [])).collect() == []
