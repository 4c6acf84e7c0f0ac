"""Tests for bundling synthetic sets, verified by unpacking the bundles in pure Python."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, spark_partition_id

from gaugeworks.llm.bundles import MAX_SETS_PER_BUNDLE, bundle_sets


def test_each_set_is_in_one_bounded_bundle_and_similar_to_its_core(spark):
    rng = random.Random(0)
    sets = [
        [0, *rng.sample(range(1, 40), rng.randint(30, 39)), 100 + index]
        for index in range(400)
    ]
    sets += [[-1, *range(50), 100 + index] for index in range(3 * MAX_SETS_PER_BUNDLE)]
    sets += [*sets[:50], [], None]
    df = spark.createDataFrame(
        list(enumerate(sets)), "doc_id BIGINT, members ARRAY<BIGINT>"
    )
    bundles = bundle_sets(df, col("members"), 0.8, 10**6).collect()
    assert Counter(
        doc_id for bundle in bundles for doc_id in bundle.doc_ids
    ) == Counter(range(len(sets)))
    assert len(bundles) < len(sets) / 2
    for doc_ids, core, variants in bundles:
        core = frozenset(core)
        unpacked = [core ^ frozenset(delta) for _, delta in variants]
        assert Counter(unpacked) == Counter(
            {frozenset(sets[doc_id] or []) for doc_id in doc_ids}
        )
        assert [length for length, _ in variants] == list(map(len, unpacked))
        assert all(
            members == core or len(members & core) / len(members | core) >= 0.8
            for members in unpacked
        )
        assert core in unpacked and len(unpacked) <= MAX_SETS_PER_BUNDLE


def test_many_duplicate_rows_are_spread_across_partitions(spark):
    df = spark.range(20_000, numPartitions=40).selectExpr(
        "bigint(NULL) AS doc_id", "array(1L, 2L) AS members"
    )
    bundles = bundle_sets(df, col("members"), 0.8, 10**6)
    docs_per_partition = dict(
        bundles.groupBy(spark_partition_id()).agg(F.sum(size("doc_ids"))).collect()
    )
    assert sum(docs_per_partition.values()) == 20_000
    assert max(docs_per_partition.values()) < 10_000
