"""Tests for counting members unique to one set, checked against a pure Python reference."""

import random
from collections import Counter

from gaugeworks.llm.lone_members import count_unique_members

SET_SCHEMA = "node BIGINT, members ARRAY<BIGINT>"


def test_members_shared_within_or_across_partitions_are_not_unique(spark):
    rng = random.Random(0)
    nodes = [*range(100), *range(2**15 - 50, 2**15 + 50), *range(2**33, 2**33 + 100)]
    sets = {node: [-1, *rng.sample(range(3000), rng.randrange(20))] for node in nodes}
    counts = Counter(member for members in sets.values() for member in members)
    expected = Counter(
        node
        for node, members in sets.items()
        for member in members
        if counts[member] == 1
    )
    df = spark.createDataFrame([*sets.items(), (200, []), (201, None)], SET_SCHEMA)
    assert sorted(count_unique_members(df, "members", 3).collect()) == sorted(
        expected.items()
    )


def test_omits_sets_without_unique_members(spark):
    assert (
        count_unique_members(
            spark.createDataFrame([(1, [5, 6]), (2, [6, 5])], SET_SCHEMA), "members", 2
        ).collect()
        == []
    )
