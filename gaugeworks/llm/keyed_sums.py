"""Count 64-bit keys extracted from texts (words, byte strings) and sum their scores from a lookup table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
)

from gaugeworks.functions import exprs
from gaugeworks.llm.corpus import ROW_KEY, stage_to_storage
from gaugeworks.llm.hash_table import build_table, look_up
from gaugeworks.llm.tasks import (
    list_array,
    map_texts,
    sum_segments,
    batch_texts,
    to_utf8,
)
from gaugeworks.operators.joins import skew_checked_join

# Maps a batch of texts to a flat int64 array of their keys and the offsets at which each text's keys start.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# Scores for up to this many of the most frequent keys are broadcast (17 MiB). The rest are looked up with a join.
BROADCAST_KEYS = 2**19

_MAX_BUFFERED_COUNTS = 2**20


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the `count` of each `key` across all texts, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for texts in (
            texts for batch in batches for texts in batch_texts(batch["text"])
        ):
            batch_keys, batch_counts = np.unique(
                extract_keys(texts)[0], return_counts=True
            )
            keys = np.append(keys, batch_keys)
            counts = np.append(counts, batch_counts)
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys = keys[starts]
            counts = np.add.reduceat(counts, starts)
            if len(keys) > _MAX_BUFFERED_COUNTS:
                yield pa.record_batch({"key": keys, "count": counts})
                keys = counts = np.empty(0, np.int64)
        yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = docs.select(to_utf8().alias("text")).mapInArrow(
        count_partition, "key BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_key_scores(
    docs: DataFrame, extract_keys: KeyExtractor, scores: DataFrame
) -> DataFrame:
    """Sum the scores of each text's keys, using a `scores` lookup table (`key`, `count`, `price`) of any size.

    For each input row, return a unique `row` id, the row key `doc`, `n_keys`, the `total` of `price` over the matched
    keys, and the unmatched keys in `unlisted`, including duplicates.
    """
    top_keys = (
        _get_most_frequent_keys(scores)
        .toArrow()
        .sort_by([("count", "descending")])
        .select(["key", "price"])
    )
    table = docs.sparkSession.sparkContext.broadcast(
        build_table(*(column.to_numpy() for column in top_keys.columns))
    )

    def score_frequent_keys(texts: list[bytes]) -> pa.Array:
        keys, offsets = extract_keys(texts)
        key_scores, found = look_up(table.value, keys)
        miss_indices = np.flatnonzero(~found)
        rare_keys = list_array(
            keys[miss_indices], np.searchsorted(miss_indices, offsets)
        )
        columns = {
            "n_keys": np.diff(offsets),
            "total": sum_segments(key_scores, offsets),
            "rare": rare_keys,
        }
        return pa.record_batch(columns).to_struct_array()

    result = map_texts(
        score_frequent_keys, "n_keys BIGINT, total DOUBLE, rare ARRAY<BIGINT>"
    )
    rows = docs.select(expr(ROW_KEY).alias("doc"), result.alias("result"))
    rows = stage_to_storage(
        rows.select(monotonically_increasing_id().alias("row"), "doc", "result.*")
    )
    # A key that was rare in the training data may still appear in most of these texts and skew the join.
    rare_scores = skew_checked_join(
        rows.select("row", explode("rare").alias("key")), scores, ["key"], "row", "left"
    )
    sums = rare_scores.groupBy("row").agg(
        *exprs(
            "sum(price) AS rest", "collect_list(if(price IS NULL, key, NULL)) AS keys"
        )
    )
    joined = rows.drop("rare").join(sums, "row", "left")
    return joined.selectExpr(
        "row",
        "doc",
        "n_keys",
        "total + nvl(rest, 0) AS total",
        "nvl(keys, array()) AS unlisted",
    )


def _get_most_frequent_keys(scores: DataFrame) -> DataFrame:
    """Return at most `BROADCAST_KEYS` top keys. A count histogram sets the cutoff, avoiding a single-task merge."""
    count_bin = floor(8 * log2("count"))
    remaining, min_bin = BROADCAST_KEYS, 0
    for bin_index, bin_size in sorted(
        scores.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - bin_size) < 0:
            min_bin = bin_index + 1
            break
    return scores.filter(count_bin >= min_bin)
