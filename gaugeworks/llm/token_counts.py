"""Count tokens using cached pre-token lengths, so most of the text is never tokenized.

A BPE tokenizer encodes each pre-token independently, so a text's token count is the sum over its pre-tokens. Frequent
pre-tokens are looked up in a broadcast hash table. The rest go through a per-worker cache that calls the tokenizer
on a miss. All of this runs map-side; no pre-token is shuffled.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gaugeworks.llm.hash_table import build_table, look_up
from gaugeworks.llm.tasks import (
    BoundedCache,
    hash_strings,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    sum_segments,
    batch_texts,
    to_utf8,
)
from gaugeworks.llm.vocabularies import read_vocabulary

# Split pattern used by word-level BPE tokenizers, which discard whitespace.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Split only at ASCII characters where the tokenizer is guaranteed to split too. Normalisation, special tokens and any
# further splitting are left to the tokenizer, so the counts match it for every script and Unicode version.
_WORD_LEVEL_PRETOKEN_PATTERN = rb"[^\s.,]*[A-Za-z](?=[\s.,])|\S+"
_BYTE_LEVEL_PRETOKEN_PATTERN = rb"(?s).*?(?:[!-~](?= )|.\Z)"

_SAMPLING_TASKS, _SAMPLED_SLICES = 8, 4
_CACHED_PRETOKENS, _MAX_CACHED_BYTES = 2**19, 64
_ENCODE_BATCH_SIZE = 4096


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, table_entries: int = 2**18
) -> DataFrame:
    """Add `n_tokens`, the `tokenizers` library's token count for each full text, without added special tokens.

    `tokenizer_file` is the JSON file of a word-level or byte-level BPE tokenizer. Null and empty texts have no tokens.
    Only `text` is read: duplicate rows and rows without an id are kept. An existing `n_tokens` column is replaced.

    The broadcast table holds up to `table_entries` pre-tokens (26 bytes each), chosen by frequency in a sample of about
    32 MiB. Its contents affect performance only, never the counts.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(spark, tokenizer_file).decode()
    pattern = _get_pretoken_pattern(json.loads(tokenizer_json))
    get_encoder = cache_per_worker(spark, _CachedEncoder, tokenizer_json)

    def sample_frequent_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample = islice(
            (texts for batch in batches for texts in batch_texts(batch["text"])),
            _SAMPLED_SLICES,
        )
        counts = Counter(
            chain.from_iterable(map(pattern.findall, chain.from_iterable(sample)))
        )
        frequent = {
            pretoken: count
            for pretoken, count in counts.most_common(table_entries)
            if count > 1
        }
        columns = [
            hash_strings(frequent),
            np.fromiter(frequent.values(), np.int64),
            get_encoder().lengths(list(frequent)),
        ]
        yield pa.record_batch(columns, names=["key", "count", "length"])

    texts_df = docs.select(to_utf8().alias("text")).coalesce(_SAMPLING_TASKS)
    stats = texts_df.mapInArrow(
        sample_frequent_pretokens, "key BIGINT, count BIGINT, length INT"
    ).toArrow()
    ranked = (
        stats.group_by(["key", "length"])
        .aggregate([("count", "sum")])
        .sort_by([("count_sum", "descending")])
    )
    keys, lengths = (
        ranked[name].to_numpy()[:table_entries] for name in ("key", "length")
    )
    broadcast_table = spark.sparkContext.broadcast(build_table(keys, lengths))

    def count_tokens(texts: list[bytes]) -> pa.Array:
        pretokens_by_text = [pattern.findall(text) for text in texts]
        pretokens = list(chain.from_iterable(pretokens_by_text))
        lengths, found = look_up(broadcast_table.value, hash_strings(pretokens))
        lengths[~found] = get_encoder().lengths(
            [pretokens[index] for index in np.flatnonzero(~found).tolist()]
        )
        return pa.array(
            sum_segments(lengths, sizes_to_offsets(map(len, pretokens_by_text))),
            pa.int64(),
        )

    return docs.withColumn("n_tokens", map_texts(count_tokens, "BIGINT"))


class _CachedEncoder:
    """Per-worker tokenizer with a bounded cache of pre-token lengths."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = BoundedCache(_CACHED_PRETOKENS)

    def lengths(self, pretokens: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        token_counts = dict(zip(pretokens, map(self._cache.get, pretokens)))
        for misses in batched(
            [pretoken for pretoken, length in token_counts.items() if length is None],
            _ENCODE_BATCH_SIZE,
        ):
            words = [pretoken.decode(errors="replace") for pretoken in misses]
            word_ids = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            ).word_ids
            for pretoken, length in zip(
                misses,
                np.bincount(
                    np.array(word_ids, np.int64), minlength=len(misses)
                ).tolist(),
            ):
                token_counts[pretoken] = length
                if len(pretoken) <= _MAX_CACHED_BYTES:
                    self._cache.remember(pretoken, length)
        return np.fromiter(map(token_counts.__getitem__, pretokens), np.int32)


def _get_pretoken_pattern(tokenizer_config: dict) -> re.Pattern[bytes]:
    """Return the tokenizer's pre-token regex. Raise ValueError if a token could span the regex's split points."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    first_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    if not any(
        re.search(r"[\s.,]", token["content"]) or token["lstrip"] or token["rstrip"]
        for token in tokenizer_config["added_tokens"]
    ):
        if (
            first_step.get("pattern") == {"Regex": _WORD_SPLIT}
            and first_step["behavior"] == "Removed"
            and first_step["invert"]
        ):
            return re.compile(_WORD_LEVEL_PRETOKEN_PATTERN)
        is_byte_level = first_step.get("type") == "ByteLevel" and first_step.get(
            "use_regex", True
        )
        if (
            is_byte_level
            and not first_step["add_prefix_space"]
            and not tokenizer_config["normalizer"]
        ):
            return re.compile(_BYTE_LEVEL_PRETOKEN_PATTERN)
    raise ValueError(
        "Only word-level and byte-level BPE tokenizers with their usual split patterns are supported."
    )
