"""A word unigram model with add-one smoothing, used as a baseline for language model scores."""

import math
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from gaugeworks.functions import with_columns
from gaugeworks.llm.corpus import stage_to_storage
from gaugeworks.llm.keyed_sums import count_keys, sum_key_scores
from gaugeworks.llm.tasks import hash_strings, sizes_to_offsets


def unigram_scores(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and the log10 probability `base_score` for each row key `doc`.

    Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended, so a null or empty text has
    one token. Tokens are identified by a 64-bit hash. Every row of `training_docs` is counted, including duplicates.
    """
    counts = stage_to_storage(count_keys(training_docs, _hash_tokens))
    total_tokens, vocab_size = counts.selectExpr(
        "nvl(sum(count), 0)", "count(*)"
    ).first()
    oov_log_prob = -math.log10(total_tokens + vocab_size + 1)
    doc_scores = sum_key_scores(
        docs,
        _hash_tokens,
        with_columns(counts, price=f"log10(count + 1) + {oov_log_prob}D"),
    )
    return doc_scores.selectExpr(
        "doc",
        "n_keys AS n_tokens",
        "n_keys - size(unlisted) AS n_known",
        f"{total_tokens}L AS train_tokens",
        f"total + size(unlisted) * {oov_log_prob}D AS base_score",
    )


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    tokens = [[*text.lower().split(), b""] for text in texts]
    return hash_strings(chain.from_iterable(tokens)), sizes_to_offsets(map(len, tokens))
