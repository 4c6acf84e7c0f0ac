"""Tests for token counts and SentencePiece IDs against the reference libraries, using synthetic fuzzed text."""

import json
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeworks.llm.jobs import load_sentencepiece_model
from gaugeworks.llm.tasks import BoundedCache
from gaugeworks.llm.token_counts import with_token_counts
from tests.llm.support import (
    to_multiset,
    make_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
)

FRAGMENTS = [
    *"aZ9.,'!<|>▁\n\r\t\x0b\x1c\x85\xa0 ̸́İΣß日😀�\x00",
    *(
        " ",
        " ",
        "  ",
        " " * 17,
        "the",
        "The",
        "'s",
        "'LL",
        "...",
        "J̌",
        "ing",
        "aaaa",
        "====",
        ");\r",
        "12.5",
    ),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<s>", "</s>", "<0x41>"),
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    repetitive_texts = [" " * n + "x" * (n % 2) for n in range(70)] + ["ab" * 20_000]
    return make_edge_case_rows() + list(
        enumerate(fuzzed_texts + repetitive_texts, start=100)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("table_entries", [0, 2**18])
def test_token_counts_match_reference_regardless_of_lookup_table_size(
    spark, rows, name, table_entries
):
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    expected = Counter(
        (doc_id, len(reference.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    )
    counts_df = with_token_counts(
        make_df(spark, rows), get_tokenizer_path(name), table_entries
    )
    assert to_multiset(counts_df, "doc_id", "n_tokens") == expected


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "whole.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="supported"):
        with_token_counts(make_df(spark, []), str(tmp_path / "whole.json"))


def test_token_ids_and_decoded_text_match_reference(spark, rows):
    reference = SentencePieceProcessor(get_tokenizer_path("piece_bpe_32k.model"))
    model = load_sentencepiece_model(spark)
    result = model.round_trip(
        make_df(spark, rows), add_begin=True, add_end=True
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == reference.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == reference.decode(row.ids)


def test_decoding_arbitrary_ids_matches_reference(spark):
    reference = SentencePieceProcessor(get_tokenizer_path("piece_bpe_32k.model"))
    rng = random.Random(0)
    candidate_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in (*"é日 ".encode(), 0xFE, 0xFF)),
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)
    ] + [None, [None, 264]]
    for ids, decoded in (
        load_sentencepiece_model(spark)
        .decode(spark.createDataFrame(zip(id_sequences), "ids ARRAY<INT>"))
        .collect()
    ):
        assert decoded == reference.decode(
            [token_id for token_id in ids or [] if token_id is not None]
        )


def test_handles_empty_input_extra_columns_and_null_text(spark):
    model = load_sentencepiece_model(spark)

    def count_and_round_trip(docs):
        return model.decode(
            model.encode(
                with_token_counts(docs, get_tokenizer_path("word_bpe_49k.json"))
            )
        )

    assert count_and_round_trip(make_df(spark, [])).collect() == []
    assert preserves_conflicting_columns(
        count_and_round_trip(make_df(spark, [(1, "text")]))
    )
    assert to_multiset(
        count_and_round_trip(make_df(spark, [(1, None)])),
        "n_tokens",
        "size(ids)",
        "decoded",
    ) == {(0, 0, ""): 1}


def test_full_cache_evicts_newer_half():
    cache = BoundedCache(4)
    for key in range(5):
        cache.remember(key, key)
    assert list(cache) == [0, 1, 4]
