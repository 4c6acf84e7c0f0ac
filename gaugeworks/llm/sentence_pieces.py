"""Encode and decode text with SentencePiece BPE models, using dynamic programming over prefixes.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is *compatible*: running BPE on just
their characters yields those two pieces. Every prefix of a word therefore has one possible last piece. An Aho-Corasick
automaton finds the pieces ending at each position, the one compatible with the preceding piece is stored, and the ids
are recovered by backtracking (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import math
import re
from collections.abc import Callable
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

from gaugeworks.llm.corpus import own, stash_input_columns, restore_input_columns
from gaugeworks.llm.tasks import (
    BoundedCache,
    list_array,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
)
from gaugeworks.llm.vocabularies import read_vocabulary

# SentencePiece's whitespace marker.
_SPACE = "▁"
_ENCODE_BATCH_BYTES = 2 * 2**20
# Below this many unfinished words, vectorisation is not worth the overhead, so the longest finish in a scalar loop.
_MIN_VECTORIZED_WORDS = 16
# Base for packing a pair of ids into one integer: a prime larger than any vocabulary size.
_PAIR_BASE = 16_777_259
_PAIR_CACHE_SIZE = 500_000

# A control id terminates a run of byte pieces, so the decoder represents it as a byte that never occurs in UTF-8.
_CONTROL_BYTE, _INVALID_BYTE = b"\xff", b"\xfe"
_CONTROL_MARK = "\udcff"
_INVALID_MARKS = re.compile("[\udc80-\udcfe]")


class SentencePieceModel:
    """A BPE model with byte fallback and no normalisation, as used by language models. Other models are rejected."""

    def __init__(self, spark: SparkSession, model_file: str):
        model = sentencepiece_model_pb2.ModelProto.FromString(
            read_vocabulary(spark, model_file)
        )
        trainer = model.trainer_spec
        normaliser = model.normalizer_spec
        piece_type = model.SentencePiece
        piece_texts = [piece.piece.replace(_SPACE, " ") for piece in model.pieces]
        pieces = {
            piece_texts[piece_id]: (piece_id, piece.score)
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece_type.NORMAL
        }
        if (
            not (trainer.model_type == trainer.BPE and trainer.byte_fallback)
            or trainer.treat_whitespace_as_suffix
            or normaliser.precompiled_charsmap
            or normaliser.remove_extra_whitespaces
            or any(
                piece.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
                for piece in model.pieces
            )
            or not pieces.keys() >= set("".join(pieces))
        ):
            raise ValueError(
                f"{model_file} is not an unnormalised BPE model with byte fallback."
            )

        byte_ids, surfaces = [0] * 256, []
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_type.BYTE:
                byte_ids[byte := int(piece.piece[1:-1], 16)] = piece_id
                surfaces.append(min(bytes([byte]), _INVALID_BYTE))
            elif piece.type == piece_type.CONTROL:
                surfaces.append(_CONTROL_BYTE)
            else:
                surfaces.append(
                    (
                        trainer.unk_surface
                        if piece.type == piece_type.UNKNOWN
                        else piece_texts[piece_id]
                    ).encode()
                )
        prefix = " " * normaliser.add_dummy_prefix
        space_prefixed_ids = {
            piece_id
            for piece, (piece_id, _) in pieces.items()
            if prefix and piece.startswith(prefix)
        }
        self._begin_id = trainer.bos_id
        self._end_id = trainer.eos_id
        self._encoder = cache_per_worker(spark, _Encoder, pieces, byte_ids, prefix)
        self._decoder = cache_per_worker(spark, _Decoder, surfaces, space_prefixed_ids)

    def encode(
        self, docs: DataFrame, add_begin: bool = False, add_end: bool = False
    ) -> DataFrame:
        """Add the token `ids` of each full text. Null and empty texts get only the requested BOS and EOS ids."""
        encode = self._encoding(add_begin, add_end)
        return docs.withColumn(
            "ids", map_texts(encode, "ARRAY<INT>", size=_ENCODE_BATCH_BYTES)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's `ids` into a `decoded` text column.

        Control ids and null ids are skipped, a null list decodes to an empty string, and each invalid UTF-8 byte
        becomes U+FFFD. An out-of-vocabulary id raises an error.
        """
        get_decoder = self._decoder

        def decode(ids: pa.Array) -> pa.Array:
            return get_decoder()(ids)

        return df.withColumn(
            "decoded", arrow_udf(decode, "STRING").asNondeterministic()("ids")
        )

    def round_trip(
        self, docs: DataFrame, add_begin: bool = False, add_end: bool = False
    ) -> DataFrame:
        """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
        encode = self._encoding(add_begin, add_end)
        get_decoder = self._decoder

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = encode(texts)
            return pa.record_batch(
                {"ids": ids, "decoded": get_decoder()(ids)}
            ).to_struct_array()

        result = map_texts(
            encode_and_decode,
            "ids ARRAY<INT>, decoded STRING",
            own("text"),
            _ENCODE_BATCH_BYTES,
        )
        return restore_input_columns(
            stash_input_columns(docs).withColumn("result", result),
            ids="result.ids",
            decoded="result.decoded",
        )

    def _encoding(
        self, add_begin: bool, add_end: bool
    ) -> Callable[[list[bytes]], pa.Array]:
        get_encoder = self._encoder
        bos = np.full(int(add_begin), self._begin_id, np.int32)
        eos = np.full(int(add_end), self._end_id, np.int32)

        def encode(texts: list[bytes]) -> pa.Array:
            sequences = [
                np.concatenate((bos, ids, eos)) for ids in get_encoder()(texts)
            ]
            return list_array(
                np.concatenate(sequences), sizes_to_offsets(map(len, sequences))
            )

        return encode


class _Encoder:
    """Per-worker encoder that operates on UTF-8 bytes, vectorised across the distinct words of a batch."""

    def __init__(
        self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], prefix: str
    ):
        self._byte_ids = np.array(byte_ids)
        self._prefix = prefix
        self._compatible = _PairCompatibility(pieces)
        self._automaton = ahocorasick.Automaton()
        self._lengths = np.ones(
            max(*byte_ids, *(piece_id for piece_id, _ in pieces.values())) + 1, np.int64
        )
        # Words are split at character boundaries where the adjacent byte pair does not occur in any piece.
        self._joins = np.zeros((256, 256), np.bool_)
        self._joins[:, 0x80:0xC0] = True
        for piece, (piece_id, _) in pieces.items():
            piece_bytes = piece.encode()
            self._automaton.add_word(piece_bytes.decode("latin-1"), piece_id)
            self._lengths[piece_id] = len(piece_bytes)
            self._joins[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        self._automaton.make_automaton()

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode each text as an array of token ids."""
        unescaped = (
            text.decode(errors="replace").replace(_SPACE, " ") for text in texts
        )
        texts = [(text and self._prefix + text).encode() for text in unescaped]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = sizes_to_offsets(map(len, texts))
        is_boundary = np.ones(len(data) + 1, np.bool_)
        is_boundary[1:-1] = ~self._joins[data[:-1], data[1:]]
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids = self._word_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(offsets, text_starts[1:-1])],
        )

    def _word_ids(self, words: list[bytes]) -> pa.ListArray:
        """Recover each word's piece ids by backtracking from its last byte to the preceding separator."""
        offsets = sizes_to_offsets(len(word) + 1 for word in words)
        last_ids = self._last_pieces(_CONTROL_BYTE.join([b"", *words]), offsets)
        is_piece_end = np.zeros(len(last_ids), np.bool_)
        ends = offsets[1:] - 1
        stops = offsets[:-1]
        while len(ends):
            is_piece_end[ends] = True
            ends = ends - self._lengths[last_ids[ends]]
            ends, stops = ends[ends > stops], stops[ends > stops]
        piece_ends = np.flatnonzero(is_piece_end)
        return list_array(
            last_ids[piece_ends].astype(np.int32), np.searchsorted(piece_ends, offsets)
        )

    def _last_pieces(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the last piece id of the word prefix ending at each byte, with byte fallback if no piece matches."""
        hits = np.fromiter(
            chain.from_iterable(self._automaton.iter(data.decode("latin-1"))), np.int32
        )
        matches = hits[1::2]
        counts = np.bincount(hits[::2], minlength=len(data))
        first_match = np.cumsum(counts) - counts
        last_ids = self._byte_ids[np.frombuffer(data, np.uint8)]
        positions, stops = offsets[:-1] + 1, offsets[1:]
        while len(positions) >= _MIN_VECTORIZED_WORDS:
            pending = positions[counts[positions] > 0]
            attempt = 0
            while len(pending):
                piece_ids = last_ids[pending] = matches[first_match[pending] + attempt]
                pairs = (
                    last_ids[pending - self._lengths[piece_ids]] * _PAIR_BASE
                    + piece_ids
                )
                pending = pending[~self._compatible.of_all(pairs)]
                attempt = attempt + 1
            positions, stops = (
                positions[positions + 1 < stops] + 1,
                stops[positions + 1 < stops],
            )
        for position in chain.from_iterable(map(range, positions, stops)):
            for piece_id in matches[
                first_match[position] : first_match[position] + counts[position]
            ].tolist():
                if self._compatible[
                    int(last_ids[position - self._lengths[piece_id]]) * _PAIR_BASE
                    + piece_id
                ]:
                    last_ids[position] = piece_id
                    break
        return last_ids


class _PairCompatibility(BoundedCache):
    """Cache of whether BPE merging (highest score first, ties leftmost) reproduces a pair from its characters.

    Byte pieces never merge, so a piece that follows one only needs to be reproducible from its own characters.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        super().__init__(_PAIR_CACHE_SIZE)
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._spellings = {piece_id: piece for piece, (piece_id, _) in pieces.items()}

    def of_all(self, pairs: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the compatible pairs."""
        distinct = pa.array(pairs).dictionary_encode()
        is_compatible = np.fromiter(
            map(self.__getitem__, distinct.dictionary.to_numpy().tolist()), np.bool_
        )
        return is_compatible[distinct.indices.to_numpy()]

    def __missing__(self, pair: int) -> bool:
        expected = [
            self._spellings[piece_id]
            for piece_id in divmod(pair, _PAIR_BASE)
            if piece_id in self._spellings
        ]
        parts = list("".join(expected))
        while scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in zip(parts, parts[1:])
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return self.remember(pair, parts == expected)


class _Decoder:
    """Per-worker decoder."""

    def __init__(self, surfaces: list[bytes], space_prefixed_ids: set[int]):
        self._surfaces = pa.array(surfaces, pa.binary())
        self._spaced_ids = space_prefixed_ids

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            (self._text(ids.values) if ids.is_valid else "" for ids in id_lists),
            pa.string(),
        )

    def _text(self, ids: pa.Array) -> str:
        """Decode one list of token ids, stripping the dummy prefix space added during encoding."""
        ids = ids.drop_null()
        pieces = pa.ListArray.from_arrays([0, len(ids)], self._surfaces.take(ids))
        raw_bytes = pc.binary_join(pieces, b"")[0].as_py().rstrip(_CONTROL_BYTE)
        content = raw_bytes.lstrip(_CONTROL_BYTE)
        if content and ids[len(raw_bytes) - len(content)].as_py() in self._spaced_ids:
            content = content[1:]
        try:
            return content.decode()
        except UnicodeDecodeError:
            return _INVALID_MARKS.sub(
                "�", content.decode(errors="surrogateescape").replace(_CONTROL_MARK, "")
            )
